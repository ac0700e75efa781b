"""Load plans: the jobs that build and update the warehouse."""
