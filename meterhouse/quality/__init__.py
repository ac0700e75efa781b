"""Data quality gates that block bad loads, and audits that trace and explain row outcomes."""
