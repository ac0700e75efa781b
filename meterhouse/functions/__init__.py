"""Column expressions for the places where the obvious built-in would give another answer."""
