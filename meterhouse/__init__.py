"""A PySpark lakehouse that builds a validated star schema and reports from monthly taxi files."""

__version__ = "0.1.0"
