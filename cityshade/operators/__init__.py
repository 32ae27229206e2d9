"""Reusable DataFrame operations with no built-in Spark equivalent."""
