"""Column expressions: each takes columns and returns a column, and none leaves the JVM."""
