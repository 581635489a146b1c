"""Column expressions built from Spark functions, and the caller's Python functions as UDFs."""
