"""Column expressions that use only built-in Spark functions, with no Python UDFs."""
