"""Column expressions that use Spark's built-in functions instead of row-at-a-time Python UDFs."""
