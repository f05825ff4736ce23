"""Column expressions composed of Spark built-in functions only, avoiding Python UDF overhead."""
