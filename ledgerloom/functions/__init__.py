"""Column expressions built only from pyspark.sql.functions, so they stay in codegen."""
