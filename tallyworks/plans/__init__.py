"""Ready jobs ``job(spark, tables_folder) -> DataFrame`` over the stored tables."""
