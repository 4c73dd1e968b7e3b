"""Ready-made jobs. Each job is a function ``job(spark, source_dir)`` returning a DataFrame."""
