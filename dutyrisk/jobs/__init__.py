"""Entry points ``job(spark, base_dir) -> DataFrame`` over a folder of input tables."""
