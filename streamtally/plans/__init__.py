"""The named jobs. Each is a function ``(spark, base_dir) -> DataFrame`` that reads
the tables it needs from ``base_dir`` and returns its result lazily."""
