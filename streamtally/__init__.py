"""streamtally: order-stream revenue and web-activity analytics on Spark.

Every job is a composition of DataFrame and Structured Streaming operations:

* ``functions`` -- Column -> Column helpers (tolerant casts, UTC time parts,
  JSON payloads, URL forms, logfmt).
* ``sources`` -- readers and writers for tables, files, Kafka, JDBC and
  Cassandra.
* ``operators`` -- DataFrame -> DataFrame building blocks (typing orders,
  joins, aggregations, ordered scans).
* ``plans`` -- the named jobs, each a function of ``(spark, base_dir)``
  returning a DataFrame over the tables found in ``base_dir``.
* ``streaming`` -- the same jobs run incrementally with checkpoints.
"""

__version__ = "0.1.0"
