"""Adapters to the order topic, the archive store and the SQL changelog.

Thin wrappers over Spark's own connectors; each needs its connector package on
the classpath (Kafka: spark-sql-kafka-0-10, Cassandra: the Spark Cassandra
connector, JDBC: the database driver). Endpoints, topics and credentials are
arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """The topic as a stream of Kafka records (key, value, topic, partition, offset,
    timestamp, timestampType). ``max_offsets_per_trigger`` bounds a micro-batch;
    ``min_partitions`` splits large topic partitions into more tasks (without a
    shuffle) so payload parsing uses the whole cluster."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def publish_kafka(messages: DataFrame, servers: str, topic: str, value: str = "value") -> None:
    """Publish one keyless message per row in parallel. A failed delivery fails the
    write, so nothing is skipped silently."""
    (messages.select(F.lit(None).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_cassandra(batch: DataFrame, keyspace: str, table: str) -> None:
    """Append one batch to a Cassandra table; rows upsert on its primary key."""
    (batch.write.format("org.apache.spark.sql.cassandra").mode("append")
     .options(keyspace=keyspace, table=table).save())


def write_jdbc(batch: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a SQL table; never updates or deletes."""
    batch.write.jdbc(url=url, table=table, mode="append", properties=properties)
