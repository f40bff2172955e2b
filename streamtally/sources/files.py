"""File inputs: customer, order and product CSV files and log folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.payloads import WIRE_SCHEMA

PRODUCT_CSV_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("created_at", T.StringType()), T.StructField("ean", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()), T.StructField("vendor", T.StringType()),
])


def read_customers(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Customer CSV with a header. Give ``schema`` in production: inference scans
    the file once more and may read id-like text as numbers."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_orders_csv(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Orders CSV with the wire schema (every cell text); a stream of complete files
    when ``streaming``."""
    if streaming:
        return spark.readStream.option("header", "true").schema(WIRE_SCHEMA).csv(path)
    return spark.read.option("header", "true").schema(WIRE_SCHEMA).csv(path)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Product CSV with explicit types: quoted commas handled, EAN kept as text."""
    return (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .schema(PRODUCT_CSV_SCHEMA).csv(path))


def read_logs(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Log lines from files in one folder per host: ``(received_at, host, line)``.

    ``host`` is the name of a file's folder and ``received_at`` the time the file was
    last written. A stream reads each file once, so files must be complete when they appear."""
    lines = (spark.readStream if streaming else spark.read).text(path)
    return lines.select(F.col("_metadata.file_modification_time").alias("received_at"),
                        F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -2)).alias("host"), F.col("value").alias("line"))
