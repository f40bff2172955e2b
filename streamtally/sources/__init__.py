"""Readers and writers: Parquet tables, CSV and text files, Kafka, JDBC and Cassandra."""
