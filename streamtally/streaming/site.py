"""The link site's intake: posts and votes are judged as they arrive, valid ones go to the
link store and the rest to an error log.

The store is the caller's: a function that runs once per task and returns one that
sends an event. It returns None for a delivered event, or the store's answer if that refused it,
which is logged. If it raises, the store can't be reached: the batch fails, the query stops, and a
restart sends the whole batch again. So no request is lost, and a store may see some
requests twice, with the same route and request id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import links as ops
from streamtally.streaming.changelog import append_batch
from streamtally.streaming.runner import RunDirs, new_run, start, table_stream

# send(route, request_id, event_json) -> None, or why the store refused the event
Send = Callable[[str, int, str], str | None]

REQUESTS = "route string, request_id long, received_at timestamp, link_id long, event_json string, log_msg string, batch_id long"
ERRORS = "route string, request_id long, received_at timestamp, log_msg string, batch_id long"


def site_requests(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Posts and votes in one form: the event for the link store, or the message that the site logs."""
    reason = F.col("reject_reason")
    log_msg = (F.when(reason == "bad form", "error parsing form").when(reason == "empty title", "empty url").otherwise(reason)).alias("log_msg")
    posted = ops.post_intake(posts).select(F.lit("/post").alias("route"), F.col("submission_id").alias("request_id"), "received_at",
                                           "link_id", "event_json", log_msg)
    voted = ops.vote_intake(votes).select(F.lit("/vote").alias("route"), F.col("vote_id").alias("request_id"), "received_at", "link_id",
                                          F.when(reason.isNull(), F.to_json(F.struct(F.col("link_id").alias("ID")))).alias("event_json"), log_msg)
    return posted.unionByName(voted)


def forwarded(requests: DataFrame, connect: Callable[[], Send]) -> DataFrame:
    """Sends the event of every request; returns the requests that the store refused, with its answer as ``log_msg``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = None
        for batch in batches:
            send = send or connect()
            answers = pa.array([send(*row) for row in zip(*(c.to_pylist() for c in batch.columns[:3]))], pa.string())
            refused = answers.is_valid()
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(refused), batch.column(1).filter(refused), batch.column(3).filter(refused),
                                              answers.filter(refused)], names=["route", "request_id", "received_at", "log_msg"])
    return (requests.where("event_json is not null").select("route", "request_id", "event_json", "received_at")
            .mapInArrow(run, "route string, request_id long, received_at timestamp, log_msg string"))


def start_site(posts: DataFrame, votes: DataFrame, run: RunDirs, connect: Callable[[], Send] | None = None, trigger: dict | None = None):
    """Start the intake. Every judged request is kept in the table ``requests`` of ``run``, and rejections and
    refused events in ``errors``; a batch that runs again replaces its rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, run.table("requests"), stamp=False)
        judged = batch.sparkSession.read.schema(REQUESTS).parquet(run.table("requests")).where(F.col("batch_id") == batch_id).drop("batch_id")
        errors = judged.where("log_msg is not null").select("route", "request_id", "received_at", "log_msg")
        if connect:
            errors = errors.unionByName(forwarded(judged, connect))
        append_batch(errors, batch_id, run.table("errors"), stamp=False)
    return start(site_requests(posts, votes), run.checkpoint, foreach_batch=write, trigger=trigger)


def link_site_job(spark: SparkSession, base: str, connect: Callable[[], Send] | None = None, run: RunDirs | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge all posts and votes that have arrived and forward the valid ones; returns every request of the run.

    Called again with the same ``run``, it goes on after the last batch that was forwarded. Without
    ``connect``, events stay in the table of requests for a store that reads them there.
    """
    run = run or new_run(spark, "link_site_job")
    query = start_site(table_stream(spark, base, "link_posts", max_files_per_trigger), table_stream(spark, base, "link_votes", max_files_per_trigger), run, connect)
    query.awaitTermination()
    return spark.read.schema(REQUESTS).parquet(run.table("requests")).drop("batch_id")
