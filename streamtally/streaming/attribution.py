"""Credits votes to the postings that brought them, as both arrive.

Two streams are joined: each accepted vote meets the posts of its link in the day before it. Either side
may come first, as the join keeps both until no partner can arrive any more. A popular link's votes are dealt to
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import links as ops
from streamtally.operators.orders import salted_join
from streamtally.streaming.changelog import append_batch
from streamtally.streaming.runner import RunDirs, new_run, start, table_stream

CREDITS = "vote_id long, link_id long, received_at timestamp, post struct<posted_at: timestamp, submission_id: long>, batch_id long"


def vote_credits(posts: DataFrame, votes: DataFrame, reach: str = "24 hours", lateness: str | None = None) -> DataFrame:
    """``(vote_id, link_id, received_at, post)``: every accepted vote once without a post, and once for each post within ``reach`` before it.

    ``lateness`` bounds how much later than newer ones rows may arrive. Posts and votes past it are
    forgotten; without it, all are kept.
    """
    posted = ops.accepted_posts(ops.post_intake(posts)).select("link_id", F.col("received_at").alias("posted_at"), "submission_id")
    voted = ops.accepted_votes(ops.vote_intake(votes)).select("vote_id", "link_id", "received_at")
    if lateness:
        posted, voted = posted.withWatermark("posted_at", lateness), voted.withWatermark("received_at", lateness)
    near = (F.col("posted_at") <= F.col("received_at")) & (F.col("received_at") <= F.col("posted_at") + F.expr(f"INTERVAL {reach}"))
    post = F.struct("posted_at", "submission_id").alias("post")
    matched = salted_join(voted, posted, ["link_id"]).where(near).select("vote_id", "link_id", "received_at", post)
    return voted.withColumn("post", F.lit(None).cast(matched.schema["post"].dataType)).unionByName(matched)


def _best(credits: DataFrame) -> DataFrame:
    """One row per vote with its latest post, of equally late ones that with the greatest id."""
    return credits.groupBy("vote_id", "link_id", "received_at").agg(F.max("post").alias("post"))


def vote_attribution(spark: SparkSession, base: str, lateness: str | None = None, run: RunDirs | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each accepted vote with its link's latest post in the 24 hours before it, after all that has arrived.

    Called again with the same ``run``, it goes on with the rows that are new since; a batch that runs again
    replaces its rows.
    """
    run = run or new_run(spark, "vote_attribution")
    credits = vote_credits(table_stream(spark, base, "link_posts", max_files_per_trigger), table_stream(spark, base, "link_votes", max_files_per_trigger), lateness=lateness)
    query = start(credits, run.checkpoint, foreach_batch=lambda batch, batch_id: append_batch(_best(batch), batch_id, run.table(), stamp=False))
    query.awaitTermination()
    return _best(spark.read.schema(CREDITS).parquet(run.table())).select(
        "vote_id", "link_id", "received_at", F.col("post.submission_id").alias("submission_id"), F.col("post.posted_at").alias("posted_at"))
