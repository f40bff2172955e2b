"""Jobs that find failures across the site's logs, its link store's replies and its votes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.timeparts import seconds_between
from streamtally.operators import links, logs
from streamtally.operators.sequences import running_sum_in_order
from streamtally.plans.logs import access_log_dedup
from streamtally.sources.tables import read_table

# Widths in seconds of the time grids on which spans meet events: from one second to about half a year.
GRIDS = tuple(8 ** k for k in range(9))


def outages(requests: DataFrame, least_requests: int = 2) -> DataFrame:
    """``(host, started_at, ended_at, recovered_at, requests)``: each longest run of moments at which all of a host's requests failed.

    Requests of one host with equal ``ts`` form a moment. Successful moments are counted along each host's time, day by day,
    so failed moments with an equal count lie in one run, which the next success ends.
    """
    moments = requests.groupBy("host", "ts").agg(F.count(F.lit(1)).alias("requests"), F.max(F.col("status").between(200, 299).cast("int")).alias("fine"))
    counted = running_sum_in_order(moments, ["host"], "ts", value="fine", out="successes")
    failed = F.col("fine") == 0
    runs = counted.groupBy("host", (F.col("successes") - F.col("fine")).alias("run")).agg(
        F.min(F.when(failed, F.col("ts"))).alias("started_at"), F.max(F.when(failed, F.col("ts"))).alias("ended_at"),
        F.max(F.when(~failed, F.col("ts"))).alias("recovered_at"), F.sum(F.when(failed, F.col("requests"))).alias("requests"))
    return runs.where(F.col("requests") >= least_requests).drop("run")


def with_events(spans: DataFrame, events: DataFrame, start: str, end: str, at: str) -> DataFrame:
    """Each span with each event from its ``start`` to its ``end``, both included; a span without events keeps null ones.

    A span meets events on the finest grid that is no finer than its length, in at most two cells. So pairs are
    looked at only where the times are close, for spans of milliseconds as for spans of months.
    """
    length = seconds_between(end, start)
    grid = F.coalesce(*[F.when(length <= g, F.lit(g)) for g in GRIDS[:-1]], F.lit(GRIDS[-1]))

    def cell(c: str, width):
        return F.floor(F.unix_micros(c) / (width.cast("bigint") * 1_000_000))
    placed = spans.withColumn("_grid", grid).withColumn("_cell", F.explode(F.sequence(cell(start, F.col("_grid")), cell(end, F.col("_grid")))))
    dealt = events.withColumn("_width", F.explode(F.array(*[F.lit(g) for g in GRIDS]))).withColumn("_at_cell", cell(at, F.col("_width")))
    within = (F.col("_grid") == F.col("_width")) & (F.col("_cell") == F.col("_at_cell")) & F.col(at).between(F.col(start), F.col(end))
    return placed.join(dealt, within, "left").drop("_grid", "_cell", "_width", "_at_cell")


def explained_outages(spans: DataFrame, errors: DataFrame, failures: DataFrame) -> DataFrame:
    """Outages with the application errors ``(received_at, msg)`` and link-store failures ``(received_at)`` logged meanwhile."""
    events = errors.select(F.col("received_at").alias("at"), F.lit(True).alias("app"), "msg").unionByName(
        failures.select(F.col("received_at").alias("at"), F.lit(False).alias("app"), F.lit(None).cast("string").alias("msg")))
    per_message = with_events(spans, events, "started_at", "ended_at", "at").groupBy(*spans.columns, "app", "msg").agg(F.count("at").alias("n"))
    # The most frequent message, of several the first by code points.
    top = F.min(F.when(F.col("app") & F.col("msg").isNotNull(), F.struct((-F.col("n")).alias("n"), "msg")))
    return per_message.groupBy(*spans.columns).agg(
        F.coalesce(F.sum(F.when(F.col("app"), F.col("n"))), F.lit(0)).alias("app_errors"), top["msg"].alias("top_error"),
        F.coalesce(F.sum(F.when(~F.col("app"), F.col("n"))), F.lit(0)).alias("store_failures"))


def site_outages(spark: SparkSession, base: str) -> DataFrame:
    """Each stretch in which a web host failed every request, at least two, with the errors logged meanwhile.

    A line that was shipped twice counts once.
    """
    requests = logs.requests(logs.parse_access_log(access_log_dedup(spark, base)))
    errors = logs.parse_app_log(read_table(spark, base, "app_log_lines")).where("level = 'error'")
    found = explained_outages(outages(requests), errors, links.failed_replies(read_table(spark, base, "store_replies")))
    return found.select("host", "started_at", "ended_at", "recovered_at", "requests", "app_errors", "top_error", "store_failures")


def miscounted_links(listed: DataFrame, votes: DataFrame, keep: Sequence[str] = ("reply_id", "rank", "backend")) -> DataFrame:
    """Listed links ``(*keep, received_at, link_id, points)`` whose points aren't the number of ``votes`` received by then.

    Votes and listings of a link are put in one order of time, and votes are counted along it day by day, so
    neither a popular link nor a long history lands in one task.
    """
    cast = votes.where("received_at is not null").groupBy("link_id", "received_at").agg(F.count(F.lit(1)).alias("votes"))
    rows = listed.select(*keep, "received_at", "link_id", F.col("points").alias("reported"), F.lit(0).cast("bigint").alias("votes"), F.lit(1).alias("listing"))
    both = rows.unionByName(cast.withColumn("listing", F.lit(0)), allowMissingColumns=True)
    counted = running_sum_in_order(both, ["link_id"], "received_at", ["listing"], value="votes", out="counted")
    return counted.where("listing = 1 and reported <> counted").select(*keep, "received_at", "link_id", "reported", "counted")


def link_store_audit(spark: SparkSession, base: str) -> DataFrame:
    """Listed links whose points differ from the accepted votes received by then, so that lost or doubled votes show."""
    listed = links.explode_links(read_table(spark, base, "store_replies"), keep=("reply_id", "backend", "received_at"))
    votes = links.accepted_votes(links.vote_intake(read_table(spark, base, "link_votes")))
    return miscounted_links(listed, votes)
