"""The link-sharing site's data rules as DataFrame operations: validating posts
and votes, counting points, ranking links and reading the store's list replies.

Votes are tallied per link id before any join, so a link receiving a large
share of all votes is one row after the map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.forms import (BAD_ESCAPE, CONTROL, clean_text, form_fields, form_value, has_field,
                                         link_id, normalize_url, points_label)

SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"

LINK_ELEMENT = T.StructType([
    T.StructField("ID", T.LongType()), T.StructField("Points", T.LongType()),
    T.StructField("URL", T.StringType()), T.StructField("Title", T.StringType()),
])
LINK_DOCUMENT = T.StructType([T.StructField("Links", T.ArrayType(T.StringType()))])


def post_intake(posts: DataFrame) -> DataFrame:
    """Validate each submission, normalise its URL and derive its 16-bit link id.

    reject_reason, first match: 'bad form', 'empty url', 'invalid url',
    'empty title'; null when accepted. Rejected rows carry no url_norm, link_id
    or event_json.
    """
    fields = form_fields(F.col("form"))
    staged = posts.select("submission_id", "received_at", "form",
                          clean_text(form_value(fields, "url")).alias("url"),
                          clean_text(form_value(fields, "title")).alias("title"))
    url = F.col("url")
    invalid_url = url.rlike(CONTROL) | url.startswith(":") | url.rlike(BAD_ESCAPE)
    reason = (F.when(F.col("form").rlike(BAD_ESCAPE), F.lit("bad form"))
              .when(F.coalesce(url, F.lit("")) == "", F.lit("empty url"))
              .when(invalid_url, F.lit("invalid url"))
              .when(F.coalesce(F.col("title"), F.lit("")) == "", F.lit("empty title")))
    checked = staged.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    url_norm = F.when(accepted, normalize_url(url))
    with_norm = checked.withColumn("url_norm", url_norm).withColumn("link_id", link_id(F.col("url_norm")))
    event = F.when(accepted, F.to_json(F.struct(F.col("link_id").alias("ID"), F.col("url_norm").alias("URL"),
                                                F.col("title").alias("Title"))))
    return with_norm.withColumn("event_json", event)


def vote_intake(votes: DataFrame) -> DataFrame:
    """Accept a vote whose id, from the body or else the query string, is a signed
    decimal integer that fits 64 bits. Existence of the link is not checked."""
    body, query = form_fields(F.col("form")), form_fields(F.col("query"))
    id_text = (F.when(has_field(body, "id"), form_value(body, "id"))
               .otherwise(form_value(query, "id")))
    staged = votes.select("vote_id", "received_at", id_text.alias("id_text"))
    parsed = F.when(F.col("id_text").rlike(SIGNED_INTEGER), F.col("id_text").try_cast("bigint"))
    return (staged.withColumn("link_id", parsed)
            .withColumn("reject_reason", F.when(F.col("link_id").isNull(), F.lit("invalid id"))))


def vote_events(intake: DataFrame) -> DataFrame:
    """The store's event, JSON text ``{"ID": link_id}``, for each accepted vote."""
    return accepted_votes(intake).select("vote_id", F.to_json(F.struct(F.col("link_id").alias("ID"))).alias("event_json"))


def accepted_posts(intake: DataFrame) -> DataFrame:
    return intake.where(F.col("reject_reason").isNull())


def accepted_votes(intake: DataFrame) -> DataFrame:
    return intake.where(F.col("reject_reason").isNull())


def post_summary(posts: DataFrame) -> DataFrame:
    """Per link id: earliest accepted post's URL and title, posts, distinct URLs."""
    first = F.min(F.struct("received_at", "submission_id", "url_norm", "title")).alias("_first")
    return (posts.groupBy("link_id")
            .agg(first, F.count(F.lit(1)).alias("posts"), F.count_distinct("url_norm").alias("distinct_urls"))
            .select("link_id", F.col("_first.url_norm").alias("url"), F.col("_first.title").alias("title"),
                    "posts", "distinct_urls"))


def vote_counts(votes: DataFrame) -> DataFrame:
    return votes.groupBy("link_id").agg(F.count(F.lit(1)).alias("points"))


def link_points(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """One row per posted link id with its points; votes for unposted ids are ignored."""
    summary = post_summary(posts)
    return (summary.join(vote_counts(votes), "link_id", "left")
            .select("link_id", "url", "title", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                    "posts", "distinct_urls"))


def leaderboard(points: DataFrame) -> DataFrame:
    """Links ranked 1..n by points descending then id, with points labels.

    The ranking window is global; its input is one row per 16-bit link id, so
    at most 65,536 rows reach that task.
    """
    w = Window.orderBy(F.col("points").desc(), F.col("link_id").asc())
    return points.select(F.row_number().over(w).cast("bigint").alias("rank"), "link_id", "url", "title", "points",
                         points_label(F.col("points")).alias("points_label"))


def explode_links(replies: DataFrame, keep: Sequence[str] = ("reply_id",)) -> DataFrame:
    """Link rows from successful '/' replies: position as rank, missing fields as 0 or ''. ``keep`` names the reply's columns to carry along."""
    ok = replies.where((F.col("route") == "/") & F.col("status").between(200, 299))
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    kinds = F.expr("transform(try_variant_get(try_parse_json(body), '$.Links', 'array<variant>'), x -> schema_of_variant(x))")
    doc = ok.where(alone).select(*keep, F.from_json("body", LINK_DOCUMENT)["Links"].alias("element"), kinds.alias("kind"))
    elements = doc.select(*keep, F.posexplode(F.arrays_zip("element", "kind")).alias("pos", "e")).select(*keep, "pos", "e.*")
    objects = elements.where(F.col("kind").startswith("OBJECT"))
    parsed = objects.select(*keep, (F.col("pos") + 1).cast("bigint").alias("rank"),
                            F.from_json("element", LINK_ELEMENT).alias("e"))
    points = F.coalesce(F.col("e.Points"), F.lit(0)).cast("bigint")
    return parsed.select(*keep, "rank",
                         F.coalesce(F.col("e.ID"), F.lit(0)).cast("bigint").alias("link_id"),
                         points.alias("points"),
                         F.coalesce(F.col("e.URL"), F.lit("")).alias("url"),
                         F.coalesce(F.col("e.Title"), F.lit("")).alias("title"),
                         points_label(points).alias("points_label"))


def failed_replies(replies: DataFrame, max_bytes: int = 1024) -> DataFrame:
    """Replies outside 2xx with the first ``max_bytes`` bytes of their body."""
    body = F.encode(F.col("body"), "UTF-8")
    return (replies.where(~F.col("status").between(200, 299))
            .select("reply_id", "received_at", "route", "status",
                    F.substring(body, 1, max_bytes).alias("body_head"),
                    F.octet_length(F.col("body")).cast("int").alias("body_bytes")))
