"""Training conversations from reply trees.

Messages name the message they answer. The best branch of each tree, from its root
to a leaf, becomes one formatted conversation with the spans that a model is trained
on. Branches are followed by repeated self-joins that double their reach: after the
n-th, every message knows its ancestor 2^n steps up and the scores on the way, so
long conversations need few joins.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from streamtally.session import saved

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Where control strings of this and other common templates begin: a backslash goes after the first character.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>)"


def escaped(text: Column) -> Column:
    """Text without control strings, from which ``unescaped`` gives back the original."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\)?", "$1")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each conversation's best branches: ``(conv_id, branch, place, role, text)``.

    ``messages`` has ``conv_id``, ``message_id`` (unique in its conversation), ``parent_id``, ``role``,
    ``text`` and ``score``. A message without a parent, or whose parent is absent, is a root. Branches
    rank by their mean score, null counting as 0; ties go to the smaller last message id. ``branch``
    and ``place`` count from 1. Messages on a circle of replies have no root and are left out,
    as are messages without a ``conv_id``, which belong to no conversation.
    """
    nodes = saved(messages.where("conv_id is not null").select("conv_id", "message_id", "parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")), "messages")
    ids = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    parent = F.when(F.col("known"), F.col("parent_id"))
    reach = saved(nodes.join(ids, ["conv_id", "parent_id"], "left")
                  .select("conv_id", "message_id", parent.alias("up"), "score", F.lit(1).cast("long").alias("depth")), "reach")
    total, steps = nodes.count(), []
    while 2 ** len(steps) <= total and not reach.where("up is not null").isEmpty():
        steps.append(reach)
        above = reach.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("s"), F.col("depth").alias("d"))
        further = reach.where("up is not null").join(above, ["conv_id", "up"]).select(
            "conv_id", "message_id", F.col("next").alias("up"), (F.col("score") + F.col("s")).alias("score"), (F.col("depth") + F.col("d")).alias("depth"))
        reach = saved(reach.where("up is null").unionByName(further), "reach")  # those that reached their root stay as they are
    rooted = reach.where("up is null")
    answered = nodes.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    order = W.partitionBy("conv_id").orderBy((F.col("score") / F.col("depth")).desc(), "message_id")
    path = saved(rooted.join(answered, ["conv_id", "message_id"], "left_anti").withColumn("branch", F.row_number().over(order))
                 .where(F.col("branch") <= branches).select("conv_id", "branch", "message_id"), "path")
    for step in reversed(steps):  # each step adds the ancestors at its distance, so every ancestor is added once
        jump = step.where("up is not null").select("conv_id", "message_id", "up")
        ancestors = path.join(jump, ["conv_id", "message_id"]).select("conv_id", "branch", F.col("up").alias("message_id"))
        path = path.unionByName(saved(ancestors, "path"))
    return (path.join(rooted.select("conv_id", "message_id", F.col("depth").alias("place")), ["conv_id", "message_id"])
            .join(nodes.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
            .select("conv_id", "branch", "place", "role", "text"))


def formatted(branches: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One conversation for each branch: ``(conv_id, branch, formatted, trained)``.

    ``trained`` has the spans of the trained role's texts in ``formatted``: ``start`` from 1 and
    ``length``, in characters. Null roles and texts count as empty.
    """
    head = F.concat(F.lit(START), escaped(F.coalesce("role", F.lit(""))), F.lit(MIDDLE))
    parts = branches.select("conv_id", "branch", "place", (F.col("role") == trained_role).alias("train"), head.alias("head"),
                            escaped(F.coalesce("text", F.lit(""))).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(W.partitionBy("conv_id", "branch").orderBy("place").rowsBetween(W.unboundedPreceding, 0)) - size
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("turn"), "train",
                    (before + F.length("head") + 1).cast("int").alias("start"), F.length("body").alias("length"))
    turns = parts.select("conv_id", "branch", turn.alias("turn")).groupBy("conv_id", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return turns.select("conv_id", "branch", F.array_join("turns.turn", "").alias("formatted"), F.transform(
        F.filter("turns", lambda t: t["train"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("trained"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation, read back as an array of ``struct<role, text>``."""
    ends = F.split(text, END.replace("|", r"\|"))
    parts = F.transform(F.slice(ends, 1, F.size(ends) - 1), lambda t: F.split(F.substring(t, len(START) + 1, 2**31 - 1), MIDDLE.replace("|", r"\|")))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def linear_messages(turns: DataFrame) -> DataFrame:
    """Reply trees without branches from ``(conv_id, turn, role, text)``: each row answers the one before it."""
    place = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.withColumn("message_id", place).select("conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                                                        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats ``(conv_id, turn, role, text)`` and digests what is read back from the result."""
    done = formatted(best_branches(linear_messages(conversations)))
    turns = done.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"),
                        F.transform("trained", lambda s: unescaped(F.col("formatted").substr(s["start"], s["length"]))).alias("trained"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("trained", "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
