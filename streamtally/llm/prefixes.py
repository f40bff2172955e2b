"""The trie of conversation prefixes: how many conversations start alike, and what a prompt cache saves.

A conversation's turns become columns of turn ids, so one ROLLUP over these columns
groups all prefixes of all conversations at once, and ``grouping_id`` tells how long each
prefix is. A conversation with more turns than columns continues in further rows, each keyed
by the node that its earlier turns reach. A second ROLLUP over the nodes sums up subtrees.

Nodes are known by two 64-bit hashes of their turns, joined by exclusive or from row to row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from streamtally.session import saved

COLUMNS = 8  # turns of one row
TURNS = [f"t{i}" for i in range(1, COLUMNS + 1)]

# ``above`` is the node before a row's first turn; ``depth`` counts the turns up to a node.
_ROLLUP = f"""
    SELECT above, {', '.join(TURNS)}, {COLUMNS} - bit_count(grouping_id()) AS level, {{measures}}
    FROM {{{{rows}}}} GROUP BY above, ROLLUP ({', '.join(TURNS)})"""

_MEMBERS = _ROLLUP.format(measures="min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest")

_SUBTREES = _ROLLUP.format(measures=f"""
    min(conv_id) AS conv_id, max(n_convs) AS n_convs, sum(leaves) AS n_leaves, sum(saved) AS saved_tokens,
    array({', '.join(f'count_if(level = {i})' for i in range(1, COLUMNS + 1))}, sum(children)) AS at_level""")


def _node(above: Column, turns: Sequence[Column], level: Column) -> Column:
    """The key of the node ``level`` turns below ``above``; ``turns`` are null from there on."""
    halves = [above[half].bitwiseXOR(F.when(level > 0, F.xxhash64(F.lit(number), *turns)).otherwise(F.lit(0).cast("long"))).alias(half)
              for number, half in enumerate("ab", 1)]
    return F.struct((above["depth"] + level).cast("long").alias("depth"), *halves)


def _grouped(spark, query: str, rows: DataFrame) -> DataFrame:
    """Nodes of a ROLLUP, without groups that are longer than their conversations or repeat the node above."""
    nodes = spark.sql(query, rows=rows)
    own = F.try_element_at(F.array(*TURNS), F.greatest("level", F.lit(1)).cast("int"))
    return nodes.where(F.when(F.col("level") == 0, F.col("above.depth") == 0).otherwise(own.isNotNull())).withColumn("last", own)


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, n_turns, above, t1, ..)``: each conversation's turns, ``COLUMNS`` to a row.

    A turn is its id, a hash of role and text, and the text's number of characters.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"), F.length(text).alias("chars"))
    told = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn.alias("t1"))
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "t1")
    rows = (told.select("*", *[F.lead("t1", i - 1).over(order).alias(f"t{i}") for i in range(2, COLUMNS + 1)],
                        (F.row_number().over(order) - 1).cast("long").alias("place"), F.count("*").over(W.partitionBy("conv_id")).alias("n_turns"))
            .where(F.col("place") % COLUMNS == 0))
    before = W.partitionBy("conv_id").orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    halves = [F.coalesce(F.bit_xor(F.xxhash64(F.lit(number), *TURNS)).over(before), F.lit(0).cast("long")).alias(half) for number, half in enumerate("ab", 1)]
    rows = rows.select("conv_id", "n_turns", F.struct(F.col("place").alias("depth"), *halves).alias("above"), *TURNS)
    if conversations is None:
        return rows
    silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(told.select("conv_id"), "conv_id", "left_anti")
    root = F.struct(*[F.lit(0).cast("long").alias(part) for part in ("depth", "a", "b")])
    return rows.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("n_turns"), root.alias("above"),
                                          *[F.lit(None).cast(told.schema["t1"].dataType).alias(t) for t in TURNS]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, from rows that are sorted by node and id; holds one batch at a time."""
    node, digest = None, None
    for batch in batches:
        keys = np.stack([c.to_numpy() for c in batch.columns[:3]])
        cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
        done = []
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            own, ids = tuple(keys[:, first].tolist()) if last else None, batch.column(3)[first:last].to_pylist()
            if not ids:
                continue
            if own == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(",".join(map(str, ids)).encode())
        yield _digest_batch(done)
    yield _digest_batch([(*node, digest.hexdigest())] if node else [])


def _digest_batch(rows: list[tuple[int, int, int, str]]) -> pa.RecordBatch:
    names, kinds = ("depth", "a", "b", "ends_sha256"), (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=list(names))


def _below(nodes: DataFrame) -> DataFrame:
    """``(node, leaves, saved, children)``: all that lies under each node whose conversations continue in further rows.

    Such a node first has the sums of its own next row. Then each doubling of the reach adds the sums of
    those further down, so that long conversations need few steps.
    """
    rows = nodes.where("above.depth > 0").groupBy(F.col("above").alias("node")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.count_if(F.col("level") == 1).alias("children"))
    links = nodes.where("continues").select("node", F.when(F.col("above.depth") > 0, F.col("above")).alias("up"))
    reach = saved(rows.join(links, "node"), "reach")
    while not reach.where("up is not null").isEmpty():
        more = reach.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        jump = reach.select(F.col("node").alias("up"), F.col("up").alias("next"))
        reach = saved(reach.join(more, "node", "left").join(jump, "up", "left").select(
            "node", (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"),
            "children", F.col("next").alias("up")), "reach")
    return reach.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root, which has none.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns count by ``turn``, null first, and null
    texts and roles as empty. ``conversations`` may name further conversations, which have no turns. A node has
    ``conv_id``, the smallest of its conversations; ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes from it on; ``saved_tokens``, the characters from it on that are told more
    than once; and ``ends_sha256``, a digest of the conversations that end there. Turns without a ``conv_id``
    are left out, and no conversations give no rows.
    """
    spark = turns.sparkSession
    rows = saved(turn_rows(turns, conversations), "turns")
    members = _grouped(spark, _MEMBERS, rows)
    depth = F.col("above.depth") + F.col("level")
    nodes = saved(members.select("above", *TURNS, "level", "conv_id", "n_convs", _node(F.col("above"), TURNS, F.col("level")).alias("node"),
                                 (F.col("longest") == depth).cast("long").alias("leaves"), ((F.col("level") == COLUMNS) & (F.col("longest") > depth)).alias("continues"),
                                 F.coalesce((F.col("n_convs") - 1) * F.col("last.chars"), F.lit(0)).alias("saved")), "nodes")
    further = nodes.where("continues").join(_below(nodes).select("node", F.col("leaves").alias("l"), F.col("saved").alias("s"), "children"), "node").select(
        "above", *TURNS, "level", "conv_id", "n_convs", F.col("l").alias("leaves"), (F.col("saved") + F.col("s")).alias("saved"), "children")
    whole = nodes.where("not continues").select("above", *TURNS, "level", "conv_id", "n_convs", "leaves", "saved", F.lit(0).cast("long").alias("children"))
    shorter = [F.when(F.col("level") > i, F.col(t)) for i, t in enumerate(TURNS, 1)]
    level = F.col("level")
    trie = saved(_grouped(spark, _SUBTREES, whole.unionByName(further)).select(
        _node(F.col("above"), TURNS, level).alias("node"), F.when(level > 0, _node(F.col("above"), shorter, level - 1)).alias("parent"),
        "conv_id", "n_convs", F.col("at_level")[level].alias("n_children"), "n_leaves", "saved_tokens"), "trie")
    # Most nodes may lie right under the root, so its id is looked up once and not joined.
    root = trie.where("parent is null").select("conv_id").first()
    first = trie.where("node.depth <= 1").withColumn("parent_conv_id", F.when(F.col("node.depth") == 1, F.lit(root and root.conv_id).cast("long")))
    deeper = trie.where("node.depth > 1").join(trie.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    last = F.col("n_turns") - F.col("above.depth")
    ends = rows.where(last <= COLUMNS).select(_node(F.col("above"), TURNS, last).alias("node"), "conv_id").select("node.*", "conv_id")
    digests = ends.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv_id").mapInArrow(
        _digests, "depth long, a long, b long, ends_sha256 string").select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")
    return first.unionByName(deeper).join(digests, "node", "left").select(
        "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
