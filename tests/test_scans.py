"""Bucketed ordered scans and label propagation against brute-force versions on
generated rows with a hot key, null keys and ties."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamtally.operators.components import group_components
from streamtally.operators.sequences import previous_in_order, prior_running_max, running_sum_in_order


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1)
    out = []
    for i in range(n):
        key = 0 if rnd.random() < 0.35 else (None if rnd.random() < 0.05 else rnd.randint(1, 40))
        ts = t0 + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        out.append((i, key, ts, float(rnd.randint(-50, 50)), rnd.randint(0, 3)))
    return out


def test_previous_in_order_matches_window(spark):
    df = spark.createDataFrame(_rows(), "id long, k int, ts timestamp, v double, tie int")
    got = previous_in_order(df, ["k"], "ts", ["tie", "id"], value="v", bucket_seconds=600, prev_name="p")
    w = Window.partitionBy("k").orderBy("ts", "tie", "id")
    want = df.select("id", F.lag("v").over(w).alias("p"), F.row_number().over(w).cast("int").alias("seq"))
    a = {r.id: (r.p, r.seq) for r in got.select("id", "p", "seq").collect()}
    b = {r.id: (r.p, r.seq) for r in want.collect()}
    assert a == b


def test_running_sum_matches_window(spark):
    df = spark.createDataFrame(_rows(seed=5), "id long, k int, ts timestamp, v double, tie int")
    got = running_sum_in_order(df, ["k"], "ts", ["tie", "id"], value="v", bucket_seconds=900, out="s")
    w = Window.partitionBy("k").orderBy("ts", "tie", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("s"))
    assert {r.id: r.s for r in got.select("id", "s").collect()} == {r.id: r.s for r in want.collect()}


def test_prior_running_max_matches_global_window(spark):
    rows = [(i, k, ts, None if i % 17 == 0 else v, tie) for i, k, ts, v, tie in _rows(seed=7)]
    df = spark.createDataFrame(rows, "id long, k int, ts timestamp, v double, tie int")
    got = prior_running_max(df, "ts", "v", ["tie", "id"], bucket_seconds=300, out="m")
    w = Window.orderBy("ts", "tie", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.max("v").over(w).alias("m"))
    assert {r.id: r.m for r in got.select("id", "m").collect()} == {r.id: r.m for r in want.collect()}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    members = [(rnd.randint(1, 300), f"e{rnd.randint(1, 220)}") for _ in range(400)]
    members += [(n, "hot") for n in range(500, 560)]          # one group shared by many nodes
    nodes = list(range(1, 301)) + list(range(500, 560)) + [900]  # 900 has no group
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_group = {}
    for n, g in members:
        by_group.setdefault(g, []).append(n)
    for ns in by_group.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = group_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(members, "node long, group string"))
    assert {r.node: (r.component_id, r.size) for r in got.collect()} == {n: (comp[n], sizes[comp[n]]) for n in nodes}
