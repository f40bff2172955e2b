"""Values that are easy to misread: long ids, long log lines, text around JSON documents.

All messages, lines and rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from streamtally.functions.logs import logfmt_map, strip_trailing_cr
from streamtally.operators import changelog, links, logs, orders
from streamtally.operators.components import star_components


def records(spark, *values):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(0, i, at, v.encode()) for i, v in enumerate(values)], "partition int, offset long, timestamp timestamp, value binary")


def test_numbers_keep_their_digits(spark):
    given = records(spark, '{"order_id": "a\\": 5,", "customer_id": 12345678.0, "product_id": 37.00, "quantity": 1e2, "total": 2.5}',
                    '{"order_id": 1, "customer_id": NaN, "total": NaN, "quantity": 3.0}', '{"order_id": "NaN", "total": "NaN"}')
    a, b, c = sorted(orders.typed_orders(given, keep=("offset",)).collect())
    assert (a.order_id, a.customer_id, a.product_id, a.quantity, a.total) == ('a": 5,', "12345678.0", "37.00", None, 2.5)
    assert (b.order_id, b.customer_id, b.total, b.quantity) == ("1", None, None, 3)
    assert c.order_id == "NaN" and c.total != c.total


def test_orders_of_long_customer_ids_count(spark):
    given = records(spark, '{"customer_id": 12345678.0, "total": 2}', '{"customer_id": 10000000.0, "total": 3}')
    customers = spark.createDataFrame([(12345678, "web", "CA"), (10000000, "web", "CA")], "customer_id long, source string, state string")
    assert [tuple(r) for r in orders.sales_totals(orders.typed_orders(given), customers).collect()] == [("web", "CA", 5.0)]


def test_only_whole_objects_are_usable(spark):
    good = ['\n\t{"order_id": 1} ', '{}']
    bad = ['{"order_id": "x"} junk', "{'order_id': 1}", '{} {}', '[{}]', '', '{"order_id": 007}']
    assert [r.offset for r in orders.quarantine(records(spark, *good, *bad)).orderBy("offset").collect()] == list(range(2, 8))


def test_salted_join_equals_plain_join(spark):
    rows = spark.createDataFrame([(1 if i % 3 else i, float(i)) for i in range(200)], "key long, amount double")
    dim = spark.createDataFrame([(i // 2, str(i)) for i in range(100)], "key long, name string")
    assert sorted(orders.salted_join(rows, dim, ["key"]).collect()) == sorted(rows.join(dim, "key").collect())


def test_long_quoted_values(spark):
    line = 'level=error msg="' + 'a\\"' * 100_000 + '" next=1'
    row = spark.createDataFrame([(line,)], "line string").select(logfmt_map(F.col("line")).alias("m")).first()
    assert row.m["msg"] == 'a"' * 100_000 and row.m["next"] == "1"


def test_one_carriage_return_is_stripped(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\n",)], "line string")
    assert [r[0] for r in df.select(strip_trailing_cr(F.col("line"))).collect()] == ["a\r", "a", "a\n"]


def test_vote_ids_are_whole_integers(spark):
    rows = [(i, dt.datetime(2026, 1, 1), "a", "", f"id={v}") for i, v in enumerate(("42", "42%0A", "42%0D", "-1"))]
    got = links.vote_intake(spark.createDataFrame(rows, "vote_id long, received_at timestamp, instance string, query string, form string"))
    assert [r.link_id for r in got.orderBy("vote_id").collect()] == [42, None, None, -1]


def test_traffic_of_an_empty_log(spark):
    empty = spark.createDataFrame([], "ts timestamp, method string, status int, duration_ms long")
    assert [tuple(r) for r in logs.traffic_profile(empty).collect()] == [(0, None, None, None, None, None)]


def test_changelog_rules(spark):
    at = lambda s: dt.datetime(2026, 1, 1, 0, 0, s)
    rows = [("web", "CA", None, at(0), 0), ("web", "CA", float("nan"), at(1), 1), ("web", "CA", float("nan"), at(1), 1)]
    log = spark.createDataFrame(rows, "source string, state string, total_sum_amount double, processed_at timestamp, batch_id long")
    assert changelog.drop_replays(changelog.with_runs(log)).count() == 2
    assert [(r.batch_id, r.previous) for r in changelog.regressions(log).collect()] == [(1, None)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert star_components(chain).groupBy("component_id").count().collect() == [(0, 3001)]


def test_only_objects_of_whole_link_documents(spark):
    bodies = ['{"Links": ["{\\"ID\\": 1}", {"ID": 2, "URL": "u"}, null, 5]}', '{"Links": [{"ID": 3}]} junk', '{"links": [{"ID": 4}]}', None]
    replies = spark.createDataFrame([(i, "/", 200, b) for i, b in enumerate(bodies)], "reply_id long, route string, status int, body string")
    assert [(r.reply_id, r["rank"], r.link_id, r.url) for r in links.explode_links(replies).collect()] == [(0, 2, 2, "u")]


def test_nested_ids_stay_as_written(spark):
    given = records(spark, '{"note": {"order_id": [1.50]}, "order_id": {"x": 1.50,  "y": [1, "}"]}, "product_id": "{\\"a\\": 1.0}", "customer_id": [2.0, 3], "total": 1.50}')
    row = orders.typed_orders(given).first()
    assert (row.order_id, row.product_id, row.customer_id, row.total) == ('{"x": 1.50,  "y": [1, "}"]}', '{"a": 1.0}', "[2.0, 3]", 1.5)


def test_numbers_that_a_parser_would_reword(spark):
    texts = ["-0", "1.0", "9999999.0", "10000000.0", "0.5", "-7", "1" + "0" * 30, "2.50", "1e2", "0.0001"]
    given = records(spark, *[f'{{"order_id": {x}, "product_id":{x},"total": {x}, "quantity": {x}}}' for x in texts])
    rows = orders.typed_orders(given, keep=("offset",)).orderBy("offset").collect()
    assert [(r.order_id, r.product_id, r.total) for r in rows] == [(x, x, float(x)) for x in texts]
    assert [r.quantity for r in rows] == [0, 1, 9999999, 10000000, 0, -7, None, 2, None, 0]
    amounts = spark.createDataFrame([(x,) for x in ("1e-7", "0.00001", "123456789.25", "1e400")], "x string")
    cells = [f'{{"order_id": 1, "total": {r.x}}}' for r in amounts.collect()]
    assert [r.total for r in orders.typed_orders(records(spark, *cells), keep=("offset",)).orderBy("offset").collect()] == [1e-7, 0.00001, 123456789.25, float("inf")]
