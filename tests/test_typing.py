"""Typing rules of order payloads on hand-written messages (made up for the test),
in a session whose time zone is not UTC and with ANSI mode on."""

import datetime as dt
import math

from pyspark.sql import functions as F

from streamtally.operators.orders import customer_key, quarantine, typed_orders

UTC = dt.timezone.utc


def _records(spark, payloads):
    rows = [(i, None if p is None else bytearray(p.encode("utf-8") if isinstance(p, str) else p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "offset long, value binary").withColumn("partition", F.lit(0))


def _typed(spark, payloads):
    rows = typed_orders(_records(spark, payloads), keep=("offset",)).orderBy("offset").collect()
    return [r.asDict() for r in rows]


def _instant(v):
    return v.astimezone(UTC) if v is not None else None


def test_well_formed_message(spark):
    msg = ('{"order_id": 1, "created_at": "2020-03-01T02:00:00.250+05:30", "discount": null, '
           '"product_id": 14, "quantity": 2, "subtotal": 40.0, "tax": 2.5, "total": 42.5, "customer_id": 7}')
    r = _typed(spark, [msg])[0]
    assert r["order_id"] == "1" and r["product_id"] == "14" and r["customer_id"] == "7"
    assert _instant(r["created_at"]) == dt.datetime(2020, 2, 29, 20, 30, 0, 250000, tzinfo=UTC)
    assert (r["quantity"], r["subtotal"], r["discount"], r["total"], r["tax"]) == (2, 40.0, None, 42.5, 2.5)


def test_dirty_fields(spark):
    rows = _typed(spark, [
        '{"created_at": "x", "quantity": 2.0, "total": "NaN", "discount": NaN}',
        '{"created_at": "2026-01-07 14:01:05", "quantity": "2.7", "total": "12.5"}',
        '{"created_at": "2026-01-07T14:01:05Z", "quantity": "1e2"}',
        '{"created_at": "2026-01-07", "quantity": "3000000000"}',
        '{"created_at": "2026-01-07T14:01:05+0530", "quantity": " 3 ", "total": "abc"}',
        '{"quantity": "x", "tax": "Infinity", "customer_id": 37.0}',
    ])
    assert rows[0]["created_at"] is None and rows[0]["quantity"] == 2
    assert math.isnan(rows[0]["total"]) and rows[0]["discount"] is None
    assert _instant(rows[1]["created_at"]) == dt.datetime(2026, 1, 7, 14, 1, 5, tzinfo=UTC)
    assert rows[1]["quantity"] == 2 and rows[1]["total"] == 12.5
    assert _instant(rows[2]["created_at"]) == dt.datetime(2026, 1, 7, 14, 1, 5, tzinfo=UTC)
    assert rows[2]["quantity"] is None
    assert rows[3]["created_at"] is None and rows[3]["quantity"] is None
    assert rows[4]["created_at"] is None and rows[4]["quantity"] == 3 and rows[4]["total"] is None
    assert rows[5]["quantity"] is None and rows[5]["tax"] is None and rows[5]["customer_id"] == "37.0"


def test_unusable_payloads_give_null_rows(spark):
    rows = _typed(spark, ["{bad", "", None, "[1, 2]", '{"order_id": 5, "total": ', b"\xff\xfe{}", "{}"])
    for r in rows:
        assert all(r[c] is None for c in r if c != "offset")


def test_quarantine_reasons(spark):
    recs = _records(spark, ["{bad", "", None, "[1]", '{"order_id": "x"}', b'\xff{"a": 1}'])
    got = {r.offset: (r.reason, r.raw) for r in quarantine(recs, keep=("offset",)).collect()}
    assert got[0] == ("malformed", "{bad") and got[1] == ("empty", "") and got[2] == ("null", None)
    assert got[3][0] == "malformed" and got[5][0] == "malformed" and 4 not in got


def test_customer_key_rule(spark):
    df = spark.createDataFrame([(v,) for v in ["007", "7.0", "x", " 12", "+5", "-3", "1e2", None, "9" * 30, "161."]],
                               "c string")
    got = [r.k for r in df.select(customer_key("c").alias("k")).collect()]
    assert got == [7, 7, None, 12, 5, -3, None, None, None, 161]


def test_text_that_only_starts_like_a_number_spoils_the_object(spark):
    rows = _typed(spark, ['{"order_id": %s, "total": 5, "tax": NaN}' % v for v in ("012", "1.", "-", "1e5.3", "7x", "-0", "1.50")])
    assert [(r["order_id"], r["total"]) for r in rows] == [(None, None)] * 5 + [("-0", 5.0), ("1.50", 5.0)]
