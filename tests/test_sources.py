"""Files as inputs, the replayed export and the archive on its usual trigger. All rows are made up for the tests."""

import datetime as dt
import time
from streamtally.functions.payloads import WIRE_FIELDS
from streamtally.operators import orders
from streamtally.plans.catalog import order_replay_publish
from streamtally.sources.files import read_customers, read_products


def test_customers_from_a_file(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("customer_id,source,state\n7,web,CA\n8,,NY\n")
    given = read_customers(spark, str(tmp_path), "customer_id long, source string, state string")
    assert [tuple(r) for r in given.collect()] == [(7, "web", "CA"), (8, None, "NY")]
    assert [tuple(r) for r in read_customers(spark, str(tmp_path)).collect()] == [(7, "web", "CA"), (8, None, "NY")]


def test_products_with_commas_and_leading_zeros(spark, tmp_path):
    (tmp_path / "products.csv").write_text('product_id,category,created_at,ean,price,rating,title,vendor\n1,Cups,2026-01-01,0012345678905,9.5,0.0,"A ""big"" cup","Bell, Inc"\n')
    assert [tuple(r) for r in read_products(spark, str(tmp_path)).collect()] == [(1, "Cups", "2026-01-01", "0012345678905", 9.5, 0.0, 'A "big" cup', "Bell, Inc")]


def test_replay_publishes_every_line(spark, tmp_path):
    cells = [(1, "7", None, "", *["x"] * 6), (2, *WIRE_FIELDS)]
    spark.createDataFrame(cells, "line_no long, " + ", ".join(f"{f} string" for f in WIRE_FIELDS)).write.parquet(f"{tmp_path}/order_export_rows.parquet")
    sent = []
    order_replay_publish(spark, str(tmp_path), publish=lambda messages: sent.extend(r.value for r in messages.collect()))
    assert sent == ['{"order_id":"7","created_at":null,"discount":null,' + ",".join(f'"{f}":"x"' for f in WIRE_FIELDS[3:]) + "}",
                    "{" + ",".join(f'"{f}":"{f}"' for f in WIRE_FIELDS) + "}"]
