"""Plan properties: no Python evaluation in any job, pruned and filtered scans,
and a single JSON parse per payload."""

import re

import pytest

from test_odd_tables import JOBS
from streamtally.operators.orders import typed_orders
from streamtally.plans import orders
from streamtally.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", [j for j in JOBS if j[0] != "customers"],
                         ids=[f"{m}.{n}" for m, n, _ in JOBS if m != "customers"])
def test_no_python_evaluation(spark, base, module, name, fn):
    if name == "customer_segments_kmeans":
        pytest.skip("model fitting runs jobs of its own")
    plan = _plan(fn(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_scan_is_pruned(spark, base):
    df = orders.revenue_by_source_state(spark, base)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<customer_id:bigint,source:string,state:string>" in schemas
    assert "struct<value:binary>" in schemas


def test_payload_parsed_once(spark, base):
    df = orders.revenue_by_source_state(spark, base)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(") == 1


def test_forecast_sums_the_topic_once(spark, base):
    df = orders.daily_revenue_forecast(spark, base)
    assert "from_json(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_sessions_parse_each_payload_once(spark, base):
    df = orders.customer_order_sessions(spark, base)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_sessions_end_after_the_longest_gap_only(spark, tmp_path):
    # orders made up for the test, around multiples of 30 minutes and before 1970
    times = ["1969-12-31T23:29:59.5Z", "1969-12-31T23:59:59.5Z", "1970-01-01T00:29:59.500001Z", "2026-01-01T10:29:59Z", "2026-01-01T10:30:00Z", "2026-01-01T10:30:00Z",
             "2026-01-01T11:00:00Z", "2026-01-01T11:30:00.000001Z"]
    rows = [(0, i, f'{{"order_id": {i}, "customer_id": 7, "created_at": "{t}", "total": {i}}}'.encode()) for i, t in enumerate(times)]
    spark.createDataFrame(rows, "partition int, offset long, value binary").write.parquet(f"{tmp_path}/order_messages.parquet")
    got = orders.customer_order_sessions(spark, str(tmp_path)).orderBy("session_start").collect()
    assert [(r.orders, r.revenue, (r.session_end - r.session_start).total_seconds()) for r in got] == [(2, 1.0, 3600), (1, 2.0, 1800), (4, 18.0, 3601), (1, 7.0, 1800)]
