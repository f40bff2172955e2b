"""Every batch job runs on the small tables with nulls, repeated rows and repeated
keys, under ANSI mode, and keeps its column names."""

import inspect

import pytest

from conftest import data_dir
from streamtally.plans import audits, buyers, catalog, changelog, customers, incidents, links, logs, orders
from streamtally.streaming import sales

MODULES = (audits, buyers, orders, logs, links, changelog, catalog, customers, incidents, sales)
JOBS = [(m.__name__.rsplit(".", 1)[1], name, fn) for m in MODULES
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]]


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_job_runs_on_odd_tables(spark, module, name, fn):
    import os
    odd = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    df = fn(spark, odd)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert rows is not None
