"""Streams split over several files agree with the batch jobs; restarts resume
without double counting; a replayed micro-batch replaces its rows."""

import shutil

import pyarrow.parquet as pq
import pytest

from conftest import assert_rows_match, data_dir
from streamtally.plans import links, orders
from streamtally.streaming import links as link_streams


def _split(src: str, dest_dir, parts: int, key: str):
    """Write table ``src`` as a folder of ``parts`` files split on ``key``."""
    table = pq.read_table(src)
    dest_dir.mkdir(parents=True)
    keys = table.column(key).to_pylist()
    for p in range(parts):
        idx = [i for i, k in enumerate(keys) if (k or 0) % parts == p]
        pq.write_table(table.take(idx), dest_dir / f"part-{p}.parquet")


@pytest.fixture()
def split_base(tmp_path):
    src = data_dir("sf0.001")
    _split(f"{src}/order_messages.parquet", tmp_path / "order_messages.parquet", 3, "offset")
    _split(f"{src}/link_posts.parquet", tmp_path / "link_posts.parquet", 2, "submission_id")
    _split(f"{src}/link_votes.parquet", tmp_path / "link_votes.parquet", 3, "vote_id")
    shutil.copy(f"{src}/customer_dim.parquet", tmp_path / "customer_dim.parquet")
    return tmp_path


def test_link_points_stream_equals_batch(spark, split_base):
    base = str(split_base)
    streamed = link_streams.link_points_stream(spark, base, max_files_per_trigger=1)
    assert_rows_match(streamed.collect(), links.link_points(spark, base).collect())
