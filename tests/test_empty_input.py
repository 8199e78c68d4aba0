"""Every job over tables with no rows: no failures, and the documented
results for an empty input."""

import inspect

import pytest
from data_folders import data_root

from msgflow.plans import batch
from msgflow.streaming import runs

TABLES = ["raw_messages", "enriched_messages", "group_offsets", "text_rows"]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(f"{data_root()}/sf0.001/{t}.parquet").limit(0).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder


def _jobs(module):
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ == module.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                yield name, fn


@pytest.mark.parametrize("name,job", list(_jobs(batch)) + list(_jobs(runs)), ids=lambda v: v if isinstance(v, str) else "")
def test_job_on_empty_tables(spark, empty_dir, name, job):
    rows = job(spark, empty_dir).collect()
    if name in ("raw_parity_counts", "parity_counts", "count_stream"):
        assert [tuple(r) for r in rows] == [(None, None)]
    elif name == "count_snapshots":
        # The empty file makes one micro-batch, whose totals are null.
        assert [tuple(r) for r in rows] == [(0, None, None)]
    else:
        assert rows == []
