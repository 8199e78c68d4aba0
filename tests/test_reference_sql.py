"""Offset, commit, lag and dedupe jobs against their SQL statement in DuckDB."""

from collections import Counter

import duckdb
import pytest

from msgflow.operators import dedupe, offsets
from msgflow.plans import batch as B

CASES = [
    (B.offset_ranges, offsets.OFFSET_RANGES_SQL),
    (B.latest_commits, offsets.LATEST_COMMITS_SQL),
    (B.consumer_lag, offsets.CONSUMER_LAG_SQL),
    (B.dedupe_redeliveries, dedupe.DEDUPE_REDELIVERIES_SQL),
]


def _norm(row):
    out = []
    for v in row:
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            v = v.replace(tzinfo=None)
        if isinstance(v, (bytearray, memoryview)):
            v = bytes(v)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["raw_messages", "group_offsets"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = Counter(_norm(r) for r in con.execute(sql).fetchall())
    got = Counter(_norm(tuple(r)) for r in job(spark, data_dir).collect())
    assert got == want
