"""Frequent record keys against exact counts."""

from collections import Counter

import models as M
from msgflow.operators import frequent_keys as K
from msgflow.plans import batch as B


def test_frequent_keys(spark, data_dir):
    records = {(r["topic"], r["partition"], r["offset"]): r for r in M.table(data_dir, "raw_messages")}
    counts, totals = Counter(), Counter()
    for (topic, _, _), r in records.items():
        if r["key"] is not None:
            day = r["timestamp"].replace(tzinfo=None, hour=0, minute=0, second=0, microsecond=0)
            counts[topic, day, bytes(r["key"])] += 1
            totals[topic, day] += 1
    want = {(*k, n, totals[k[:2]]) for k, n in counts.items() if n >= 0.01 * totals[k[:2]]}
    got = B.frequent_keys(spark, data_dir)
    assert got.columns == ["topic", "start", "key", "records", "keyed_records"]
    rows = [(r.topic, r.start, bytes(r.key), r.records, r.keyed_records) for r in got.collect()]
    assert want and set(rows) == want and len(rows) == len(want)


def test_more_keys_than_a_summary_follows(spark):
    # Made-up records: every tenth has key 0, every twentieth key 1, all others keys of their own.
    key = "case when id % 10 = 0 then '0' when id % 20 = 1 then '1' else concat('k', id) end"
    at = "timestamp_seconds(1767225600 + id % 48 * 3600) as timestamp"
    rows = spark.range(100_000).selectExpr(f"cast({key} as binary) as key", "'t' as topic", at)
    found = K.frequent_keys(K.hourly_keys(rows, 1000), 0.02, 2 * K.DAY).collect()
    assert {bytes(r.key) for r in found} == {b"0", b"1"} and {r.keyed_records for r in found} == {100_000}
    assert K.frequent_keys(K.hourly_keys(rows.limit(0))).count() == 0
