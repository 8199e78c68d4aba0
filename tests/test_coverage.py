"""Enrichment coverage and republishing against a plain-Python model."""

from collections import defaultdict
from datetime import timedelta

import models as M
from msgflow.plans import batch as B
from msgflow.sources import folder_topic


def outcomes(data_dir):
    """Per raw id: earliest sending, earliest correct record, correct, seen."""
    sent, correct, seen = {}, defaultdict(list), set()
    for r in M.table(data_dir, "raw_messages", ["value", "timestamp"]):
        mid = M.message_id(r["value"])
        if mid is not None:
            sent.setdefault(mid, []).append(r["timestamp"])
    for r in M.table(data_dir, "enriched_messages", ["value", "timestamp"]):
        mid, flag, following = M.declared(r["value"], 64)
        if mid is None:
            continue
        seen.add(mid)
        if flag is (mid % 2 == 0) and following == (mid + 1 if mid < 2**63 - 1 else None):
            correct[mid].append(r["timestamp"])
    return sent, correct, seen


def test_enrichment_coverage(spark, data_dir):
    sent, correct, seen = outcomes(data_dir)
    hours = defaultdict(lambda: [0, 0, 0, []])
    for mid, times in sent.items():
        times = [t for t in times if t is not None]
        if not times:
            continue
        hour = hours[min(times).replace(minute=0, second=0, microsecond=0, tzinfo=None)]
        hour[0] += 1
        hour[1] += mid in correct
        hour[2] += mid in seen and mid not in correct
        done = [t for t in correct.get(mid, ()) if t is not None]
        if done:
            hour[3].append((min(done) - min(times)) // timedelta(microseconds=1))
    want = {h: (n, e, w, sorted(d)[-(-95 * len(d) // 100) - 1] if d else None) for h, (n, e, w, d) in hours.items()}
    got = B.enrichment_coverage(spark, data_dir)
    assert got.columns == ["hour", "messages", "enriched", "wrong", "p95_delay_us"]
    assert {r[0].replace(tzinfo=None): tuple(r[1:]) for r in got.collect()} == want
    assert any(w for _, _, w, _ in want.values())


def test_republish_missing(spark, data_dir, scratch):
    sent, correct, _ = outcomes(data_dir)
    want = {mid: '{"message_id": %d}' % mid for mid in sent if mid not in correct}
    got = B.republish_missing(spark, data_dir, folder_topic(f"{scratch}/raw")).collect()
    assert len(got) == len(want) and {r.message_id: r.value for r in got} == want
    published = spark.read.parquet(f"{scratch}/raw").collect()
    assert sorted(bytes(r.value).decode() for r in published) == sorted(want.values())
    assert all(r.key is None for r in published)
