"""Missing ids, replay plans, delay summaries and topic migration against
brute-force versions."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import models as M
from msgflow.operators import delays, id_gaps
from msgflow.plans import batch as B


def distinct_records(folder):
    return {(r["topic"], r["partition"], r["offset"]): r for r in M.table(folder, "raw_messages")}


def first_times(folder, name):
    first = {}
    for r in M.table(folder, name, ["value", "timestamp"]):
        mid, at = M.message_id(r["value"]), r["timestamp"].replace(tzinfo=None)
        if mid is not None:
            first[mid] = min(first.get(mid, at), at)
    return first


def gaps(first):
    ids = sorted(first)
    return {(a + 1, b - 1, first[a], first[b]) for a, b in zip(ids, ids[1:]) if b - a > 1}


def test_missing_id_ranges(spark, data_dir):
    got = B.missing_id_ranges(spark, data_dir)
    assert got.columns == ["first_missing", "last_missing", "sent_before", "sent_after"]
    rows = [tuple(r) for r in got.collect()]
    want = gaps(first_times(data_dir, "raw_messages"))
    assert want and set(rows) == want and len(rows) == len(want)


def test_gaps_between_far_ids(spark):
    at = datetime(2026, 1, 1)
    low, high = M.INT64
    ids = [low, low + 1, -(2**48) - 3, -65537, -65535, -1, 0, 1, 65535, 65536, 65538, 2**32 - 1, 2**32 + 1, 2**48, high - 2, high]
    df = spark.createDataFrame([(i, at) for i in [*ids, None]], "message_id long, at timestamp")
    assert {tuple(r) for r in id_gaps.missing_id_ranges(df).collect()} == gaps(dict.fromkeys(ids, at))


def test_replay_plan(spark, data_dir):
    sizes = {k: len(r["key"] or b"") + len(r["value"] or b"") for k, r in distinct_records(data_dir).items()}
    total, before = sum(sizes.values()), 0
    want = defaultdict(list)
    for key in sorted(sizes, key=lambda k: (k[0].encode(), *k[1:])):
        want[min(31, 32 * before // total), *key[:2]].append((key[2], sizes[key]))
        before += sizes[key]
    want = {k: (v[0][0], v[-1][0] + 1, len(v), sum(s for _, s in v)) for k, v in want.items()}
    got = B.replay_plan(spark, data_dir)
    assert got.columns == ["share", "topic", "partition", "from_offset", "until_offset", "records", "bytes"]
    rows = got.collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want and len(rows) == len(want)


def check_percentiles(values, row):
    values = sorted(values)
    assert row.messages == len(values)
    for share, got in ((0.5, row.p50_us), (0.95, row.p95_us), (0.99, row.p99_us)):
        assert values[0] <= got <= values[-1]
        assert bisect_right(values, got) >= (share - 0.01) * len(values)
        assert bisect_left(values, got) <= (share + 0.01) * len(values)


def test_rolling_delays(spark, data_dir):
    sent, enriched = first_times(data_dir, "raw_messages"), first_times(data_dir, "enriched_messages")
    by_hour = defaultdict(list)
    for mid in sent.keys() & enriched.keys():
        hour = sent[mid].replace(minute=0, second=0, microsecond=0)
        by_hour[hour].append((enriched[mid] - sent[mid]) // timedelta(microseconds=1))
    got = B.rolling_delays(spark, data_dir)
    assert got.columns == ["hour", "messages", "p50_us", "p95_us", "p99_us"]
    rows = {r.hour: r for r in got.collect()}
    assert rows.keys() == by_hour.keys()
    for hour, row in rows.items():
        check_percentiles([d for i in range(24) for d in by_hour.get(hour - timedelta(hours=i), [])], row)


def test_delays_of_a_range_come_from_the_summaries(spark):
    start = datetime(2026, 1, 1)
    rows = [(i, start + timedelta(seconds=i), start + timedelta(seconds=i, microseconds=i * i)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "message_id long, a timestamp, b timestamp")
    summaries = delays.hourly_delays(*[df.select("message_id", df[c].alias("timestamp")) for c in "ab"])
    got = delays.delays_between(summaries, "2026-01-01 01:00:00", "2026-01-01 04:00:00").first()
    check_percentiles([i * i for i in range(3600, 4 * 3600)], got)


def test_migrate_topic(spark, data_dir, scratch):
    records, latest, arrival = distinct_records(data_dir), {}, {}
    order = defaultdict(list)
    for key in sorted(records, key=lambda k: (k[0].encode(), *k[1:])):
        arrival[key[:2]] = max(arrival.get(key[:2], records[key]["timestamp"]), records[key]["timestamp"])
        order[key[1] % 4].append((arrival[key[:2]], key[0].encode(), *key[1:], key))
    commits = M.table(data_dir, "group_offsets")
    for r in commits:
        place = r["group_id"], r["topic"], r["partition"]
        latest[place] = max(latest.get(place, (r["committed_at"], -1)), (r["committed_at"], r["committed_offset"]))
    want = {}
    for new, rows in order.items():
        rows.sort()
        for group in {r["group_id"] for r in commits}:
            done = [k[2] < latest.get((group, *k[:2]), (0, -1))[1] for *_, k in rows]
            start = done.index(False) if False in done else len(done)
            want[group, new] = (start, sum(done[start:]))
    got = B.migrate_topic(spark, data_dir, target=f"{scratch}/merged")
    assert got.columns == ["group_id", "new_partition", "start_offset", "reread"]
    rows = got.collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
    copied = {(r.partition, r.offset): (r.key, r.value, r.timestamp) for r in spark.read.parquet(f"{scratch}/merged").collect()}
    assert len(copied) == len(records)
    for new, rows in order.items():
        for n, (*_, k) in enumerate(rows):
            r = records[k]
            assert copied[new, n] == (r["key"], r["value"], r["timestamp"].replace(tzinfo=None))
