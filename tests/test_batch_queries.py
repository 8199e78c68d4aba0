"""Every batch job against the plain-Python model, over whole tables."""

from collections import Counter

import models as M
from msgflow.plans import batch as B


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_enrich_parity(spark, data_dir):
    raw = M.table(data_dir, "raw_messages")
    want = Counter((r["topic"], r["partition"], r["offset"], *M.enrich(M.message_id(r["value"]))) for r in raw)
    got = B.enrich_parity(spark, data_dir)
    assert got.columns == ["topic", "partition", "offset", "message_id", "is_even", "next_message_id"]
    assert Counter(rows(got)) == want


def test_mod_ten_factorial(spark, data_dir):
    raw = M.table(data_dir, "raw_messages")
    want = Counter()
    for r in raw:
        mid = M.message_id(r["value"])
        want[(r["topic"], r["partition"], r["offset"], mid, M.last_digit_factorial(mid))] += 1
    assert Counter(rows(B.mod_ten_factorial(spark, data_dir))) == want


def test_keyed_bucket(spark, data_dir):
    raw = M.table(data_dir, "raw_messages")
    want = Counter()
    for r in raw:
        mid = M.message_id(r["value"])
        want[(r["topic"], r["partition"], r["offset"], mid, M.keyed_bucket(mid))] += 1
    assert Counter(rows(B.keyed_bucket(spark, data_dir))) == want


def test_random_bucket_laws(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["topic", "partition", "offset"])
    got = rows(B.random_bucket(spark, data_dir, seed=7))
    assert len(got) == len(raw)
    assert all(r[3] is not None and 0 <= r[3] <= 99 for r in got)
    assert Counter(r[:3] for r in got) == Counter((r["topic"], r["partition"], r["offset"]) for r in raw)
    again = rows(B.random_bucket(spark, data_dir, seed=7))
    assert sorted(got) == sorted(again)


def test_alternate_case_both_ways(spark, data_dir):
    text = M.table(data_dir, "text_rows")
    want = {r["row_id"]: M.alternate_case(r["my_col"]) for r in text}
    assert dict(rows(B.alternate_case(spark, data_dir))) == want
    assert dict(rows(B.alternate_case_by_name(spark, data_dir))) == want


def test_parity_indicators_and_counts(spark, data_dir):
    enr = M.table(data_dir, "enriched_messages")
    flags = [M.read_flag(M.is_even_text(r["value"])) for r in enr]
    want = Counter(
        (r["topic"], r["partition"], r["offset"], int(f is True), int(f is False)) for r, f in zip(enr, flags)
    )
    assert Counter(rows(B.parity_indicators(spark, data_dir))) == want
    even = sum(f is True for f in flags)
    odd = sum(f is False for f in flags)
    assert rows(B.parity_counts(spark, data_dir)) == [(even, odd)]


def test_json_extract_field(spark, data_dir):
    enr = M.table(data_dir, "enriched_messages")
    want = Counter((r["topic"], r["partition"], r["offset"], M.is_even_text(r["value"])) for r in enr)
    assert Counter(rows(B.json_extract_field(spark, data_dir))) == want


def test_json_parse_declared(spark, data_dir):
    enr = M.table(data_dir, "enriched_messages")
    want = Counter((r["topic"], r["partition"], r["offset"], *M.declared(r["value"], 64)) for r in enr)
    assert Counter(rows(B.json_parse_declared(spark, data_dir))) == want


def test_json_encode_rows(spark, data_dir, scratch):
    import json

    text = M.table(data_dir, "text_rows")
    want = {r["row_id"]: M.encode_row(r["row_id"], r["my_col"]) for r in text}
    got = dict(rows(B.json_encode_rows(spark, data_dir, out_dir=f"{scratch}/topic")))
    assert got == want
    for r in text:
        back = json.loads(got[r["row_id"]])
        assert back.get("my_col") == r["my_col"] and back["row_id"] == r["row_id"]
    published = spark.read.parquet(f"{scratch}/topic")
    assert published.where("key is not null").count() == 0
    assert sorted(v.value.decode() for v in published.select("value").collect()) == sorted(want.values())


def test_topic_scan(spark, data_dir):
    raw = M.table(data_dir, "raw_messages")
    want = Counter((r["topic"], r["partition"], r["offset"], M.decode(r["value"])) for r in raw)
    assert Counter(rows(B.topic_scan(spark, data_dir))) == want


def test_offset_ranges(spark, data_dir):
    want = M.offset_ranges(M.table(data_dir, "raw_messages", ["topic", "partition", "offset"]))
    got = {(t, p): (a, b) for t, p, a, b in rows(B.offset_ranges(spark, data_dir))}
    assert got == want


def test_latest_commits_and_lag(spark, data_dir):
    commits = M.latest_commits(M.table(data_dir, "group_offsets"))
    got = {(g, t, p): (at, off) for g, t, p, off, at in rows(B.latest_commits(spark, data_dir))}
    assert {k: (v[0].replace(tzinfo=None), v[1]) for k, v in commits.items()} == {
        k: (v[0].replace(tzinfo=None), v[1]) for k, v in got.items()
    }
    ends = M.offset_ranges(M.table(data_dir, "raw_messages", ["topic", "partition", "offset"]))
    lag = {(g, t, p): (off, end, lagv) for g, t, p, off, end, lagv in rows(B.consumer_lag(spark, data_dir))}
    for (g, t, p), (_, off) in commits.items():
        end = ends.get((t, p), (None, None))[1]
        assert lag[(g, t, p)] == (off, end, None if end is None else end - off)
    assert len(lag) == len(commits)


def test_payload_validation(spark, data_dir, scratch):
    raw = M.table(data_dir, "raw_messages")
    want = Counter((r["topic"], r["partition"], r["offset"], M.status(r["value"])) for r in raw)
    got = B.payload_validation(spark, data_dir, quarantine_dir=f"{scratch}/q")
    assert Counter(rows(got)) == want
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() == sum(n for k, n in want.items() if k[3] != "ok")
    assert quarantined.where("status = 'ok'").count() == 0


def test_dedupe_redeliveries(spark, data_dir):
    raw = M.table(data_dir, "raw_messages")
    want = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"]) for r in raw}
    got = rows(B.dedupe_redeliveries(spark, data_dir))
    assert len(got) == len(want)
    assert {(r[2], r[3], r[4]): (r[0], r[1]) for r in got} == want


def test_raw_parity_counts(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["value"])
    even = sum(M.enrich(M.message_id(r["value"]))[1] for r in raw)
    assert rows(B.raw_parity_counts(spark, data_dir)) == [(even, len(raw) - even)]


def test_raw_to_derived(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["value"])
    want = Counter()
    for r in raw:
        m, e, n = M.enrich(M.message_id(r["value"]))
        m32 = M.as_int(m, 32)
        n32 = M.as_int(n, 32)
        want[(m32, e, n32, M.last_digit_factorial(m32), "TrUe" if e else "FaLsE")] += 1
    got = rows(B.raw_to_derived(spark, data_dir, seed=3))
    assert all(0 <= r[3] <= 99 for r in got)
    assert Counter((r[0], r[1], r[2], r[4], r[5]) for r in got) == want


def test_json_infer_schema_keeps_members(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["topic", "partition", "offset", "value"])
    got = B.json_infer_schema(spark, data_dir)
    assert got.count() == len(raw)
    cols = set(got.columns)
    assert {"topic", "partition", "offset", "_corrupt_record", "message_id"} <= cols
    unreadable = sum(1 for r in raw if r["value"] is not None and not M.is_object(M.parse(M.decode(r["value"]))) and M.decode(r["value"]).strip())
    assert got.where("_corrupt_record is not null").count() >= unreadable - sum(1 for r in raw if r["value"] is not None and M.decode(r["value"]).strip() == "")


def test_late_records(spark, data_dir):
    from msgflow.operators import audit

    raw = M.table(data_dir, "raw_messages", ["topic", "partition", "offset", "timestamp"])
    by_part = {}
    for r in raw:
        by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    want = Counter()
    for rs in by_part.values():
        rs.sort(key=lambda r: r["offset"])
        for i, r in enumerate(rs):
            earlier = [x["timestamp"] for x in rs[:i] if x["offset"] < r["offset"]]
            hw = max(earlier) if earlier else None
            if hw is not None and r["timestamp"] < hw:
                want[(r["topic"], r["partition"], r["offset"])] += 1
    env = spark.read.parquet(f"{data_dir}/raw_messages.parquet")
    for bucket in (audit.LATE_BUCKET, 1000, 7):
        got = audit.late_records(env, bucket=bucket)
        assert Counter(tuple(r[:3]) for r in got.collect()) == want
    assert all(r.late_by_seconds > 0 for r in B.late_records(spark, data_dir).collect())


def test_offset_gaps(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["topic", "partition", "offset"])
    present = {}
    for r in raw:
        present.setdefault((r["topic"], r["partition"]), set()).add(r["offset"])
    got = {(t, p): (a, b, n, m) for t, p, a, b, n, m in rows(B.offset_gaps(spark, data_dir))}
    want = {k: (min(v), max(v) + 1, len(v), max(v) + 1 - min(v) - len(v)) for k, v in present.items()}
    assert got == want


def test_repeated_ids(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["topic", "partition", "offset", "value"])
    seen = {}
    for r in raw:
        mid = M.message_id(r["value"])
        seen.setdefault(mid, set()).add((r["topic"], r["partition"], r["offset"]))
    want = {m: (len(k), len({(t, p) for t, p, _ in k})) for m, k in seen.items() if len(k) > 1}
    assert None in want
    got = {m: (n, p) for m, n, p in rows(B.repeated_ids(spark, data_dir))}
    assert got == want


def test_key_profile(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["key", "value"])
    groups = {}
    for r in raw:
        k = None if r["key"] is None else M.decode(r["key"])
        groups.setdefault(k, []).append(M.message_id(r["value"]))
    want = {}
    for k, ids in groups.items():
        present = [i for i in ids if i is not None]
        want[k] = (len(ids), len(set(present)), min(present) if present else None, max(present) if present else None)
    got = {r[0]: tuple(r[1:]) for r in rows(B.key_profile(spark, data_dir))}
    assert got == want


def test_enrich_deduped(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["topic", "partition", "offset", "value"])
    want = {(r["topic"], r["partition"], r["offset"]): M.enriched_json(M.message_id(r["value"])) for r in raw}
    got = rows(B.enrich_deduped(spark, data_dir))
    assert len(got) == len(want)
    assert {(t, p, o): v for t, p, o, v in got} == want


def test_lag_history(spark, data_dir):
    import bisect

    from msgflow.operators import audit

    raw = M.table(data_dir, "raw_messages", ["topic", "partition", "offset", "timestamp"])
    by_part = {}
    for r in raw:
        by_part.setdefault((r["topic"], r["partition"]), []).append((r["timestamp"], r["offset"]))
    prefix = {}
    for k, rs in by_part.items():
        rs.sort()
        best, run = [], None
        for _, off in rs:
            run = off if run is None else max(run, off)
            best.append(run)
        prefix[k] = ([t for t, _ in rs], best)
    want = set()
    for c in M.table(data_dir, "group_offsets"):
        k = (c["topic"], c["partition"])
        times, best = prefix.get(k, ([], []))
        i = bisect.bisect_right(times, c["committed_at"])
        end = best[i - 1] + 1 if i else None
        lag = None if end is None else end - c["committed_offset"]
        want.add((c["group_id"], c["topic"], c["partition"], c["committed_offset"], c["committed_at"].replace(tzinfo=None), end, lag))
    commits = spark.read.parquet(f"{data_dir}/group_offsets.parquet")
    env = spark.read.parquet(f"{data_dir}/raw_messages.parquet")
    for seconds in (audit.LAG_BUCKET_SECONDS, 7, 86400 * 30):
        got = audit.lag_history(commits, env, bucket_seconds=seconds).collect()
        assert len(got) == len(want)
        assert {(*r[:4], r[4].replace(tzinfo=None), r[5], r[6]) for r in got} == want


def test_commit_rewinds(spark, data_dir):
    from msgflow.operators import audit

    rows_ = {(c["group_id"], c["topic"], c["partition"], c["committed_offset"], c["committed_at"]) for c in M.table(data_dir, "group_offsets")}
    by_key = {}
    for g, t, p, off, at in rows_:
        by_key.setdefault((g, t, p), []).append((at, off))
    want = set()
    for (g, t, p), cs in by_key.items():
        cs.sort()
        for i, (at, off) in enumerate(cs):
            earlier = [o for a, o in cs[:i]]
            if earlier and off < max(earlier):
                want.add((g, t, p, off, at.replace(tzinfo=None), max(earlier), max(earlier) - off))
    commits = spark.read.parquet(f"{data_dir}/group_offsets.parquet")
    for seconds in (audit.REWIND_BUCKET_SECONDS, 60, 86400 * 30):
        got = audit.commit_rewinds(commits, bucket_seconds=seconds).collect()
        assert {(r.group_id, r.topic, r.partition, r.committed_offset, r.committed_at.replace(tzinfo=None), r.previous_max, r.rewound_by) for r in got} == want
    assert want


def test_hourly_volume(spark, data_dir):
    raw = M.table(data_dir, "raw_messages", ["topic", "partition", "offset", "timestamp"])
    want = {}
    for r in raw:
        k = (r["topic"], r["partition"], r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None))
        n, lo, hi = want.get(k, (0, r["offset"], r["offset"]))
        want[k] = (n + 1, min(lo, r["offset"]), max(hi, r["offset"]))
    got = {(t, p, h.replace(tzinfo=None)): (n, lo, hi) for t, p, h, n, lo, hi in rows(B.hourly_volume(spark, data_dir))}
    assert got == want


def test_repeated_ids_use_more_tasks_for_more_records(spark, monkeypatch):
    from msgflow.operators import audit, offsets

    # Every tenth record is a heartbeat with id 0, and every record comes twice.
    ids = spark.range(4000).selectExpr(
        "if(id % 10 = 0, 0, id div 2) message_id", "'t' topic", "cast(id % 3 as int) partition", "id offset"
    )
    ids = ids.unionByName(ids)
    groups = {}
    for i in range(4000):
        groups.setdefault(0 if i % 10 == 0 else i // 2, []).append(i % 3)
    want = {m: (len(p), len(set(p))) for m, p in groups.items() if len(p) > 1}
    monkeypatch.setattr(offsets, "OFFSETS_PER_PIECE", 16)
    for per_task, tasks in ((1000, 9), (4000, 3)):
        monkeypatch.setattr(offsets, "ROWS_PER_TASK", per_task)
        got = audit.repeated_ids(ids)
        assert got.rdd.getNumPartitions() == tasks
        assert {m: (n, p) for m, n, p in rows(got)} == want
