"""The bounded streaming runs over whole tables, checked against the models."""

from collections import Counter

import models as M
import pytest

from msgflow.streaming import runs as R


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    from data_folders import data_root

    return f"{data_root()}/{request.param}"


def test_enrich_stream(spark, folder):
    raw = M.table(folder, "raw_messages", ["value"])
    want = Counter(M.enriched_json(M.message_id(r["value"])) for r in raw)
    assert Counter(r.value for r in R.enrich_stream(spark, folder).collect()) == want


def test_enrich_offset_audit(spark, folder):
    raw = M.table(folder, "raw_messages", ["topic", "partition", "offset"])
    got = R.enrich_offset_audit(spark, folder).collect()
    assert sum(r.records for r in got) == len(raw)
    ranges = M.offset_ranges(raw)
    per_part = {}
    for r in got:
        lo, hi = per_part.get((r.topic, r.partition), (r.from_offset, r.until_offset))
        per_part[(r.topic, r.partition)] = (min(lo, r.from_offset), max(hi, r.until_offset))
    assert per_part == ranges


def test_derive_stream(spark, folder):
    enr = M.table(folder, "enriched_messages", ["value"])
    want = Counter()
    for r in enr:
        m, e, n = M.declared(r["value"], 32)
        up = None if e is None else ("TrUe" if e else "FaLsE")
        want[(m, e, n, M.last_digit_factorial(m), up)] += 1
    got = R.derive_stream(spark, folder).collect()
    assert all(0 <= r.rand_value <= 99 for r in got)
    assert Counter((r.message_id, r.is_even, r.next_message_id, r.mod_ten_fact, r.ind_even_up_low) for r in got) == want


def test_count_stream_and_snapshots(spark, folder):
    flags = [M.read_flag(M.is_even_text(r["value"])) for r in M.table(folder, "enriched_messages", ["value"])]
    row = R.count_stream(spark, folder).collect()
    assert [(r.even_counter, r.odd_counter) for r in row] == [(flags.count(True), flags.count(False))]
    snaps = R.count_snapshots(spark, folder).collect()
    assert max(snaps, key=lambda s: s.batch_id)[1:] == (flags.count(True), flags.count(False))


def _decoded(folder, table):
    return Counter(M.decode(r["value"]) for r in M.table(folder, table, ["value"]))


def test_relays(spark, folder):
    want = _decoded(folder, "raw_messages")
    assert Counter(r.value for r in R.relay_marker_stop(spark, folder).collect()) == want
    assert Counter(r.value for r in R.relay_signal_stop(spark, folder).collect()) == want


def test_fan_out(spark, folder):
    assert Counter(r.value for r in R.fan_out_stream(spark, folder).collect()) == _decoded(folder, "enriched_messages")


def test_inferred_enrichment_keeps_members(spark, folder):
    import json

    raw = M.table(folder, "raw_messages", ["value"])
    got = [r.value for r in R.enrich_stream_inferred(spark, folder).collect()]
    assert len(got) == sum(1 for r in raw if r["value"] is None or M.decode(r["value"]) != "")
    for text in got:
        obj = json.loads(text)
        assert "is_even" in obj


def test_quarantine_stream(spark, folder):
    raw = M.table(folder, "raw_messages")
    want = Counter((r["topic"], r["partition"], r["offset"], M.status(r["value"])) for r in raw if M.status(r["value"]) != "ok")
    got = Counter((r.topic, r.partition, r.offset, r.status) for r in R.quarantine_stream(spark, folder).collect())
    assert got == want


@pytest.fixture
def backlog(spark, scratch, monkeypatch):
    """Four files of made-up records; less than one of them fits in a batch."""
    records = spark.range(400).selectExpr(
        "cast(null as binary) key",
        "cast(if(id % 4 = 0, 'no json', concat('{\"message_id\": ', id, '}')) as binary) value",
        "'t' topic", "0 partition", "id offset", "timestamp_seconds(id) timestamp", "0 timestampType",
    )
    records.repartitionByRange(4, "offset").write.parquet(f"{scratch}/raw_messages.parquet")
    monkeypatch.setattr(R, "BACKFILL_BYTES_PER_CORE", 1)
    return scratch


def _batches(result):
    return {f.split("batch_id=")[1].split("/")[0] for f in result.inputFiles()}


def test_enriched_backlog_is_cut_by_bytes(spark, backlog):
    got = R.enrich_stream(spark, backlog)
    assert _batches(got) == {"0", "1", "2", "3"}
    assert Counter(r.value for r in got.collect()) == Counter(
        M.enriched_json(None if i % 4 == 0 else i) for i in range(400)
    )


def test_inferred_backlog_is_cut_by_bytes(spark, backlog):
    got = R.enrich_stream_inferred(spark, backlog)
    assert _batches(got) == {"0", "1", "2", "3"}
    assert got.count() == 400


def test_audited_backlog_is_cut_by_bytes(spark, backlog):
    got = R.enrich_offset_audit(spark, backlog).collect()
    assert sorted(r.batch_id for r in got) == [0, 1, 2, 3]
    assert sum(r.records for r in got) == 400


def test_classified_backlog_is_cut_by_bytes(spark, backlog):
    got = R.quarantine_stream(spark, backlog)
    assert _batches(got) == {"0", "1", "2", "3"}
    assert sorted(r.offset for r in got.collect()) == list(range(0, 400, 4))


@pytest.fixture
def kept(spark, monkeypatch):
    """How many tables are kept each time that values are written."""
    frames = spark.sparkContext._jsc.getPersistentRDDs
    before, counts, write = frames().size(), [], R.J.write_topic
    monkeypatch.setattr(R.J, "write_topic", lambda *args: counts.append(frames().size() - before) or write(*args))
    return counts


def test_an_audited_batch_is_kept_once(spark, backlog, kept):
    R.enrich_offset_audit(spark, backlog)
    assert kept == [1] * 8


def test_a_classified_batch_is_kept_once(spark, backlog, kept):
    R.quarantine_stream(spark, backlog)
    assert kept == [1] * 4


def test_schema_inference_keeps_only_the_payloads(spark, backlog, monkeypatch):
    infer, seen = R.J.inference.infer_schema, []
    monkeypatch.setattr(R.J.inference, "infer_schema", lambda text, table: seen.append(table.columns) or infer(text, table))
    R.enrich_stream_inferred(spark, backlog)
    assert seen == [["value"]] * 4
