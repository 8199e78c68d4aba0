"""Tables stored as one file or as a folder of part files, and results that can
be written."""

import inspect
import json
import os

import pytest
from data_folders import data_root
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from msgflow.operators import offsets
from msgflow.plans import batch
from msgflow.sources import ENVELOPE
from msgflow.streaming import runs

TABLES = ["raw_messages", "enriched_messages", "group_offsets", "text_rows"]
STREAMS = {n: f for n, f in inspect.getmembers(runs, inspect.isfunction) if f.__module__ == runs.__name__ and n[0] != "_"}
# Buckets are drawn at random and micro-batches depend on the files.
COUNTED = {"derive_stream", "enrich_offset_audit", "count_snapshots"}


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for t in TABLES:
        spark.read.parquet(f"{data_root()}/sf0.001/{t}.parquet").repartition(4).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", ["topic_scan", *STREAMS])
def test_same_result_for_files_and_folders(spark, parts, name, scratch):
    job = STREAMS.get(name) or batch.topic_scan
    one, many = job(spark, f"{data_root()}/sf0.001"), job(spark, parts)
    assert one.count() > 0
    if name in COUNTED:
        assert many.count() > 0
    else:
        assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_missing_table(spark, scratch):
    with pytest.raises(AnalysisException):
        runs.enrich_stream(spark, scratch)


def _topic(spark, folder, batches):
    """A raw topic with one file per batch of (offset, payload), in this order."""
    for n, rows in enumerate(batches):
        data = [(None, p.encode(), "t", 0, o, None, 0) for o, p in rows]
        spark.createDataFrame(data, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{folder}/raw_messages.parquet")
        for f in os.scandir(f"{folder}/raw_messages.parquet"):
            if f.stat().st_mtime > 1e9 and f.name.endswith(".parquet"):
                os.utime(f.path, (n + 1, n + 1))


def test_members_and_columns_that_clash_survive(spark, scratch):
    payload = '{"message_id": 4, "Message_ID": 5, "IS_EVEN": "kept", "topic": "x", "is_even": false}'
    _topic(spark, scratch, [[(0, payload)]])
    value = json.loads(runs.enrich_stream_inferred(spark, scratch).first().value)
    assert value == {"message_id": 4, "Message_ID": 5, "IS_EVEN": "kept", "topic": "x", "is_even": True, "next_message_id": 5}
    batch.json_infer_schema(spark, scratch).write.parquet(f"{scratch}/out")
    row = spark.read.parquet(f"{scratch}/out").first()
    assert {4, 5, "kept", "x", "t", False} <= set(row)


def test_commits_never_move_back(spark):
    schema = "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string"
    now = F.current_timestamp()
    old = spark.createDataFrame([("g", "t", 0, 200, None, None)], schema).withColumn("committed_at", now)
    new = spark.createDataFrame([("g", "t", 0, 100, None, None), ("g", "t", 1, 7, None, None)], schema).withColumn("committed_at", now)
    got = {r.partition: r.committed_offset for r in offsets.not_before(new, old).collect()}
    assert got == {0: 200, 1: 7}
