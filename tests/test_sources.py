"""Topics as folders, the per-partition publisher, and literal tables."""

import json
import os

from pyspark.sql import functions as F

from msgflow.functions.scalars import message_chunk, message_text
from msgflow.sources import folder_topic, literal_rows, offsets_json, publish_partitions, read_topic, write_topic
from msgflow.sources.topics import starting_offsets


def test_publish_partitions(spark, scratch):
    class FileSender:
        """A stand-in client, made up for the test, that appends to one file per task."""

        def __init__(self, folder):
            self.path = os.path.join(folder, f"part-{os.getpid()}-{id(self)}.txt")
            self.lines = []

        def send(self, value):
            self.lines.append(value)

        def flush(self):
            with open(self.path, "a") as f:
                f.write("".join(v + "\n" for v in self.lines))
            self.lines = []

        def close(self):
            pass

    values = spark.range(1, 1001).select(message_text(F.col("id")).alias("value")).repartition(4)
    publish_partitions(values, lambda: FileSender(scratch))
    lines = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name)) as f:
            lines.extend(f.read().splitlines())
    assert sorted(lines) == sorted('{"message_id": %d}' % i for i in range(1, 1001))


def test_message_sequence_chunks(spark):
    df = spark.range(1, 1001).select("id", message_chunk(F.col("id")).alias("chunk"), message_text(F.col("id")).alias("v"))
    rows = df.collect()
    assert {r.chunk for r in rows} == set(range(10))
    assert all(r.chunk == (r.id - 1) // 100 for r in rows)
    assert [r.v for r in rows if r.id == 7] == ['{"message_id": 7}']


def test_folder_topic_round_trip(spark, scratch):
    topic = folder_topic(f"{scratch}/t")
    values = spark.createDataFrame([("a",), (None,), ("",)], "value string")
    write_topic(values, topic, batch_id=0)
    write_topic(values, topic, batch_id=0)
    back = read_topic(spark, topic)
    assert back.count() == 3
    assert back.where("key is not null").count() == 0


def test_literal_tables(spark):
    rows = literal_rows(spark, ["one", "two", "three", "four"])
    assert rows.columns == ["my_col"] and [r.my_col for r in rows.collect()] == ["one", "two", "three", "four"]
    named = spark.createDataFrame([(v,) for v in ["one", "two"]], "value string").withColumnRenamed("value", "my_col")
    assert named.columns == ["my_col"]


def test_starting_offsets_of_several_topics(spark):
    starts = spark.createDataFrame([("a", 1, 7), ("b", 0, 9), ("c", 0, 5)], "topic string, partition int, start_offset long")
    got = json.loads(starting_offsets(starts, "a, b", {"a": 2, "b": 1}))
    assert got == {"a": {"0": -2, "1": 7}, "b": {"0": 9}}


def test_kafka_starting_offsets():
    spec = offsets_json({("t", 0): 5, ("t", 1): 0, ("u", 3): 12})
    assert json.loads(spec) == {"t": {"0": 5, "1": 0}, "u": {"3": 12}}


class Recorder:
    """Stands in for a DataFrameReader/Writer (made up for the test) and
    records the format and options it is given."""

    def __init__(self):
        self.fmt = None
        self.opts = {}

    def format(self, fmt):
        self.fmt = fmt
        return self

    def option(self, key, value):
        self.opts[key] = value
        return self


def test_kafka_source_options():
    from msgflow.sources.topics import Topic, _kafka_reader

    topic = Topic("my-topic", servers="broker:9092", options={"minPartitions": "64"})
    rec = _kafka_reader(Recorder(), topic)
    assert rec.fmt == "kafka"
    assert rec.opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "my-topic", "minPartitions": "64"}
