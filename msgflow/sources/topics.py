"""Topics as sources and sinks.

A topic is either a Kafka topic (``servers`` set) or a folder of Parquet files
holding the same envelope columns, which is how the jobs run without a broker
and how a topic export is replayed.  The two share every transform: the jobs
only see a DataFrame with ``value`` and the envelope columns.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.sources.tables import ENVELOPE


# How Kafka's offsets JSON writes "from the earliest record".
EARLIEST = -2


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``servers`` and ``name`` address a Kafka topic.  Without servers, ``path``
    is a folder of Parquet record files, or a path pattern.  With
    ``fmt="text"`` the folder holds text files with one payload per line (a
    plain dump of a topic's values): each line becomes a record value, the
    topic is ``name``, and the other envelope columns are null.
    """

    name: str
    servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)
    fmt: str = "parquet"

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None


def table_topic(data_dir: str, table: str) -> Topic:
    """A topic export stored as ``<data_dir>/<table>.parquet``, one file or a folder.

    The path is written as a pattern because a stream takes a single file only
    through one.
    """
    return Topic(name=table, path=f"{data_dir.rstrip('/')}/{table}.parque[t]")


def folder_topic(path: str, name: str | None = None) -> Topic:
    return Topic(name=name or path.rstrip("/").rsplit("/", 1)[-1], path=path)


def _kafka_reader(reader, topic: Topic):
    r = reader.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("subscribe", topic.name)
    for k, v in topic.options.items():
        r = r.option(k, v)
    return r


def _from_lines(lines: DataFrame, topic: Topic) -> DataFrame:
    """Text lines shaped as topic records."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("timestampType"),
    )


def _file_reader(reader, topic: Topic):
    r = reader if topic.fmt == "text" else reader.schema(ENVELOPE)
    for k, v in topic.options.items():
        r = r.option(k, v)
    return r


def offsets_json(starts: dict[tuple[str, int], int]) -> str:
    """Kafka ``startingOffsets`` JSON from {(topic, partition): offset}.

    Kafka requires every partition of the subscribed topics to be named; use
    -2 for earliest and -1 for latest where no offset is known.
    """
    out: dict[str, dict[str, int]] = {}
    for (t, p), o in starts.items():
        out.setdefault(t, {})[str(p)] = int(o)
    return json.dumps(out)


def starting_offsets(starts: DataFrame, topic: str, partitions: int | dict[str, int]) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, start_offset) rows.

    ``topic`` may be a list with commas, as Kafka subscribes to several; then
    ``partitions`` gives the number of each by name.  Partitions without a row
    start at their earliest record.  Only the rows of these topics, one per
    partition, reach the driver.
    """
    names = [name.strip() for name in topic.split(",")]
    sizes = partitions if isinstance(partitions, dict) else dict.fromkeys(names, partitions)
    known = starts.where(F.col("topic").isin(names))
    at = {(r["topic"], r["partition"]): r["start_offset"] for r in known.collect()}
    return offsets_json({(name, p): at.get((name, p), EARLIEST) for name in names for p in range(sizes[name])})


def read_topic(spark: SparkSession, topic: Topic, starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """Bounded read of a topic, earliest to current end by default.

    Nothing is committed to any consumer group.
    """
    if topic.is_kafka:
        r = _kafka_reader(spark.read, topic).option("startingOffsets", starting).option("endingOffsets", ending)
        return r.load()
    if topic.fmt == "text":
        return _from_lines(_file_reader(spark.read, topic).text(topic.path), topic)
    return _file_reader(spark.read, topic).parquet(topic.path)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting: str = "latest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream.

    For Kafka, ``starting`` is ``latest``, ``earliest`` or an offsets JSON and
    ``max_per_trigger`` caps offsets per micro-batch.  For a folder, every
    file present or arriving is read once and ``max_per_trigger`` caps files
    per micro-batch.
    """
    if topic.is_kafka:
        r = _kafka_reader(spark.readStream, topic).option("startingOffsets", starting)
        if max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return r.load()
    r = _file_reader(spark.readStream, topic)
    if max_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_per_trigger))
    if topic.fmt == "text":
        return _from_lines(r.text(topic.path), topic)
    return r.parquet(topic.path)


def records(values: DataFrame) -> DataFrame:
    """Shape a ``value`` column as topic records with a null key."""
    return values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def write_topic(values: DataFrame, topic: Topic, batch_id: int | None = None) -> None:
    """Publish the ``value`` column with null keys.

    Kafka delivery is at least once.  A folder sink writes one sub-folder per
    micro-batch and replaces it when the batch is retried, so a folder never
    holds a batch twice.
    """
    recs = records(values)
    if topic.is_kafka:
        w = recs.write.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name)
        for k, v in topic.options.items():
            w = w.option(k, v)
        w.save()
        return
    target = topic.path if batch_id is None else f"{topic.path}/batch_id={batch_id}"
    recs.write.mode("overwrite" if batch_id is not None else "append").parquet(target)


def publish_partitions(values: DataFrame, open_sender: Callable[[], object]) -> None:
    """Publish values through a client of your own, one client per partition.

    For a target Spark has no connector for: each task opens one sender with
    ``open_sender()``, calls ``send(value)`` for every value of its
    partition, then ``flush()`` and ``close()``.  Prefer :func:`write_topic`
    wherever a connector exists.
    """

    def run(rows) -> None:
        sender = open_sender()
        try:
            for row in rows:
                sender.send(row["value"])
            sender.flush()
        finally:
            sender.close()

    values.select("value").foreachPartition(run)


def read_folder_values(spark: SparkSession, path: str) -> DataFrame:
    """Read back what a folder sink holds, as decoded ``value`` text."""
    df = spark.read.parquet(path)
    return df.select(F.col("value").cast("string").alias("value"))
