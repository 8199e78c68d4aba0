"""The streaming jobs: enrich, derive, count, relay and fan out.

Each builder declares the plan with the DataFrame API, attaches its sinks and
a checkpoint folder, and starts the query.  Progress (source offsets and
aggregation state) lives in the checkpoint, so a restarted job continues
where the last committed micro-batch ended.  Jobs with several sinks write
through ``foreachBatch``: the output is persisted once, written to each sink,
and released; Spark records the batch as done only after the function
returns, so a batch that failed half-way is read and written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions import payload as P
from msgflow.functions.registry import register_up_low
from msgflow.functions.scalars import json_value
from msgflow.operators import counts, offsets, validation
from msgflow.plans import derive as D
from msgflow.plans import enrich as E
from msgflow.plans import inference
from msgflow.sources import Topic, read_topic_stream, spread, write_topic
from msgflow.sources.topics import starting_offsets
from msgflow.streaming.keyed_table import KeyedTable

# The enrichment cuts a micro-batch every 10 seconds.
ENRICH_TRIGGER = {"processingTime": "10 seconds"}
# Derive, count, relay and fan-out start each batch when the last one ends.
CONTINUOUS_TRIGGER: dict = {}
# Process what is there now, in as many batches as the rate limits allow, then end.
BACKFILL_TRIGGER = {"availableNow": True}

BatchHook = Callable[[DataFrame, int], None]


def _start(writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _per_batch(
    work: Callable[[DataFrame, int], None],
    shape: Callable[[DataFrame], DataFrame] | None = None,
    reread: bool = False,
) -> Callable[[DataFrame, int], None]:
    """Skip empty batches, and compute each batch's output only once.

    ``shape`` turns the batch into what every sink receives.  That result is
    kept while the batch lasts, so the source is read and the transform runs
    once however many sinks follow.  The batch itself is kept beside it only
    if ``shape`` has to ``reread`` it.  A batch with fewer input
    partitions than cores (one small file, or a topic with few partitions)
    is spread over the cores first.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = spread(batch)
        kept = [(rows if shape is None or reread else shape(rows)).persist()]
        try:
            if kept[0].isEmpty():
                return
            if shape is not None and reread:
                kept.append(shape(kept[0]).persist())
            work(kept[-1], batch_id)
        finally:
            for frame in reversed(kept):
                frame.unpersist()

    return handle


def offset_audit_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    """The offset range a micro-batch covered in each partition, with its size."""
    ranges = batch.groupBy(*offsets.PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return ranges.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")


def start_enrich(
    spark: SparkSession,
    source: Topic,
    sinks: list[Topic],
    checkpoint: str,
    trigger: dict = ENRICH_TRIGGER,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    audit_path: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    after_sinks: BatchHook | None = None,
) -> StreamingQuery:
    """Enrich raw messages and write the same JSON values to every sink.

    ``audit_path`` receives the offset range of every batch per partition.
    ``prepare`` can narrow the stream first (for example to a consumer
    group's start positions) and ``after_sinks`` runs once all sinks hold
    the batch (for example to commit the group's new positions).
    """
    stream = read_topic_stream(spark, source, starting=starting, max_per_trigger=max_per_trigger)
    if prepare is not None:
        stream = prepare(stream)

    position = ["topic", "partition", "offset"]

    def enrich(batch: DataFrame) -> DataFrame:
        return E.enrich_columns(batch, keep=tuple(position)).select(*position, E.enriched_value())

    def work(enriched: DataFrame, batch_id: int) -> None:
        values = enriched.select("value")
        for sink in sinks:
            write_topic(values, sink, batch_id)
        if audit_path:
            offset_audit_rows(enriched, batch_id).write.mode("overwrite").parquet(f"{audit_path}/batch_id={batch_id}")
        if after_sinks is not None:
            after_sinks(enriched, batch_id)

    return _start(stream.writeStream.foreachBatch(_per_batch(work, enrich)), checkpoint, trigger)


def start_enrich_inferred(
    spark: SparkSession,
    source: Topic,
    sinks: list[Topic],
    checkpoint: str,
    trigger: dict = ENRICH_TRIGGER,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Enrich with a schema inferred for each micro-batch.

    Every member of the input objects is kept under the batch's merged schema
    (members sorted by name), and ``is_even`` and ``next_message_id`` are
    appended from the exact-case ``message_id``.  Texts the batch schema
    cannot read keep their text in ``_corrupt_record``; an empty text gives no
    record, as for Spark's JSON reader, and a null value gives
    ``{"is_even":false}``.
    """
    # The batch is kept for two readings, so it holds nothing else.
    stream = read_topic_stream(spark, source, starting=starting, max_per_trigger=max_per_trigger).select("value")

    def enrich(batch: DataFrame) -> DataFrame:
        text = P.decode_utf8(F.col("value"))
        ddl = inference.with_corrupt_column(inference.infer_schema(text, batch))
        opts = dict(P.JSON_OPTIONS, columnNameOfCorruptRecord=inference.CORRUPT)
        mid = P.message_id(text)
        added = F.struct(P.parity_flag(mid).alias("is_even"), P.successor(mid).alias("next_message_id"))
        # Only members of exactly these names give way to the added ones.
        members = inference.struct_type(batch, ddl)
        members = T.StructType([f for f in members if f.name not in ("is_even", "next_message_id")])
        # A null payload parses to nothing; it still gets the flags.
        kept = F.regexp_replace(F.coalesce(F.to_json(F.from_json(text, members, opts)), F.lit("{}")), r"\}\z", "")
        more = F.substring(F.to_json(added), 2, 1 << 30)
        value = F.concat(kept, F.when(F.length(kept) > 1, ",").otherwise(""), more)
        return batch.where(F.coalesce(F.length(text) > 0, F.lit(True))).select(value.alias("value"))

    def work(values: DataFrame, batch_id: int) -> None:
        for sink in sinks:
            write_topic(values, sink, batch_id)

    return _start(stream.writeStream.foreachBatch(_per_batch(work, enrich, reread=True)), checkpoint, trigger)


def start_enrich_from_commits(
    spark: SparkSession,
    source: Topic,
    sinks: list[Topic],
    checkpoint: str,
    starts: DataFrame,
    commit: BatchHook,
    trigger: dict = ENRICH_TRIGGER,
    max_per_trigger: int | None = None,
    partitions: int | dict[str, int] | None = None,
) -> StreamingQuery:
    """Enrichment that starts each partition at a consumer group's position.

    ``starts`` has one row per (topic, partition) with ``start_offset``; a
    partition without a row starts at its earliest record.  ``commit`` runs
    after both sinks hold a batch.  Later the query's own checkpoint decides
    where it resumes.

    A Kafka topic is read from the start offsets on, which takes its number of
    ``partitions`` (by name for several topics), as Kafka wants every partition named.  A folder, or a Kafka
    topic whose partitions are not given, is read from the beginning, and
    records below each partition's start are dropped.
    """
    if source.is_kafka and partitions is not None:
        starting = starting_offsets(starts, source.name, partitions)
        return start_enrich(spark, source, sinks, checkpoint, trigger, starting, max_per_trigger, after_sinks=commit)

    def from_starts(stream: DataFrame) -> DataFrame:
        joined = stream.join(starts, offsets.PARTITION_KEY, "left")
        keep = joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
        return keep.drop("start_offset")

    return start_enrich(
        spark, source, sinks, checkpoint, trigger, "earliest", max_per_trigger, prepare=from_starts, after_sinks=commit
    )


# Messages with neighbouring ids are sent together, so runs of ids share a bucket.
ID_RUN = 1 << 16
MESSAGE_BUCKETS = 1024
MESSAGES = (
    "message_id bigint, updated_at timestamp, topic string, partition int, offset bigint, is_even boolean, next_message_id bigint"
)


def current_messages(spark: SparkSession, path: str, buckets: int = MESSAGE_BUCKETS) -> KeyedTable:
    """The stored table of the newest enriched state of every message id."""
    bucket = F.pmod(F.floor(F.col("message_id") / ID_RUN), F.lit(buckets)).cast("int")
    return KeyedTable(spark, path, MESSAGES, bucket)


def newest_messages(rows: DataFrame) -> DataFrame:
    """One row per message id: its newest record by time, then topic, partition
    and offset.  All members are that record's, null ones too."""
    order = ["updated_at", "topic", "partition", "offset", "is_even", "next_message_id"]
    newest = rows.groupBy("message_id").agg(F.max(F.struct(*order)).alias("m"))
    return newest.select("message_id", *[f"m.{c}" for c in order])


def start_current_messages(
    spark: SparkSession,
    source: Topic,
    table: KeyedTable,
    checkpoint: str,
    trigger: dict = ENRICH_TRIGGER,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the newest enriched state of every message id in a stored table.

    Late and repeated records never replace newer ones, so the table does not
    depend on how the input is cut into batches.
    """
    stream = read_topic_stream(spark, source, starting=starting, max_per_trigger=max_per_trigger)

    def shape(batch: DataFrame) -> DataFrame:
        place = ["timestamp", "topic", "partition", "offset"]
        typed = E.with_text(batch, place).select(*place, *D.enriched_members(F.col(E.TEXT), bits=64))
        return newest_messages(typed.withColumnRenamed("timestamp", "updated_at"))

    def work(newest: DataFrame, batch_id: int) -> None:
        table.merge(newest.where("message_id is not null"), batch_id, newest_messages)

    return _start(stream.writeStream.foreachBatch(_per_batch(work, shape)), checkpoint, trigger)


def start_quarantine(
    spark: SparkSession,
    source: Topic,
    quarantine_path: str,
    checkpoint: str,
    usable: Topic | None = None,
    trigger: dict = CONTINUOUS_TRIGGER,
    starting: str = "latest",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Set unusable payloads aside as they arrive.

    Each micro-batch is classified once and kept for the batch; records whose
    status is not ``ok`` go unchanged, with their status, to
    ``quarantine_path/batch_id=N`` (replaced if the batch is retried), and
    the values of usable records go on to ``usable`` when it is given.
    """
    stream = read_topic_stream(spark, source, starting=starting, max_per_trigger=max_per_trigger)

    def work(classified: DataFrame, batch_id: int) -> None:
        bad = classified.where(F.col("status") != "ok")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        if usable is not None:
            write_topic(classified.where(F.col("status") == "ok").select("value"), usable, batch_id)

    return _start(stream.writeStream.foreachBatch(_per_batch(work, validation.classify_payloads)), checkpoint, trigger)


def start_derive(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    checkpoint: str,
    trigger: dict = CONTINUOUS_TRIGGER,
    starting: str = "latest",
    seed: int | None = None,
    keyed: bool = False,
) -> StreamingQuery:
    """Derive records from enriched messages and append them as JSON.

    The alternating case is registered in the session as ``up_low_str`` and
    called by that name.  No state is kept; every input row gives one row.
    """
    name = register_up_low(spark)
    stream = read_topic_stream(spark, source, starting=starting)
    derived = D.derive(stream.select("value"), seed=seed, by_name=name, keyed=keyed)
    values = derived.select(json_value(*D.DERIVED_COLUMNS).alias("value"))
    return _start(_sink_writer(values, sink).outputMode("append"), checkpoint, trigger)


def _sink_writer(values: DataFrame, sink: Topic):
    """A stream writer publishing ``value`` to a Kafka topic or a folder."""
    recs = values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if sink.is_kafka:
        w = recs.writeStream.format("kafka").option("kafka.bootstrap.servers", sink.servers).option("topic", sink.name)
        for k, v in sink.options.items():
            w = w.option(k, v)
        return w
    return recs.writeStream.format("parquet").option("path", sink.path)


def running_counts(stream: DataFrame) -> DataFrame:
    """Cumulative even and odd totals of an enriched stream (one row of state)."""
    return counts.parity_counts(stream)


def start_count(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    checkpoint: str,
    trigger: dict = CONTINUOUS_TRIGGER,
    starting: str = "latest",
) -> StreamingQuery:
    """Keep running totals and publish the whole result after every batch.

    Complete mode re-emits the one-row total each batch.  The snapshot goes
    out through ``foreachBatch``, which also works for folder sinks (they do
    not take complete mode): each batch's snapshot lands in its own
    ``batch_id`` folder, replaced if that batch is retried.
    """
    stream = read_topic_stream(spark, source, starting=starting)
    totals = running_counts(stream)

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        write_topic(snapshot.select(json_value("even_counter", "odd_counter").alias("value")), sink, batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, trigger)


def start_relay(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    checkpoint: str,
    trigger: dict = CONTINUOUS_TRIGGER,
    starting: str = "latest",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Copy record values unchanged to another topic or folder.

    Keys, timestamps and the other envelope columns are dropped.  A folder
    sink is Spark's file sink, which commits each batch once, so stopping and
    restarting never writes a record twice.
    """
    stream = read_topic_stream(spark, source, starting=starting, max_per_trigger=max_per_trigger)
    values = stream.select(P.decode_utf8(F.col("value")).alias("value"))
    return _start(_sink_writer(values, sink).outputMode("append"), checkpoint, trigger)


def start_fan_out(
    spark: SparkSession,
    source: Topic,
    folder: str,
    topic: Topic,
    checkpoint: str,
    trigger: dict = CONTINUOUS_TRIGGER,
    starting: str = "latest",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write every micro-batch to a Parquet folder and to a topic.

    The batch is read from the source once.  The folder gets one
    ``batch_id`` sub-folder per batch, replaced on retry, so it never holds a
    batch twice; the topic is at least once.
    """
    stream = read_topic_stream(spark, source, starting=starting, max_per_trigger=max_per_trigger)
    values = stream.select(P.decode_utf8(F.col("value")).alias("value"))

    def work(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        write_topic(batch, topic, batch_id)

    return _start(values.writeStream.foreachBatch(_per_batch(work)), checkpoint, trigger)
