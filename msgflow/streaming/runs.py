"""Bounded runs of the streaming jobs over a data folder.

Each function streams a table of the folder (a topic export) through its job
with a bounded trigger, in a fresh folder below the session's shared
checkpoint root, waits for the query, and returns what the job's sink holds
as a batch DataFrame.  The same builders run unbounded against Kafka in
production; only the source, sinks and trigger differ.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from msgflow.operators import activity, answers, offsets
from msgflow.plans.derive import DERIVED_COLUMNS
from msgflow.session import new_work_dir
from msgflow.sources import (
    ENRICHED_MESSAGES,
    GROUP_OFFSETS,
    GROUP_OFFSETS_TABLE,
    RAW_MESSAGES,
    folder_topic,
    load_table,
    table_topic,
)
from msgflow.streaming import control
from msgflow.streaming import jobs as J
from msgflow.streaming import monitors

DERIVED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.IntegerType()),
        T.StructField("is_even", T.BooleanType()),
        T.StructField("next_message_id", T.IntegerType()),
        T.StructField("rand_value", T.IntegerType()),
        T.StructField("mod_ten_fact", T.LongType()),
        T.StructField("ind_even_up_low", T.StringType()),
    ]
)
COUNTS_SCHEMA = "even_counter bigint, odd_counter bigint"

# A bounded run over a large backlog works in micro-batches of about this many
# bytes of files per core, so what a batch persists, and what each task reads of
# it, does not grow with the backlog.
BACKFILL_BYTES_PER_CORE = 32 << 20


def _source(spark: SparkSession, data_dir: str, table: str):
    load_table(spark, data_dir, table)  # a missing table is an error, not an empty stream
    size = BACKFILL_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return replace(table_topic(data_dir, table), options={"maxBytesPerTrigger": str(size)})


def _finish(query) -> None:
    control.wait_until(query, lambda: False)


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records enriched to JSON values, written to two sinks."""
    work = new_work_dir(spark, "enrich_stream")
    sinks = [folder_topic(f"{work}/enriched"), folder_topic(f"{work}/enriched-manual")]
    q = J.start_enrich(spark, _source(spark, data_dir, RAW_MESSAGES), sinks, f"{work}/checkpoint", J.BACKFILL_TRIGGER)
    _finish(q)
    return _values_or_empty(spark, sinks[0].path)


def enrich_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset range each enrichment micro-batch covered per partition."""
    work = new_work_dir(spark, "enrich_offset_audit")
    sinks = [folder_topic(f"{work}/enriched"), folder_topic(f"{work}/enriched-manual")]
    audit = f"{work}/audit"
    q = J.start_enrich(
        spark, _source(spark, data_dir, RAW_MESSAGES), sinks, f"{work}/checkpoint", J.BACKFILL_TRIGGER, audit_path=audit
    )
    _finish(q)
    schema = "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint, records bigint"
    return _read_or_empty(spark, audit, schema)


def enrich_resume_committed(spark: SparkSession, data_dir: str, group_id: str = "enrich-svc") -> DataFrame:
    """Enrichment resumed at a consumer group's committed positions.

    Each partition starts at the group's latest commit, else at its earliest
    record.  After both sinks hold a batch, the group's next offset per
    partition is appended to a copy of its commit log beside the sinks.  Files
    may arrive out of offset order, so a commit never falls below the last.
    """
    work = new_work_dir(spark, "enrich_resume_committed")
    sinks = [folder_topic(f"{work}/enriched"), folder_topic(f"{work}/enriched-manual")]
    commits = load_table(spark, data_dir, GROUP_OFFSETS_TABLE)
    starts = offsets.latest_commits(commits.where(F.col("group_id") == F.lit(group_id))).select(
        *offsets.PARTITION_KEY, F.col("committed_offset").alias("start_offset")
    )
    # Written once: every micro-batch joins it.
    starts.write.parquet(f"{work}/starts")
    starts = spark.read.schema(starts.schema).parquet(f"{work}/starts")
    commit_log = f"{work}/group_offsets"

    commits.where(F.col("group_id") == F.lit(group_id)).write.parquet(commit_log)

    def commit(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(GROUP_OFFSETS).parquet(commit_log)
        rows = offsets.not_before(offsets.commit_rows(batch, group_id), earlier)
        rows.write.mode("append").parquet(commit_log)

    q = J.start_enrich_from_commits(
        spark,
        _source(spark, data_dir, RAW_MESSAGES),
        sinks,
        f"{work}/checkpoint",
        starts,
        commit,
        J.BACKFILL_TRIGGER,
    )
    _finish(q)
    return _values_or_empty(spark, sinks[0].path)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a sink folder; a job that never wrote a batch leaves none."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    try:
        # The known schema also reads a sink that committed no data files.
        return spark.read.schema(schema).parquet(path).select(*cols)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def _values_or_empty(spark: SparkSession, path: str) -> DataFrame:
    rows = _read_or_empty(spark, path, "value binary")
    return rows.select(F.col("value").cast("string").alias("value"))


def enrich_stream_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records enriched with a per-batch inferred schema, all members kept."""
    work = new_work_dir(spark, "enrich_stream_inferred")
    sinks = [folder_topic(f"{work}/enriched"), folder_topic(f"{work}/enriched-manual")]
    q = J.start_enrich_inferred(
        spark, _source(spark, data_dir, RAW_MESSAGES), sinks, f"{work}/checkpoint", J.BACKFILL_TRIGGER
    )
    _finish(q)
    return _values_or_empty(spark, sinks[0].path)


def derive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records derived, appended as JSON, and read back typed."""
    work = new_work_dir(spark, "derive_stream")
    sink = folder_topic(f"{work}/derived")
    q = J.start_derive(
        spark, _source(spark, data_dir, ENRICHED_MESSAGES), sink, f"{work}/checkpoint", J.BACKFILL_TRIGGER
    )
    _finish(q)
    values = _values_or_empty(spark, sink.path)
    return values.select(F.from_json("value", DERIVED_SCHEMA).alias("r")).select(*[f"r.{c}" for c in DERIVED_COLUMNS])


def _snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Every published count snapshot with its batch id."""
    snaps = _read_or_empty(spark, path, "batch_id bigint, value binary")
    parsed = snaps.select(F.col("batch_id").cast("bigint"), F.from_json(F.col("value").cast("string"), COUNTS_SCHEMA).alias("c"))
    return parsed.select("batch_id", "c.even_counter", "c.odd_counter")


def _run_count(spark: SparkSession, data_dir: str, job: str) -> str:
    work = new_work_dir(spark, job)
    sink = folder_topic(f"{work}/counts")
    q = J.start_count(
        spark, _source(spark, data_dir, ENRICHED_MESSAGES), sink, f"{work}/checkpoint", J.BACKFILL_TRIGGER
    )
    _finish(q)
    return sink.path


def count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last cumulative even/odd snapshot of the running count.

    With no input there is no snapshot, and the totals are null.
    """
    snaps = _snapshots(spark, _run_count(spark, data_dir, "count_stream"))
    # The snapshot of the latest batch is the current total; over no
    # snapshots at all the aggregate gives the null totals of an empty input.
    return snaps.agg(
        F.max_by("even_counter", "batch_id").alias("even_counter"),
        F.max_by("odd_counter", "batch_id").alias("odd_counter"),
    )


def count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cumulative snapshot the running count published, by batch."""
    return _snapshots(spark, _run_count(spark, data_dir, "count_snapshots"))


def _relay(spark: SparkSession, data_dir: str, job: str, stop_first) -> DataFrame:
    """Relay in two runs: one stopped from outside, one that resumes."""
    work = new_work_dir(spark, job)
    sink = folder_topic(f"{work}/relayed")
    checkpoint = f"{work}/checkpoint"
    source = _source(spark, data_dir, RAW_MESSAGES)
    first = J.start_relay(spark, source, sink, checkpoint, J.CONTINUOUS_TRIGGER, starting="earliest")
    stop_first(first, work)
    resumed = J.start_relay(spark, source, sink, checkpoint, J.BACKFILL_TRIGGER, starting="earliest")
    _finish(resumed)
    return _values_or_empty(spark, sink.path)


def relay_marker_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values relayed unchanged, stopped once by a marker path and resumed."""

    def stop_by_marker(query, work: str) -> None:
        # Written, seen and removed through Spark, so any shared file system will do.
        marker = f"{work}/stop-marker"
        spark.createDataFrame([], "value string").write.text(marker)
        seen = control.spark_marker_exists(spark, marker)
        control.wait_until(query, seen, on_stopped=lambda: control.remove_own_marker(spark, marker))

    return _relay(spark, data_dir, "relay_marker_stop", stop_by_marker)


def relay_signal_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values relayed unchanged, stopped once by an exit request and resumed."""

    def stop_by_request(query, _work: str) -> None:
        request = control.StopRequest()
        request.set()
        control.run_until_signal(query, request)

    return _relay(spark, data_dir, "relay_signal_stop", stop_by_request)


def fan_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched values written per batch to a Parquet folder and a topic."""
    work = new_work_dir(spark, "fan_out_stream")
    folder = f"{work}/parquet"
    q = J.start_fan_out(
        spark,
        _source(spark, data_dir, ENRICHED_MESSAGES),
        folder,
        folder_topic(f"{work}/topic"),
        f"{work}/checkpoint",
        J.BACKFILL_TRIGGER,
        starting="earliest",
    )
    _finish(q)
    return _read_or_empty(spark, folder, "value string")


def current_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest enriched state of every message id, from the stored table."""
    work = new_work_dir(spark, "current_messages_stream")
    table = J.current_messages(spark, f"{work}/messages")
    q = J.start_current_messages(spark, _source(spark, data_dir, ENRICHED_MESSAGES), table, f"{work}/checkpoint", J.BACKFILL_TRIGGER)
    _finish(q)
    return table.read().select("message_id", "is_even", "next_message_id", "updated_at")


def unanswered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages that got no enriched message within an hour."""
    work = new_work_dir(spark, "unanswered_messages")
    table = monitors.waiting_messages(spark, f"{work}/waiting")
    topics = _source(spark, data_dir, RAW_MESSAGES), _source(spark, data_dir, ENRICHED_MESSAGES)
    _finish(monitors.start_unanswered(spark, *topics, table, f"{work}/checkpoint", J.BACKFILL_TRIGGER))
    return answers.unanswered(table.read(), monitors.ANSWER_LIMIT)


def silent_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than 30 seconds in raw topic partitions."""
    work = new_work_dir(spark, "silent_partitions")
    table = monitors.partition_runs(spark, f"{work}/runs")
    source = _source(spark, data_dir, RAW_MESSAGES)
    _finish(monitors.start_silence_watch(spark, source, table, f"{work}/checkpoint", J.BACKFILL_TRIGGER))
    return activity.silences(table.read(), monitors.SILENCE_LIMIT)


def producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each producer was sending: sessions split by pauses of 30 minutes."""
    work = new_work_dir(spark, "producer_sessions")
    table = monitors.stored_activity(spark, f"{work}/activity")
    source = _source(spark, data_dir, RAW_MESSAGES)
    _finish(monitors.start_producer_activity(spark, source, table, f"{work}/checkpoint", J.BACKFILL_TRIGGER))
    return activity.producer_sessions(table.read(), monitors.SESSION_PAUSE)


def quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records set aside by the streaming quarantine, with their status."""
    work = new_work_dir(spark, "quarantine_stream")
    q = J.start_quarantine(
        spark,
        _source(spark, data_dir, RAW_MESSAGES),
        f"{work}/quarantine",
        f"{work}/checkpoint",
        usable=folder_topic(f"{work}/usable"),
        trigger=J.BACKFILL_TRIGGER,
        starting="earliest",
    )
    _finish(q)
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, status string"
    return _read_or_empty(spark, f"{work}/quarantine", schema)
