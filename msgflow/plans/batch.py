"""Batch jobs over a data folder.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing is collected.  Jobs that must also publish
or set records aside write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions import payload as P
from msgflow.functions.registry import call_up_low, register_up_low
from msgflow.functions import scalars as S
from msgflow.operators import audit, catch_up, counts, coverage, dedupe, delays, frequent_keys as frequent, id_gaps, members, migration, offsets, replay, validation
from msgflow.plans import derive as D
from msgflow.plans import enrich as E
from msgflow.plans import inference
from msgflow.session import new_work_dir
from msgflow.sources import (
    ENRICHED_MESSAGES,
    GROUP_OFFSETS_TABLE,
    RAW_MESSAGES,
    TEXT_ROWS,
    Topic,
    folder_topic,
    load_table,
    read_topic,
    spread,
    table_topic,
    write_topic,
)

ENVELOPE_KEY = ["topic", "partition", "offset"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic export, spread over the cores for jobs that parse payloads."""
    return spread(load_table(spark, data_dir, RAW_MESSAGES))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_table(spark, data_dir, ENRICHED_MESSAGES))


def enrich_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, parity flag and successor of every raw record: the enrichment's core."""
    return E.enrich_columns(_raw(spark, data_dir))


def _with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = E.with_text(_raw(spark, data_dir), ENVELOPE_KEY)
    return staged.select(*ENVELOPE_KEY, P.message_id(F.col(E.TEXT)).alias("message_id"))


def mod_ten_factorial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorial of each raw message id's last digit."""
    ids = _with_id(spark, data_dir)
    return ids.select(*ENVELOPE_KEY, "message_id", S.last_digit_factorial(F.col("message_id")).alias("mod_ten_fact"))


def random_bucket(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """A random bucket 0..99 on every raw record."""
    return load_table(spark, data_dir, RAW_MESSAGES).select(*ENVELOPE_KEY, S.random_bucket(seed).alias("rand_value"))


def keyed_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bucket 0..99 from the MD5 of each raw message id; stable across replays."""
    ids = _with_id(spark, data_dir)
    return ids.select(*ENVELOPE_KEY, "message_id", S.keyed_bucket(F.col("message_id")).alias("bucket"))


def alternate_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternating upper and lower case of every text row."""
    rows = load_table(spark, data_dir, TEXT_ROWS)
    return rows.select("row_id", S.alternate_case(F.col("my_col")).alias("alt"))


def alternate_case_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rewrite through the function registered as ``up_low_str``."""
    name = register_up_low(spark)
    rows = load_table(spark, data_dir, TEXT_ROWS)
    return rows.select("row_id", call_up_low(F.col("my_col"), name).alias("alt"))


def parity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """1/0 even and odd indicators of every enriched record."""
    return counts.parity_indicators(_enriched(spark, data_dir))


def parity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd totals over the enriched table."""
    return counts.parity_counts(_enriched(spark, data_dir))


def json_parse_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched payloads parsed with the declared 64-bit schema."""
    staged = E.with_text(_enriched(spark, data_dir), ENVELOPE_KEY)
    return staged.select(*ENVELOPE_KEY, *D.enriched_members(F.col(E.TEXT), bits=64))


def json_extract_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The is_even member of every enriched payload as text, without a schema."""
    staged = E.with_text(_enriched(spark, data_dir), ENVELOPE_KEY)
    return staged.select(*ENVELOPE_KEY, counts.is_even_text(F.col(E.TEXT)).alias("is_even_text"))


def json_encode_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every text row as compact JSON, published with null keys to a topic."""
    rows = load_table(spark, data_dir, TEXT_ROWS)
    encoded = rows.select("row_id", F.to_json(F.struct("row_id", "my_col")).alias("value"))
    target = folder_topic(out_dir or new_work_dir(spark, "json_encode_rows") + "/topic")
    write_topic(encoded.select("value"), target)
    return encoded


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded read of the raw topic from the earliest offset to the end."""
    env = read_topic(spark, table_topic(data_dir, RAW_MESSAGES))
    return env.select(*ENVELOPE_KEY, P.decode_utf8(F.col("value")).alias("value"))


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open offset range of each raw topic partition."""
    return offsets.offset_ranges(load_table(spark, data_dir, RAW_MESSAGES))


def latest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's current position per topic partition."""
    return offsets.latest_commits(load_table(spark, data_dir, GROUP_OFFSETS_TABLE))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of each group's position behind the end of each raw partition."""
    raw = load_table(spark, data_dir, RAW_MESSAGES)
    return offsets.consumer_lag(load_table(spark, data_dir, GROUP_OFFSETS_TABLE), raw)


def payload_validation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every raw payload; unusable records are written aside.

    Payloads are classified once, into a work folder that keeps whole records
    only where they are unusable; the quarantine and the result come from it.
    """
    work = new_work_dir(spark, "payload_validation")
    classified = validation.classify_payloads(_raw(spark, data_dir))
    rest = [c for c in classified.columns if c not in (*ENVELOPE_KEY, "status")]
    bad = F.col("status") != "ok"
    classified.select(*ENVELOPE_KEY, "status", *[F.when(bad, F.col(c)).alias(c) for c in rest]).write.parquet(f"{work}/classified")
    once = spark.read.schema(classified.schema).parquet(f"{work}/classified")
    validation.write_quarantine(once, quarantine_dir or f"{work}/quarantine")
    return once.select(*ENVELOPE_KEY, "status")


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (topic, partition, offset)."""
    return dedupe.dedupe_redeliveries(load_table(spark, data_dir, RAW_MESSAGES))


def raw_parity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd raw messages after enrichment: null ids count as odd."""
    flags = E.enrich_columns(_raw(spark, data_dir), keep=()).select(*counts.indicators(F.col("is_even")))
    return counts.sum_counters(flags)


def raw_to_derived(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Raw records through enrichment (as JSON text) and then derivation."""
    return D.derive(E.enrich_values(_raw(spark, data_dir)), seed=seed)


def json_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payloads parsed with a schema inferred from all of them."""
    raw = _raw(spark, data_dir)
    text = P.decode_utf8(F.col("value"))
    return inference.parse_inferred(raw, text, inference.infer_schema(text, raw), ENVELOPE_KEY)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records stamped earlier than a record before them in their partition."""
    return audit.late_records(load_table(spark, data_dir, RAW_MESSAGES))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets missing inside each raw topic partition's range."""
    return audit.offset_gaps(load_table(spark, data_dir, RAW_MESSAGES))


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids that more than one raw record carries."""
    return audit.repeated_ids(E.enrich_columns(_raw(spark, data_dir)))


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct ids and id range per raw record key."""
    return audit.key_profile(E.enrich_columns(_raw(spark, data_dir), keep=("key",)))


def enrich_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enriched value per raw record (topic, partition, offset).

    Redelivered copies are removed before the enrichment, which is what an
    exactly-once enriched topic holds.  The shuffle on the record key also
    spreads the payload parsing over all shuffle partitions.
    """
    raw = load_table(spark, data_dir, RAW_MESSAGES).select(*ENVELOPE_KEY, "value")
    once = dedupe.dedupe_redeliveries(raw)
    return E.enrich_columns(once, keep=tuple(ENVELOPE_KEY)).select(*ENVELOPE_KEY, E.enriched_value())


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commit with the raw log's end as of the commit time, and the lag then."""
    commits = load_table(spark, data_dir, GROUP_OFFSETS_TABLE)
    return audit.lag_history(commits, load_table(spark, data_dir, RAW_MESSAGES))


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group's position back below an earlier commit."""
    return audit.commit_rewinds(load_table(spark, data_dir, GROUP_OFFSETS_TABLE))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records per topic partition and hour."""
    return audit.hourly_volume(load_table(spark, data_dir, RAW_MESSAGES))


def payload_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members that the payloads of both topics carry, with type and frequency."""
    both = _raw(spark, data_dir).unionByName(_enriched(spark, data_dir))
    return members.payload_members(both)


def group_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each group took to commit past each hour's last offset."""
    return catch_up.group_catch_up(load_table(spark, data_dir, GROUP_OFFSETS_TABLE), load_table(spark, data_dir, RAW_MESSAGES))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    sent = E.with_text(_raw(spark, data_dir), ["timestamp"])
    enriched = E.with_text(_enriched(spark, data_dir), ["timestamp"])
    return coverage.message_outcomes(
        sent.select("timestamp", P.message_id(F.col(E.TEXT)).alias("message_id")),
        enriched.select("timestamp", *D.enriched_members(F.col(E.TEXT), bits=64)),
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of sending: messages, those enriched or only wrongly so, and
    the delay that 95% of the enriched do not exceed."""
    delays = f"{new_work_dir(spark, 'enrichment_coverage')}/delays"
    counted = coverage.delay_counts(_outcomes(spark, data_dir))
    counted.write.parquet(delays)
    return coverage.hourly_coverage(spark.read.schema(counted.schema).parquet(delays))


def republish_missing(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Messages that never got a correct enriched record, sent to the raw topic again.

    Returns what was published.  Without a ``topic`` they go to a folder of
    this run.
    """
    work = new_work_dir(spark, "republish_missing")
    missing = coverage.missing_messages(_outcomes(spark, data_dir))
    missing.write.parquet(f"{work}/missing")
    once = spark.read.schema(missing.schema).parquet(f"{work}/missing")
    write_topic(once.select("value"), topic or folder_topic(f"{work}/topic", RAW_MESSAGES))
    return once


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows that several steps read, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _ids_and_times(envelope: DataFrame) -> DataFrame:
    return E.with_text(envelope, ["timestamp"]).select("timestamp", P.message_id(F.col(E.TEXT)).alias("message_id"))


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of message ids that no raw record carries."""
    ids = id_gaps.first_sent(_ids_and_times(_raw(spark, data_dir)))
    return id_gaps.missing_id_ranges(_stored(ids, f"{new_work_dir(spark, 'missing_id_ranges')}/ids"))


def replay_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log cut into 32 shares of about equal bytes, as offset ranges."""
    sizes = replay.record_sizes(load_table(spark, data_dir, RAW_MESSAGES))
    return replay.replay_plan(_stored(sizes, f"{new_work_dir(spark, 'replay_plan')}/sizes"))


def rolling_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and worst enrichment delays of the last 24 hours, for every hour."""
    summaries = delays.hourly_delays(_ids_and_times(_raw(spark, data_dir)), _ids_and_times(_enriched(spark, data_dir)))
    return delays.rolling_delays(_stored(summaries, f"{new_work_dir(spark, 'rolling_delays')}/hours"))


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw topic and day, the keys that at least 1% of its keyed records carry."""
    records = dedupe.dedupe_redeliveries(load_table(spark, data_dir, RAW_MESSAGES).drop("value"))
    summaries = frequent.hourly_keys(records)
    return frequent.frequent_keys(_stored(summaries, f"{new_work_dir(spark, 'frequent_keys')}/hours"))


def migrate_topic(spark: SparkSession, data_dir: str, partitions: int = 4, target: str | None = None) -> DataFrame:
    """Merge the raw topics into one new topic; returns where groups go on.

    The records go to the folder ``target``, or else to one of this run.
    """
    work = new_work_dir(spark, "migrate_topic")
    raw = load_table(spark, data_dir, RAW_MESSAGES)
    ordered = _stored(migration.in_new_order(raw, partitions), f"{work}/order")
    moves = _stored(migration.new_offsets(ordered), f"{work}/moves")
    migration.moved_records(raw, moves, "merged").write.parquet(target or f"{work}/topic")
    return migration.moved_groups(load_table(spark, data_dir, GROUP_OFFSETS_TABLE), moves)
