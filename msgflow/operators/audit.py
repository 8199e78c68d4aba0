"""Delivery audits over topic records: late records, offset gaps, and
message ids that arrive at more than one offset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.operators.offsets import PARTITION_KEY, PIECE_KEY, in_pieces, tasks_for

# Offsets per bucket when a partition's running maximum is split up.
LATE_BUCKET = 1 << 16


def max_before(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``keys`` that
    come earlier in ``order`` (null for the first).

    One key may hold a large share of the rows, so this is not one window
    over the key: ``bucket`` (non-decreasing along ``order``) cuts each key
    into bounded pieces, each piece's running maximum is a window of its
    own, and the maxima of all earlier pieces come from a small table with
    one row per piece, joined back on the piece.  Rows tied on ``order`` may
    or may not see each other.
    """
    piece = [*keys, "_piece"]
    with_piece = df.withColumn("_piece", bucket)
    inside = Window.partitionBy(*piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_inside = with_piece.withColumn("_inside", F.max(value).over(inside))
    per_piece = with_piece.groupBy(*piece).agg(F.max(value).alias("_piece_max"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = per_piece.select(*piece, F.max("_piece_max").over(earlier).alias("_before"))
    joined = with_inside.join(before, piece, "left")
    return joined.withColumn(out, F.greatest("_inside", "_before")).drop("_piece", "_inside", "_before")


def late_records(envelope: DataFrame, bucket: int = LATE_BUCKET) -> DataFrame:
    """Records whose time is earlier than a record before them in their partition.

    ``high_water`` is the latest timestamp among records at smaller offsets of
    the same topic partition; a record is late when its own timestamp is
    earlier, by ``late_by_seconds``.  The running maximum is cut into buckets
    of ``bucket`` offsets (see :func:`max_before`), so a partition holding a
    large share of the data never becomes one window.
    """
    records = envelope.select(*PARTITION_KEY, "offset", "timestamp")
    marked = max_before(
        records, PARTITION_KEY, ["offset"], "timestamp", F.floor(F.col("offset") / bucket), "high_water"
    )
    late = marked.where(F.col("timestamp") < F.col("high_water"))
    lateness = (F.unix_micros("high_water") - F.unix_micros("timestamp")) / 1e6
    return late.select(*PARTITION_KEY, "offset", "timestamp", "high_water", lateness.alias("late_by_seconds"))


# Seconds per time bucket when a group's commits are compared with earlier ones.
REWIND_BUCKET_SECONDS = 3600


def commit_rewinds(commits: DataFrame, bucket_seconds: int = REWIND_BUCKET_SECONDS) -> DataFrame:
    """Commits whose offset is below an earlier commit of the same group and
    topic partition: the consumer moved back and will read records again.

    Commits are ordered by time, then offset; ``previous_max`` is the highest
    offset committed before, and ``rewound_by`` how far below it this commit
    lies.  Repeated commit rows count once.
    """
    key = ["group_id", *PARTITION_KEY]
    distinct = commits.select(*key, "committed_offset", "committed_at").dropDuplicates()
    bucket = F.floor(F.unix_micros("committed_at") / (bucket_seconds * 1_000_000))
    marked = max_before(distinct, key, ["committed_at", "committed_offset"], "committed_offset", bucket, "previous_max")
    rewinds = marked.where(F.col("committed_offset") < F.col("previous_max"))
    return rewinds.withColumn("rewound_by", F.col("previous_max") - F.col("committed_offset"))


def offset_gaps(envelope: DataFrame) -> DataFrame:
    """Per topic partition, how many offsets inside its range have no record.

    The distinct count is planned as an aggregation on the record key first,
    so copies collapse before anything is grouped by partition.
    """
    per = envelope.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("present"),
    )
    return per.select("*", (F.col("until_offset") - F.col("from_offset") - F.col("present")).alias("missing"))


def repeated_ids(ids: DataFrame, id_col: str = "message_id") -> DataFrame:
    """Message ids carried by more than one record (distinct offsets).

    Redelivered copies share their record key and count once.  Records with
    no readable id are reported together as the row whose id is null.

    Nearly every id is a group of its own, so a task's memory grows with its
    records: they are dealt to as many tasks as their number asks for, first by
    pieces of each partition and then by id.  A heartbeat id that a tenth of all
    records carry leaves the first step as one row per piece, so it is no hot
    spot.  The only filter is on the aggregated count: a filter on the parsed id
    itself would be pushed down to the scan and parse every payload twice.
    """
    tasks = tasks_for(ids)
    records = in_pieces(ids.select(id_col, *PARTITION_KEY, "offset"), tasks)
    distinct_records = records.dropDuplicates([id_col, *PIECE_KEY, "offset"])
    per_piece = distinct_records.groupBy(id_col, *PIECE_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_partition = per_piece.repartition(tasks, id_col).groupBy(id_col, *PARTITION_KEY).agg(F.sum("n").alias("n"))
    grouped = per_partition.groupBy(id_col).agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("partitions"),
    )
    return grouped.where(F.col("records") > 1)


def key_profile(ids: DataFrame, id_col: str = "message_id") -> DataFrame:
    """Per record key (as text; null for keyless records): how many records,
    how many distinct ids and the id range.

    Heartbeats share one key and one id, about a tenth of all records; both
    aggregation steps combine partially in every task before shuffling, so
    that key costs one row per task, not a tenth of the data in one task.
    """
    keyed = ids.select(F.col("key").cast("string").alias("key"), F.col(id_col))
    return keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(id_col).alias("distinct_ids"),
        F.min(id_col).alias("min_id"),
        F.max(id_col).alias("max_id"),
    )


# Seconds per time bucket when commits are matched to the log as of their time.
LAG_BUCKET_SECONDS = 60


def lag_history(commits: DataFrame, envelope: DataFrame, bucket_seconds: int = LAG_BUCKET_SECONDS) -> DataFrame:
    """Every commit with the log end as of its commit time, and the lag then.

    ``log_end_offset`` is one past the largest offset among records of the
    same topic partition stamped no later than ``committed_at`` (null when
    there are none yet); ``lag`` is that minus ``committed_offset``.  Repeated
    commit rows count once.

    This is an as-of join.  Records and commits are cut into time buckets:
    inside a bucket, one window ordered by time carries the running maximum
    offset from records to the commits after them (records first on equal
    times), and a small table of per-bucket maxima supplies everything from
    earlier buckets.  No record is paired with a commit, and no window spans
    more than one bucket of one partition, however large that partition.
    """
    micros = bucket_seconds * 1_000_000
    key = [*PARTITION_KEY, "_bucket"]
    # One row per time stamp is enough: the largest offset it carries.
    recs = envelope.groupBy(*PARTITION_KEY, F.col("timestamp").alias("_at")).agg(
        F.max("offset").alias("_record_offset"), F.lit(0).alias("_kind")
    )
    cmts = commits.select("group_id", *PARTITION_KEY, "committed_offset", "committed_at").dropDuplicates()
    cmt_rows = cmts.select(
        *PARTITION_KEY, F.col("committed_at").alias("_at"), F.lit(None).cast("bigint").alias("_record_offset"),
        F.lit(1).alias("_kind"), "group_id", "committed_offset", "committed_at",
    )
    events = recs.unionByName(cmt_rows, allowMissingColumns=True).withColumn(
        "_bucket", F.floor(F.unix_micros("_at") / micros)
    )
    inside = Window.partitionBy(*key).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("_inside", F.max("_record_offset").over(inside)).where(F.col("_kind") == 1)
    # One row per bucket that has records or commits; earlier buckets' maxima.
    per_bucket = events.groupBy(*key).agg(F.max("_record_offset").alias("_bucket_max"))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*key, F.max("_bucket_max").over(earlier).alias("_before"))
    joined = running.join(before, key, "left")
    end = (F.greatest("_inside", "_before") + 1).alias("log_end_offset")
    out = joined.select("group_id", *PARTITION_KEY, "committed_offset", "committed_at", end)
    return out.withColumn("lag", F.col("log_end_offset") - F.col("committed_offset"))


def hourly_volume(envelope: DataFrame) -> DataFrame:
    """Records per topic partition and hour of record time, with the offsets
    they span, for sizing consumers.  Repeated records count each time."""
    # Whole hours of the instant, whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600).alias("hour")
    return envelope.groupBy(*PARTITION_KEY, hour).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
