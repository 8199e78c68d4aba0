"""Offset bookkeeping over topic records and consumer-group commit logs.

Every operator here reduces to one row per topic partition (or per group and
partition) with a partial aggregation before the shuffle, so a partition that
holds a third of all records costs no more than any other: each task sends
at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]

# Records that one task compares, and offsets that stay together, when records
# are dealt out by their place in the log.
ROWS_PER_TASK = 1 << 18
OFFSETS_PER_PIECE = 1 << 12
PIECE_KEY = [*PARTITION_KEY, "_piece"]


def tasks_for(records: DataFrame) -> int:
    """Among how many tasks to deal records that each need memory of their own."""
    return records.count() // ROWS_PER_TASK + 1


def in_pieces(records: DataFrame, tasks: int) -> DataFrame:
    """Deal records to tasks by pieces of each partition's offsets (``_piece``).

    Copies of a record meet in one task, and grouping by ``PIECE_KEY`` and more
    moves no record again.
    """
    piece = F.floor(F.col("offset") / OFFSETS_PER_PIECE).alias("_piece")
    return records.select("*", piece).repartition(tasks, *PIECE_KEY)
COMMIT_KEY = ["group_id", "topic", "partition"]

# SQL (DuckDB dialect, tables as views by name) stating the same results.
OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM raw_messages
GROUP BY topic, "partition"
"""

LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition", committed_offset, timezone('UTC', committed_at) AS committed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY group_id, topic, "partition"
    ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM group_offsets)
WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH latest AS ({LATEST_COMMITS_SQL}),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM raw_messages GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, e.log_end_offset,
       e.log_end_offset - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e ON l.topic = e.topic AND l."partition" = e."partition"
"""


def offset_ranges(envelope: DataFrame) -> DataFrame:
    """Half-open offset range present in each topic partition.

    ``from_offset`` is the smallest offset, ``until_offset`` the largest plus
    one.  Gaps are not reported and repeated records change nothing.
    """
    return envelope.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
    )


def log_end_offsets(envelope: DataFrame) -> DataFrame:
    """Next offset after the last record of each topic partition."""
    return envelope.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("log_end_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's current committed position per topic partition.

    The latest commit has the greatest ``committed_at``; ties go to the
    greatest ``committed_offset``.  It wins even when it rewinds or points
    past the end of the log.  ``max`` of a struct compares field by field and
    aggregates partially before the shuffle.
    """
    latest = F.max(F.struct("committed_at", "committed_offset")).alias("latest")
    return commits.groupBy(*COMMIT_KEY).agg(latest).select(
        *COMMIT_KEY,
        F.col("latest.committed_offset").alias("committed_offset"),
        F.col("latest.committed_at").alias("committed_at"),
    )


def consumer_lag(commits: DataFrame, envelope: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of the log.

    ``lag`` is negative for a commit beyond the end and null where the topic
    partition has no records.  Both sides are one row per partition, so the
    join is small whatever the data size; adaptive execution broadcasts the
    log-end side when its measured size allows.
    """
    ends = log_end_offsets(envelope)
    joined = latest_commits(commits).join(ends, PARTITION_KEY, "left")
    return joined.select(
        *COMMIT_KEY,
        "committed_offset",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
    )


def start_positions(commits: DataFrame, envelope: DataFrame, group_id: str) -> DataFrame:
    """Where a resumed consumer group starts in each topic partition.

    The group's latest commit there, else the partition's earliest record.
    One row per topic partition that has records.
    """
    mine = latest_commits(commits.where(F.col("group_id") == F.lit(group_id)))
    firsts = envelope.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("earliest"))
    return firsts.join(mine.select(*PARTITION_KEY, "committed_offset"), PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce("committed_offset", "earliest").alias("start_offset")
    )


def commit_rows(batch: DataFrame, group_id: str, committed_at=None) -> DataFrame:
    """Commit-log rows recording the next offset of every partition in a batch."""
    at = committed_at if committed_at is not None else F.current_timestamp()
    return batch.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        *PARTITION_KEY,
        "committed_offset",
        at.alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )


def not_before(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Commit rows raised to the position their group already holds."""
    held = latest_commits(earlier).select(*COMMIT_KEY, F.col("committed_offset").alias("_held"))
    joined = rows.join(held, COMMIT_KEY, "left")
    return joined.withColumn("committed_offset", F.greatest("committed_offset", "_held")).select(rows.columns)
