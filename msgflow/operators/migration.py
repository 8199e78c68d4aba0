"""Merging topics into one with fewer partitions, and moving consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.operators.audit import LATE_BUCKET, max_before
from msgflow.operators.dedupe import dedupe_redeliveries
from msgflow.operators.offsets import PARTITION_KEY, latest_commits

RECORD_KEY = [*PARTITION_KEY, "offset"]
# monotonically_increasing_id counts rows in its low 33 bits.
ROW_BITS = (1 << 33) - 1
# Neighbouring offsets that are summed up together: 4,096.
PIECE_BITS = 12
# The position of a group without a commit, before every offset.
NOTHING_DONE = -(1 << 63)


def in_new_order(envelope: DataFrame, partitions: int) -> DataFrame:
    """Every record's new partition, and its place in a sort of all records.

    Records are ordered by arrival, the latest time up to them in their old
    partition, so old partitions keep their order.  The sort is spread over tasks
    by ranges of the whole order, so equal arrivals are split too.  ``task`` and
    ``place`` number the rows; store the result before reading it.
    """
    records = dedupe_redeliveries(envelope.select(*RECORD_KEY, "timestamp"))
    seen = max_before(records, PARTITION_KEY, ["offset"], "timestamp", F.floor(F.col("offset") / LATE_BUCKET), "before")
    new_partition = F.pmod("partition", F.lit(partitions)).alias("new_partition")
    placed = seen.select(*RECORD_KEY, new_partition, F.greatest("timestamp", "before").alias("arrival"))
    order = ["new_partition", "arrival", *RECORD_KEY]
    in_order = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_BITS))
    return in_order.select(*RECORD_KEY, "new_partition", F.spark_partition_id().alias("task"), place.alias("place"))


def new_offsets(ordered: DataFrame) -> DataFrame:
    """Offsets from 0 in each new partition, from a stored :func:`in_new_order`."""
    key = ["new_partition", "task"]
    pieces = ordered.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    earlier = Window.partitionBy("new_partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(*key, (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(starts, key).select(*RECORD_KEY, "new_partition", (F.col("place") + F.col("shift")).alias("new_offset"))


def moved_records(envelope: DataFrame, moves: DataFrame, topic: str) -> DataFrame:
    """The records of the new topic."""
    once = dedupe_redeliveries(envelope).join(moves, RECORD_KEY)
    place = [F.lit(topic).alias("topic"), F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset")]
    return once.select("key", "value", *place, "timestamp", "timestampType")


def moved_groups(commits: DataFrame, moves: DataFrame) -> DataFrame:
    """Where each consumer group starts in each new partition to miss nothing.

    ``reread`` counts the records from there on that it had already done.

    Old partitions keep their order, so a group's position cuts each into done
    records and others.  Partitions are summed up in pieces of neighbouring
    offsets, and a position meets only the records of its own piece.  The names
    of the groups pass through the driver.
    """
    groups = [r["group_id"] for r in commits.select("group_id").distinct().collect()]
    old = moves.select(*PARTITION_KEY, "new_partition").distinct()
    every = old.withColumn("group_id", F.explode(F.lit(groups).cast("array<string>")))
    latest = latest_commits(commits).select("group_id", *PARTITION_KEY, "committed_offset")
    position = F.coalesce("committed_offset", F.lit(NOTHING_DONE)).alias("position")
    positions = every.join(latest, ["group_id", *PARTITION_KEY], "left").select(
        "group_id", "new_partition", *PARTITION_KEY, position, F.shiftright(position, PIECE_BITS).alias("piece")
    )
    records = moves.select(*PARTITION_KEY, "offset", "new_offset", F.shiftright("offset", PIECE_BITS).alias("piece"))

    piece = [*PARTITION_KEY, "piece"]
    # Positions can lie in pieces without records.
    asked = positions.select(*piece, F.lit(None).cast("bigint").alias("new_offset"))
    pieces = records.select(*piece, "new_offset").unionByName(asked).groupBy(*piece).agg(
        F.count("new_offset").alias("rows"), F.min("new_offset").alias("first")
    )
    by_partition = Window.partitionBy(*PARTITION_KEY)
    earlier = by_partition.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    later = by_partition.orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    around = pieces.select(
        *piece, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.min("first").over(later).alias("after")
    )

    is_done = F.col("offset") < F.col("position")
    inside = positions.join(records, piece, "left").groupBy("group_id", "new_partition", *piece).agg(
        F.count_if(is_done).alias("done"), F.min(F.when(~is_done, F.col("new_offset"))).alias("next")
    )
    totals = inside.join(around, piece).groupBy("group_id", "new_partition").agg(
        F.min(F.least("next", "after")).alias("next"), F.sum(F.col("before") + F.col("done")).alias("done")
    )
    # All records before the first one not done are done.
    start = F.coalesce("next", "done")
    return totals.select("group_id", "new_partition", start.alias("start_offset"), (F.col("done") - start).alias("reread"))
