"""Runs of ids that are missing between the ids that exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits of the id that each level of the search orders at a time.
LEVEL_BITS = 16


def first_sent(records: DataFrame) -> DataFrame:
    """Earliest ``timestamp`` of every ``message_id``; a null id has its own row."""
    return records.groupBy("message_id").agg(F.min("timestamp").alias("at"))


def missing_id_ranges(ids: DataFrame) -> DataFrame:
    """Maximal runs of missing ids, and when the ids beside each run were first sent.

    ``ids`` comes from :func:`first_sent` and is read once per level, so it should
    be a stored table.  Ids are compared with their neighbours in groups that share
    all but the last 16 bits; then the ends of these groups with each other, in
    groups that share all but the last 32 bits, and so on.  No group has more than
    65,536 members, wherever the ids lie.
    """
    known = ids.where("message_id is not null").select(F.struct(F.col("message_id").alias("id"), "at").alias("m"))
    found = None
    for low in range(0, 64, LEVEL_BITS):
        member = F.shiftright("m.id", low)
        # At the last level all members are in one group.
        group = F.shiftright("m.id", low + LEVEL_BITS) if low + LEVEL_BITS < 64 else F.lit(0)
        ends = known.groupBy(group.alias("group"), member.alias("member")).agg(F.min("m").alias("first"), F.max("m").alias("last"))
        after = F.lead("first").over(Window.partitionBy("group").orderBy("member"))
        pairs = ends.select("last", after.alias("next")).where(F.col("next.id") - 1 > F.col("last.id"))
        found = pairs if found is None else found.unionByName(pairs)
    return found.select(
        (F.col("last.id") + 1).alias("first_missing"),
        (F.col("next.id") - 1).alias("last_missing"),
        F.col("last.at").alias("sent_before"),
        F.col("next.at").alias("sent_after"),
    )
