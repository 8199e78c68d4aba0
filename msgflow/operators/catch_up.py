"""How long consumer groups take to commit past what an hour brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.operators.offsets import COMMIT_KEY, PARTITION_KEY

HOUR, DAY = 3600, 86400


def _since(at: Column | str, seconds: int) -> Column:
    """The number of the period that holds a time."""
    return F.floor(F.unix_seconds(at) / seconds)


def _first_reaching(periods: Column, after: Column, offset: Column) -> Column:
    """The first of (``at``, ``most``) periods, in order, after one and beyond an offset."""
    return F.get(F.filter(periods, lambda p: (p["at"] > after) & (p["most"] > offset)), F.lit(0))["at"]


def _in_order(at: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(F.col(at).alias("at"), "most")))


def group_catch_up(commits: DataFrame, envelope: DataFrame) -> DataFrame:
    """Per group, topic partition and hour with records: when the group first
    committed past the hour's last offset, and how long that took.

    ``record_at`` is the time of the record at ``last_offset``.  Only commits made
    since then count; ``reached_at`` and ``catch_up_us`` are null when there are
    none far enough.

    The wanted commit is the earliest that is both late enough and far enough.
    The highest commits of all hours and days lead to it: it lies in the record's
    own hour, or else in the first later hour that got far enough, which is in
    the record's day or in the first later day that did.  So a record's hour is
    compared with the commits of two hours, however long the log is.
    """
    newest = F.max(F.struct("offset", "timestamp"))
    hours = envelope.groupBy(*PARTITION_KEY, _since("timestamp", HOUR).alias("hour")).agg(newest.alias("r"))
    hours = hours.select(*PARTITION_KEY, "hour", F.col("r.offset").alias("last_offset"), F.col("r.timestamp").alias("record_at"))
    made = commits.select(*COMMIT_KEY, "committed_at", "committed_offset", _since("committed_at", HOUR).alias("in_hour"))

    by_hour = made.groupBy(*COMMIT_KEY, "in_hour").agg(F.max("committed_offset").alias("most"))
    by_hour = by_hour.withColumn("day", F.floor(F.col("in_hour") * HOUR / DAY))
    hours_of_day = by_hour.groupBy(*COMMIT_KEY, "day").agg(_in_order("in_hour").alias("hours"), F.max("most").alias("most"))
    days = hours_of_day.groupBy(*COMMIT_KEY).agg(_in_order("day").alias("days"))

    asked = hours.join(days, PARTITION_KEY).withColumn("day", _since("record_at", DAY))
    own_day = hours_of_day.select(*COMMIT_KEY, "day", "hours")
    same_day = _first_reaching(F.col("hours"), F.col("hour"), F.col("last_offset"))
    later_day = _first_reaching(F.col("days"), F.col("day"), F.col("last_offset"))
    placed = asked.join(own_day, [*COMMIT_KEY, "day"], "left").withColumn("same_day", same_day)
    placed = placed.withColumn("day", F.when(F.col("same_day").isNull(), later_day)).drop("hours", "days")
    placed = placed.join(own_day, [*COMMIT_KEY, "day"], "left")
    # In a later day every hour counts.
    later = F.coalesce("same_day", _first_reaching(F.col("hours"), F.lit(-(1 << 62)), F.col("last_offset")))
    hour_key = [*COMMIT_KEY, "hour"]
    looked_in = placed.select(*hour_key, "last_offset", "record_at", F.explode(F.array("hour", later)).alias("in_hour"))
    fits = (F.col("committed_at") >= F.col("record_at")) & (F.col("committed_offset") > F.col("last_offset"))
    reached = looked_in.join(made, [*COMMIT_KEY, "in_hour"], "left").groupBy(*hour_key).agg(
        F.first("last_offset").alias("last_offset"), F.first("record_at").alias("record_at"), F.min(F.when(fits, F.col("committed_at"))).alias("reached_at")
    )
    took = F.unix_micros("reached_at") - F.unix_micros("record_at")
    start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour")
    return reached.select(*COMMIT_KEY, start, "last_offset", "record_at", "reached_at", took.alias("catch_up_us"))
