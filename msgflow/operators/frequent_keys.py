"""The record keys that send most, from small summaries that can be combined."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR, DAY = 3600, 86_400
# Keys that a summary follows.  Its counts are then off by at most 0.03% of all
# records with a key, and exact while there are fewer keys.
TRACKED_KEYS = 10_000


def hourly_keys(records: DataFrame, tracked: int = TRACKED_KEYS) -> DataFrame:
    """One summary per topic and UTC hour: how many records have a key, and a
    sketch of the keys that most of them carry.

    Each task summarises its own records first, so a key that a third of them
    carry costs no more than any other.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / HOUR) * HOUR).alias("hour")
    keyed = records.where("key is not null").select("topic", hour, F.hex("key").alias("key"))
    return keyed.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.expr(f"approx_top_k_accumulate(key, {int(tracked)})").alias("keys")
    )


def frequent_keys(summaries: DataFrame, share: float = 0.01, seconds: int = DAY) -> DataFrame:
    """Per topic and UTC day, every key carried by at least ``share`` of the
    records that have one, with its number of records.

    ``seconds`` gives another length than a day.  Only summaries are read.  A key
    within the summary's error of ``share`` can be reported or left out.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("hour") / seconds) * seconds).alias("start")
    merged = summaries.groupBy("topic", start).agg(
        F.sum("records").alias("keyed_records"), F.expr("approx_top_k_combine(keys)").alias("keys")
    )
    # No more than 1 / share keys can hold that share; twice as many leave room for errors.
    most = F.expr(f"approx_top_k_estimate(keys, {math.ceil(2 / share)})")
    each = merged.select("topic", "start", "keyed_records", F.explode(most).alias("found"))
    return each.where(F.col("found.count") >= share * F.col("keyed_records")).select(
        "topic", "start", F.unhex("found.item").alias("key"), F.col("found.count").alias("records"), "keyed_records"
    )
