"""Enrichment delays as small summaries that can be combined for any hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 3600
# Size of a quantile sketch; ranks are then off by about 0.2%.
SKETCH_SIZE = 2000


def hourly_delays(sent: DataFrame, enriched: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per UTC hour of sending: how many messages, and a sketch of
    the microseconds from the first sending of each to its first enriched record.

    Both inputs have (message_id, timestamp).  Ids that only one has are left out.
    """
    never = F.lit(None).cast("timestamp")
    asked = sent.select("message_id", F.col("timestamp").alias("sent_at"), never.alias("enriched_at"))
    answered = enriched.select("message_id", never.alias("sent_at"), F.col("timestamp").alias("enriched_at"))
    by_id = asked.unionByName(answered).groupBy("message_id").agg(
        F.min("sent_at").alias("sent_at"),
        F.min("enriched_at").alias("enriched_at"),
        # Tested after the aggregation, so that no payload is parsed twice.
        F.count("message_id").alias("known"),
    )
    both = by_id.where("known > 0 and sent_at is not null and enriched_at is not null")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / HOUR) * HOUR)
    delay = F.unix_micros("enriched_at") - F.unix_micros("sent_at")
    return both.select(hour.alias("hour"), delay.alias("delay")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"), F.kll_sketch_agg_bigint("delay", size).alias("delays")
    )


def delays_between(summaries: DataFrame, start: str, end: str, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Messages and delays of the hours from ``start`` up to but without ``end``."""
    inside = (F.col("hour") >= F.lit(start).cast("timestamp")) & (F.col("hour") < F.lit(end).cast("timestamp"))
    return _percentiles(summaries.where(inside).groupBy(), percents)


def rolling_delays(summaries: DataFrame, hours: int = 24, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """For every hour with messages, the delays of it and the hours before."""
    later = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    spread = summaries.select("hour", "messages", "delays", later.alias("later"))
    counted_in = F.timestamp_seconds(F.unix_seconds("hour") + F.col("later") * HOUR)
    spread = spread.select(counted_in.alias("hour"), "messages", "delays")
    return _percentiles(spread.join(summaries.select("hour"), "hour", "left_semi").groupBy("hour"), percents)


def _percentiles(grouped, percents: tuple[int, ...]) -> DataFrame:
    merged = grouped.agg(F.sum("messages").alias("messages"), F.kll_merge_agg_bigint("delays").alias("delays"))
    rest = [c for c in merged.columns if c != "delays"]
    return merged.select(*rest, *[F.kll_sketch_get_quantile_bigint("delays", F.lit(p / 100)).alias(f"p{p}_us") for p in percents])
