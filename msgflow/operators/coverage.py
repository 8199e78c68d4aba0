"""How completely and how fast messages get through the enrichment.

A message is a distinct id.  Both topics are reduced to one row per id in one
shuffle with a partial aggregation before it, so an id that a third of the
records carry costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.functions import payload as P
from msgflow.functions.scalars import message_text

SECOND = 1_000_000


def is_correct() -> Column:
    """Whether an enriched record's flag and successor fit its id."""
    mid = F.col("message_id")
    flag = F.coalesce(F.col("is_even") == P.parity_flag(mid), F.lit(False))
    return flag & F.col("next_message_id").eqNullSafe(P.successor(mid))


def message_outcomes(sent: DataFrame, enriched: DataFrame) -> DataFrame:
    """What became of every message id in ``sent``.

    ``sent`` has (message_id, timestamp); ``enriched`` has these and the other
    enriched members.  ``sent_at`` and ``enriched_at`` are the earliest times
    the id was sent and correctly enriched, ``correct`` and ``seen`` say whether
    any correct record and any record at all exists.  Null ids are left out.
    """
    never = F.lit(None).cast("timestamp")
    asked = sent.select(
        "message_id", F.lit(True).alias("sent"), F.col("timestamp").alias("sent_at"), never.alias("enriched_at"),
        F.lit(False).alias("correct"), F.lit(False).alias("seen"),
    )
    judged = enriched.select("message_id", "timestamp", is_correct().alias("correct"))
    answered = judged.select(
        "message_id", F.lit(False).alias("sent"), never.alias("sent_at"), F.when(F.col("correct"), F.col("timestamp")).alias("enriched_at"),
        "correct", F.lit(True).alias("seen"),
    )
    by_id = asked.unionByName(answered).groupBy("message_id").agg(
        F.max("sent").alias("sent"),
        F.min("sent_at").alias("sent_at"),
        F.min("enriched_at").alias("enriched_at"),
        F.max("correct").alias("correct"),
        F.max("seen").alias("seen"),
        # Tested after the aggregation: a filter on the id itself would move
        # into the scan and parse every payload twice.
        F.count("message_id").alias("known"),
    )
    return by_id.where(F.col("sent") & (F.col("known") > 0)).drop("sent", "known")


def delay_counts(outcomes: DataFrame) -> DataFrame:
    """Messages per UTC hour of sending and delay in microseconds.

    The delay is null for messages without a correct record; ``wrong`` counts
    those among them that have incorrect ones.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    delay = F.unix_micros("enriched_at") - F.unix_micros("sent_at")
    return outcomes.where("sent_at is not null").groupBy(hour.alias("hour"), delay.alias("delay_us")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("correct").alias("enriched"),
        F.count_if(F.col("seen") & ~F.col("correct")).alias("wrong"),
    )


def hourly_coverage(delays: DataFrame, percent: int = 95) -> DataFrame:
    """Per hour: messages, how many were enriched or only wrongly so, and the
    smallest delay that ``percent`` of the enriched do not exceed.

    ``delays`` comes from :func:`delay_counts` and is read twice, so it should
    be a stored table.  The exact delay is found in two steps, first its second
    and then its place inside that second, so no task sorts a whole hour.
    """
    hours = delays.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("messages", "enriched", "wrong")])
    timed = delays.where("delay_us is not null").withColumn("second", F.floor(F.col("delay_us") / SECOND))
    seconds = timed.groupBy("hour", "second").agg(F.sum("enriched").alias("held"))
    # Whole numbers: the rank of the wanted delay, rounded up.
    rank = F.expr(f"(sum(held) over (partition by hour) * {percent} + 99) div 100")
    upto = F.expr("sum(held) over (partition by hour order by second)")
    placed = seconds.select("hour", "second", "held", rank.alias("rank"), upto.alias("upto"))
    wanted = placed.where("upto >= rank and upto - held < rank").select("hour", "second", F.expr("rank - upto + held").alias("rest"))
    inside = timed.join(wanted, ["hour", "second"]).select(
        "hour", "delay_us", "rest", F.expr("sum(enriched) over (partition by hour, second order by delay_us)").alias("upto")
    )
    found = inside.where("upto >= rest").groupBy("hour").agg(F.min("delay_us").alias(f"p{percent}_delay_us"))
    return hours.join(found, "hour", "left")


def missing_messages(outcomes: DataFrame) -> DataFrame:
    """Messages without a correct enriched record, rendered to be sent again."""
    return outcomes.where(~F.col("correct")).select("message_id", message_text(F.col("message_id")).alias("value"))
