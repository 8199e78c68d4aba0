"""Cutting a log into shares of about equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.operators.offsets import PARTITION_KEY

# Offsets per block: the most that one ordered group holds.
BLOCK = 1 << 16


def record_sizes(envelope: DataFrame) -> DataFrame:
    """Bytes of key and value of every record, once per topic, partition and offset."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return envelope.groupBy(*PARTITION_KEY, "offset").agg(F.max(size.cast("long")).alias("size"))


def replay_plan(sizes: DataFrame, shares: int = 32) -> DataFrame:
    """Offset ranges that split all records into ``shares`` of about equal bytes.

    Records count in the order of topic, partition and offset; a share begins
    where the bytes before it pass its part of the total.  The bytes before a
    record are those of earlier partitions, of earlier blocks in its partition,
    and of earlier records in its block, so no step orders more than a block's
    records, a partition's blocks or the list of partitions.

    ``sizes`` comes from :func:`record_sizes` and is read three times, so it should
    be a stored table: it is far smaller than the records.
    """
    block = [*PARTITION_KEY, "block"]
    once = sizes.withColumn("block", F.floor(F.col("offset") / BLOCK))

    def before(of: str, keys: list[str], order: list[str]):
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(of).over(earlier), F.lit(0))

    blocks = once.groupBy(*block).agg(F.sum("size").alias("held"))
    partitions = blocks.groupBy(*PARTITION_KEY).agg(F.sum("held").alias("held"))
    partitions = partitions.select(
        *PARTITION_KEY, before("held", [], PARTITION_KEY).alias("in_partitions"), F.sum("held").over(Window.partitionBy()).alias("total")
    )
    starts = blocks.select(*block, before("held", PARTITION_KEY, ["block"]).alias("in_blocks")).join(partitions, PARTITION_KEY)
    placed = once.withColumn("in_block", before("size", block, ["offset"])).join(starts, block)
    placed = placed.withColumn("upto", F.col("in_partitions") + F.col("in_blocks") + F.col("in_block"))
    share = F.when(F.col("total") == 0, 0).otherwise(F.least(F.lit(shares - 1), F.expr(f"{shares} * upto div total")))
    return placed.groupBy(share.cast("int").alias("share"), *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("size").alias("bytes"),
    )
