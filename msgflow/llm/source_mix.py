"""Mix sources of documents to target weights.

Every source gets a word budget from its weight.  A budget beyond what the
source holds repeats the whole source first (complete epochs); what is left is
filled by weighted sampling without replacement after Efraimidis and Spirakis:
each document draws an exponential key divided by its quality weight, and the
smallest keys are taken until the budget is reached.  Keys come from a hash of
the id and a seed, so a rerun takes the same documents.

Running totals over a source are built from buckets of keys, and only the one
bucket per source in which the budget ends is sorted, so a source may hold any
share of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BUCKET_ROWS = 2_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cleanness(text: Column) -> Column:
    """A quality weight between 0 and 1 that falls with symbols per word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return 1 / (1 + symbols / F.greatest(word_count(text), F.lit(1)))


def budgets(sources: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all sizes.  No target exceeds ``most`` times its
    source; what that leaves over goes to the others by weight.  The level
    where this settles is the largest one found when sources fill up in the
    order of their capacity per weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sources.withColumn("n", turn)
    weighted = weighted.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("capacity", most * F.col("source_size"))
    filling = Window.orderBy(F.col("capacity") / F.col("w"), "n")
    full = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("w").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - full) / left
    levelled = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least("capacity", F.col("level") * F.col("w"))
    return levelled.select("source", "n", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    size: Column,
    quality: Column,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    share: float = 1.5,
    most: float = 2.0,
    weights: tuple[int, ...] = WEIGHTS,
) -> DataFrame:
    """How many words of each document a mix takes.

    Returns ``id``, ``size``, ``source_size``, ``target`` and ``taken``, a
    whole multiple of ``size``, for every row.  Documents without words are
    never short of a budget and take 0.  Rows that share an id share a key.
    """
    draw = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    key = -F.ln(draw) / F.greatest(quality, F.lit(1e-6))
    keyed = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), key.alias("key"))
    slim = saved(keyed, "source_mix")
    buckets = slim.count() // BUCKET_ROWS + 1
    bucketed = slim.withColumn("bucket", F.floor(buckets * (1 - F.exp(-F.col("key")))))
    sums = saved(bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("held")), "source_mix")
    plan = budgets(sums.groupBy("source").agg(F.sum("held").alias("source_size")), share, most, weights)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = plan.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    plan = sums.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source")).select("s.source", "bucket", "held", "before", "source_size", "target", "epochs", "rest")
    placed = bucketed.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.bucket = p.bucket"))
    placed = placed.select("id", "size", "key", "p.*")
    ends_here = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") > F.col("rest"))
    order = Window.partitionBy("source", "bucket").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    running = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    cut = placed.where(ends_here).withColumn("more", running + F.col("size") / 2 <= F.col("rest"))
    clear = placed.where(~ends_here).withColumn("more", F.col("before") < F.col("rest"))
    taken = F.col("size") * (F.col("epochs") + F.col("more").cast("int"))
    return clear.unionByName(cut).select("id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))
