"""Schemas and loaders of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The record envelope of a topic, as Spark's Kafka source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A consumer-group commit log.
GROUP_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

RAW_MESSAGES = "raw_messages"
ENRICHED_MESSAGES = "enriched_messages"
GROUP_OFFSETS_TABLE = "group_offsets"
TEXT_ROWS = "text_rows"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy job at least one input partition per core.

    A large input already scans as many splits as there are cores or more
    and is returned unchanged.  A small input that fits in a few Parquet row
    groups would otherwise be parsed by a few tasks while the other cores
    idle, so it is redistributed round-robin (only the columns the job reads
    are moved).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's splits.
        return df
    if parts >= cores:
        return df
    return df.repartition(cores)


def literal_rows(spark: SparkSession, values: list[str | None], column: str = "my_col") -> DataFrame:
    """A small table of strings in one nullable column (for examples and tests)."""
    return spark.createDataFrame([(v,) for v in values], f"{column} string")
