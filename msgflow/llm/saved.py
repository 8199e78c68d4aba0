"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from msgflow.session import new_work_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextlib.contextmanager
def one_row_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Hand rows of several megabytes to Python one by one while a job runs.

    Otherwise as many of them are sent together as a batch may hold, by every
    task, however little of that Python needs at once.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "1")
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the cluster's shared checkpoint folder and read it back.

    What follows does not repeat the work behind it, and losing an executor
    loses none of it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
