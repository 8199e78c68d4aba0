"""Session-level registration of the alternating-case function.

The derive job calls the function by name, so it has to exist in the session
catalog.  It is registered as a SQL function whose body is the same built-in
expression as :func:`msgflow.functions.scalars.alternate_case`, so it runs in
the JVM and can be used on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UP_LOW_NAME = "up_low_str"

_BODY = (
    "array_join(transform(split(s, ''), "
    "(c, i) -> CASE WHEN i % 2 = 0 THEN upper(c) ELSE lower(c) END), '')"
)


def register_up_low(spark: SparkSession, name: str = UP_LOW_NAME) -> str:
    """Register the alternating-case function as a temporary SQL function."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {_BODY}")
    return name


def call_up_low(col: Column, name: str = UP_LOW_NAME) -> Column:
    """Apply the registered function by name."""
    return F.call_function(name, col)
