"""Removal of redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame

RECORD_KEY = ["topic", "partition", "offset"]

# SQL (DuckDB dialect) stating the same result: one copy per record key.
DEDUPE_REDELIVERIES_SQL = """
SELECT "key", "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM raw_messages)
WHERE rn = 1
"""


def dedupe_redeliveries(envelope: DataFrame) -> DataFrame:
    """Keep one copy per (topic, partition, offset).

    Copies of one delivery are equal in every column, so any copy is the
    right one.  Records at different offsets stay even with equal payloads:
    this is exactly-once delivery, not deduplication by message id.  Records
    are dealt out by key before copies are dropped, so payloads are sorted
    once; each key has only a few copies, so there is no hot key.  On a stream, pair this with a
    watermark to bound the state.
    """
    return envelope.repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)
