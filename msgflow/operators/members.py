"""Which members the payloads of each topic carry, to catch schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions import payload as P
from msgflow.operators.offsets import PIECE_KEY, in_pieces, tasks_for


def payload_members(envelope: DataFrame) -> DataFrame:
    """Per topic, top-level member and JSON type: how many records carry it, and
    the earliest and latest time among them.

    Payloads that are not exactly one JSON object do not count, and copies of a
    record count once.  Records are first counted by their members all at once:
    topics have few such shapes, so only these are taken apart.  Plain objects are
    counted by a short text of their shape, and only the others are parsed.
    """
    text = envelope.select("topic", "partition", "offset", "timestamp", P.decode_utf8(F.col("value")).alias("text"))
    marked = text.withColumn("shape", P.plain_shape(F.col("text")))
    parsed = F.when(F.col("shape").isNull(), P.member_types(F.col("text")))
    shaped = marked.select("topic", "partition", "offset", "timestamp", "shape", parsed.alias("members"))
    # Each record is compared with its copies only, so this needs no more memory for more records.
    pieces = in_pieces(shaped, tasks_for(envelope)).groupBy(*PIECE_KEY, "shape", "members").agg(
        F.count_distinct("offset").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    shapes = pieces.groupBy("topic", "shape", "members").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    types = F.coalesce("members", P.shape_types(F.col("shape")))
    each = shapes.withColumn("m", F.explode_outer(types)).where("m is not null")
    return each.groupBy("topic", "m.member", "m.json_type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
