"""Payload validation and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.functions import payload as P

STATUSES = ["null_value", "bad_utf8", "not_json", "not_object", "no_message_id", "bad_message_id", "ok"]


def payload_status(value: Column) -> Column:
    """The first defect of a binary payload, or ``ok``.

    null_value, bad_utf8 (not valid UTF-8), not_json (not exactly one strict
    JSON value after trimming JSON white space), not_object, no_message_id
    (missing, or its last occurrence is null), bad_message_id (the last
    occurrence is not an integer literal within 64 bits), ok.
    """
    raw = value.cast("string")
    text = P.decode_utf8(value)
    canonical = F.regexp_extract(text, P.CANONICAL_ID, 1) != ""
    flat = text.rlike(P.FLAT_OBJECT)
    is_object = text.rlike(P.STARTS_OBJECT)

    def other(parsed: Column) -> Column:
        read_ok = parsed.isNotNull() & parsed[P.CORRUPT].isNull()
        # A flat object is valid exactly when the reader accepts it; anything else
        # (arrays, scalars, nested objects) goes through the exact check.
        valid = F.when(flat, read_ok).otherwise(P.is_one_json_value(text))
        member = parsed["message_id"]
        kind = P.variant_type(member)
        return (
            F.when(~F.coalesce(valid, F.lit(False)), "not_json")
            .when(~is_object, "not_object")
            # A valid object the member reader still rejects holds a message_id
            # that cannot be read as a value at all (an object with repeated keys).
            .when(~F.coalesce(read_ok, F.lit(False)), "bad_message_id")
            .when(member.isNull() | (kind == "VOID"), "no_message_id")
            .when(~kind.isin(*P.INTEGER_TYPES) | F.try_variant_get(member, "$", "bigint").isNull(), "bad_message_id")
            .otherwise("ok")
        )

    return (
        F.when(value.isNull(), "null_value")
        .when(~F.is_valid_utf8(raw), "bad_utf8")
        .when(canonical, "ok")
        .otherwise(P.computed_once(F.from_json(text, P.member_schema(["message_id"]), P.JSON_OPTIONS), other))
    )


def classify_payloads(envelope: DataFrame) -> DataFrame:
    """Every record with its payload ``status`` column added."""
    return envelope.withColumn("status", payload_status(F.col("value")))


def write_quarantine(classified: DataFrame, path: str, mode: str = "append") -> None:
    """Write records that are not ``ok``, unchanged and with their status,
    partitioned by status so each defect can be replayed on its own."""
    (classified.where(F.col("status") != "ok").write.mode(mode).partitionBy("status").parquet(path))
