"""The enrichment: each raw message gets a parity flag and a successor id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.functions import payload as P
from msgflow.functions.scalars import json_value

ENRICHED_MEMBERS = ["message_id", "is_even", "next_message_id"]


def enrich_id(mid: Column) -> list[Column]:
    """``message_id``, ``is_even`` (false for a null id) and ``next_message_id``."""
    return [
        mid.alias("message_id"),
        P.parity_flag(mid).alias("is_even"),
        P.successor(mid).alias("next_message_id"),
    ]


TEXT = "_text"


def with_text(envelope: DataFrame, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """The kept columns and the decoded payload as ``_text``.

    Decoding is its own projection so the text is computed once per record
    however many expressions read it.
    """
    return envelope.select(*keep, P.decode_utf8(F.col("value")).alias(TEXT))


def enrich_columns(envelope: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Typed enrichment of topic records: one row per record."""
    staged = with_text(envelope, keep).select(*keep, P.message_id(F.col(TEXT)).alias("_mid"))
    return staged.select(*keep, *enrich_id(F.col("_mid")))


def enriched_value() -> Column:
    """The enriched record as published: compact JSON, null members left out,
    e.g. ``{"message_id":2,"is_even":true,"next_message_id":3}`` or
    ``{"is_even":false}``."""
    return json_value(*ENRICHED_MEMBERS).alias("value")


def enrich_values(envelope: DataFrame) -> DataFrame:
    """Topic records to enriched JSON values; other input members are dropped."""
    return enrich_columns(envelope, keep=()).select(enriched_value())
