"""The derivation: enriched messages read back with a 32-bit schema and
extended with a random bucket, a last-digit factorial and an alternating-case
rendering of the flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.functions import payload as P
from msgflow.functions.registry import call_up_low
from msgflow.functions.scalars import alternate_case, keyed_bucket, last_digit_factorial, random_bucket

DERIVED_COLUMNS = ["message_id", "is_even", "next_message_id", "rand_value", "mod_ten_fact", "ind_even_up_low"]

# The usual enriched shape; its members are read by splitting the text.
_CANONICAL = r'^\{"message_id":-?(?:0|[1-9][0-9]*),"is_even":(?:true|false),"next_message_id":-?(?:0|[1-9][0-9]*)\}\z'


def enriched_members(text: Column, bits: int = 64) -> list[Column]:
    """``message_id``, ``is_even`` and ``next_message_id`` of an enriched text.

    Each member is read on its own from a one-object text: ids as integer
    literals within ``bits`` bits, the flag as the literal true or false.  A
    bad member is null and the others are kept.
    """
    int_type = "bigint" if bits == 64 else "int"
    parts = F.split(text, "[:,}]")

    def as_int(m):
        return P.as_integer(m, bits)

    def members(message_id: Column, is_even: Column, next_message_id: Column) -> Column:
        return F.struct(
            message_id.alias("message_id"), is_even.alias("is_even"), next_message_id.alias("next_message_id")
        )

    usual = members(
        F.element_at(parts, 2).try_cast(int_type),
        F.element_at(parts, 4) == "true",
        F.element_at(parts, 6).try_cast(int_type),
    )
    parsed = P.parse_object(text, ["message_id", "is_even", "next_message_id"])
    other = P.computed_once(
        parsed,
        lambda p: members(
            P.member(p, "message_id", as_int), P.member(p, "is_even", P.as_boolean), P.member(p, "next_message_id", as_int)
        ),
    )
    read = F.when(text.rlike(_CANONICAL), usual).otherwise(other)
    return [read[n].alias(n) for n in ("message_id", "is_even", "next_message_id")]


def derive(values: DataFrame, seed: int | None = None, by_name: str | None = None, keyed: bool = False) -> DataFrame:
    """Derived records from enriched JSON values (a ``value`` column of text
    or bytes), read with the 32-bit schema.

    ``by_name`` calls the alternating case through a function registered in
    the session under that name.  ``keyed`` replaces the random bucket by
    the keyed one, so a replayed batch gives the same rows.
    """
    staged = values.select(P.decode_utf8(F.col("value")).alias("_text"))
    typed = staged.select(*enriched_members(F.col("_text"), bits=32))
    flag_text = F.col("is_even").cast("string")
    up_low = call_up_low(flag_text, by_name) if by_name else alternate_case(flag_text)
    bucket = keyed_bucket(F.col("message_id").cast("bigint")) if keyed else random_bucket(seed)
    return typed.select(
        "message_id",
        "is_even",
        "next_message_id",
        bucket.alias("rand_value"),
        last_digit_factorial(F.col("message_id")).alias("mod_ten_fact"),
        up_low.alias("ind_even_up_low"),
    )
