"""Scalar column functions of the derive step and the message generator.

All are expressions over Spark built-ins, so they stay inside whole-stage
code generation (the alternating case runs as a JVM lambda) and work on
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The message template producers write: {"message_id": 7}, with a space.
MESSAGE_TEMPLATE = '{"message_id": %d}'


def last_digit_factorial(mid: Column) -> Column:
    """Factorial of ``mid % 10``, the remainder taking the sign of ``mid``.

    0! = 1 and 9! = 362880; a null id or a negative remainder gives null.
    """
    return F.factorial((mid % 10).cast("int"))


def random_bucket(seed: int | None = None) -> Column:
    """A random integer from 0 to 99 for each row, never null.

    Unseeded by default, like the derive job; pass a seed to make a rerun
    over the same input partitions give the same values.
    """
    r = F.rand(seed) if seed is not None else F.rand()
    return ((r * 100000) % 100).cast("int")


def keyed_bucket(mid: Column) -> Column:
    """A bucket from 0 to 99 that depends only on the id.

    The id is written in decimal, hashed with MD5, and the first 8 hex digits
    of the digest are read as an unsigned number modulo 100.  A replayed
    batch therefore gets the same buckets.  Null for a null id.
    """
    head = F.substring(F.md5(mid.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def alternate_case(text: Column) -> Column:
    """Upper-case code points at even positions and lower-case the rest.

    Positions count code points from 0 and every code point uses one,
    including spaces, digits, emoji and combining marks.  Each code point is
    mapped alone with the full Unicode mapping, so ``ßa`` gives ``SSa``.
    ``true`` gives ``TrUe``; null stays null and empty stays empty.
    """
    chars = F.split(text, "")
    mapped = F.transform(chars, lambda c, i: F.when(i % 2 == 0, F.upper(c)).otherwise(F.lower(c)))
    return F.array_join(mapped, "")


def message_text(mid: Column) -> Column:
    """Render an id as the producer's message text, ``{"message_id": 7}``."""
    return F.format_string(MESSAGE_TEMPLATE, mid)


def message_chunk(mid: Column, chunk_size: int = 100) -> Column:
    """Which chunk of ``chunk_size`` a 1-based id falls in: ids 1..100 are chunk 0."""
    return F.floor((mid - 1) / chunk_size).cast("bigint")


def json_value(*cols: str | Column) -> Column:
    """Compact JSON of the given columns in order, null members left out.

    This is the ``value`` every job publishes.
    """
    return F.to_json(F.struct(*cols))
