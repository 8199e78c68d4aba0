"""JSON parsing with a schema inferred from the whole input.

The schema is inferred in one distributed aggregation: every text that is a
JSON object is parsed to a VARIANT and ``schema_of_variant_agg`` merges their
shapes (members by exact name, integers as BIGINT, fractions as DECIMAL or
DOUBLE, members whose types conflict as VARIANT).  Only the merged schema, a
short string, reaches the driver.  The table is then parsed with
``from_json`` under that schema, so its own columns stay beside the parsed
members, members beyond the schema are never dropped from the inference, and
texts the schema cannot read are set aside in ``_corrupt_record``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.functions.payload import CANONICAL_ID, JSON_OPTIONS

CORRUPT = "_corrupt_record"
_EMPTY = "STRUCT<>"


def _to_struct_ddl(variant_schema: str | None) -> str:
    """Turn a VARIANT object schema into a STRUCT type ``from_json`` accepts."""
    if not variant_schema or not variant_schema.startswith("OBJECT<"):
        return _EMPTY
    ddl = re.sub(r"(^|: |<)OBJECT<", r"\1STRUCT<", variant_schema)
    # A member that was only ever null has no type of its own.
    return re.sub(r"(: |<)VOID(?=[,>])", r"\1STRING", ddl)


def infer_schema(texts: Column, table: DataFrame) -> str:
    """Merged schema, as a STRUCT type string, of every JSON object text.

    Texts in the usual ``{"message_id": N}`` shape all have the shape of one
    constant object, so they contribute that constant instead of being
    parsed row by row.
    """
    usual = texts.rlike(CANONICAL_ID)
    same_shape = F.parse_json(F.lit('{"message_id": 0}'))
    parsed = table.select(F.when(usual, same_shape).otherwise(F.try_parse_json(texts)).alias("v"))
    # Non-objects become null, which the aggregate skips; a filter here would
    # be pushed below the projection and parse every text twice.
    objects = F.when(F.schema_of_variant("v").startswith("OBJECT"), F.col("v"))
    merged = parsed.agg(F.schema_of_variant_agg(objects).alias("schema")).first()
    return _to_struct_ddl(merged["schema"] if merged else None)


def with_corrupt_column(ddl: str) -> str:
    if f"{CORRUPT}:" in ddl:
        return ddl
    if ddl == _EMPTY:
        return f"STRUCT<{CORRUPT}: STRING>"
    return ddl[:-1] + f", {CORRUPT}: STRING>"


def parse_inferred(table: DataFrame, texts: Column, ddl: str, keep: list[str]) -> DataFrame:
    """Parse ``texts`` with the inferred type; unreadable texts (and texts that
    are not one object) are kept whole in ``_corrupt_record``."""
    opts = dict(JSON_OPTIONS, columnNameOfCorruptRecord=CORRUPT)
    parsed = table.select(*keep, F.from_json(texts, with_corrupt_column(ddl), opts).alias("_parsed"))
    flat = parsed.select(*keep, "_parsed.*")
    return flat.toDF(*unique_names(flat.columns))


def unique_names(names: list[str]) -> list[str]:
    """Number the names that repeat another one in any letter case, so that the
    columns can be written.  The first all-lower-case spelling keeps its name:
    message_id, Message_ID_2."""
    used: set[str] = set()
    out = list(names)
    for i in sorted(range(len(names)), key=lambda i: (names[i] != names[i].lower(), i)):
        n = 1
        while out[i].lower() in used:
            n += 1
            out[i] = f"{names[i]}_{n}"
        used.add(out[i].lower())
    return out


def struct_type(table: DataFrame, ddl: str) -> T.StructType:
    """The type that an inferred schema string stands for."""
    return table.select(F.from_json(F.lit("{}"), ddl).alias("r")).schema["r"].dataType
