"""Column functions that read message payloads.

A payload is the record value of a topic: bytes that are meant to be UTF-8
JSON such as ``{"message_id": 7}``.  Everything here is a plain ``Column ->
Column`` function built from Spark built-ins, so it runs inside the JVM, works
on batch and streaming DataFrames alike, and never calls back into Python.

Reading rules shared by every job:

* bytes are decoded as UTF-8 with each invalid sequence replaced by U+FFFD;
* a payload counts as a JSON object only when the whole text is exactly one
  strict JSON object (JSON white space around it is allowed; a byte-order
  mark, single quotes, NaN, leading zeros or trailing text are not);
* a typed member is taken from its last occurrence and must have the JSON type
  asked for: an integer literal for ids, the literal ``true``/``false`` for
  flags.  Anything else gives null for that member only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: Spark's reader allows single quotes and NaN/Infinity by default.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

CORRUPT = "_corrupt_record"

# An object with no brackets or braces inside it: once Spark's JSON reader has
# accepted such a text, nothing can follow the closing brace.
FLAT_OBJECT = r"^[ \t\n\r]*\{[^{}\[\]]*\}[ \t\n\r]*\z"
STARTS_OBJECT = r"^[ \t\n\r]*\{"

# The usual producer shape, {"message_id": N} with at most 18 digits so that
# N always fits in 64 bits.  Rows in this shape skip the JSON reader.
CANONICAL_ID = r'^\{"message_id": ?(-?(?:0|[1-9][0-9]{0,17}))\}\z'

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def decode_utf8(value: Column) -> Column:
    """Binary payload to string; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def computed_once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used.

    Spark shares repeated expressions only where they are always needed, not in
    the branches of a condition.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ends_in(text: Column, sentinel: str) -> Column:
    """Whether ``[text,sentinel]`` is an array of two that ends in the sentinel."""
    array = F.from_json(F.concat(F.lit("["), text, F.lit("," + sentinel + "]")), "array<string>", JSON_OPTIONS)
    return computed_once(array, lambda a: a.isNotNull() & (F.size(a) == 2) & (F.element_at(a, 2) == sentinel))


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value.

    The text is parsed as the first element of ``[text,0]`` and of
    ``[text,1]``.  Both arrays have exactly two elements ending in their own
    sentinel only when the text is one complete value with nothing after it:
    if a bracket inside the text closed the array early, its last element
    would come from the text and could not equal both sentinels.
    """
    return _ends_in(text, "0") & _ends_in(text, "1")


def member_schema(names: list[str]) -> T.StructType:
    fields = [T.StructField(n, T.VariantType(), True) for n in names]
    fields.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(fields)


def parse_object(text: Column, names: list[str]) -> Column:
    """Parse the named top-level members of a one-object JSON text.

    Returns a struct with a boolean ``ok`` (the text is exactly one valid
    JSON object) and one VARIANT field per name holding the member's last
    occurrence (null when missing).  Members are kept as VARIANT so that
    their JSON type can be checked exactly; they are meaningful only where
    ``ok`` holds, which :func:`member` applies.
    """

    def checked(parsed: Column) -> Column:
        read_ok = parsed.isNotNull() & parsed[CORRUPT].isNull()
        ok = read_ok & (text.rlike(FLAT_OBJECT) | is_one_json_value(text))
        return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), *[parsed[n].alias(n) for n in names])

    return computed_once(F.from_json(text, member_schema(names), JSON_OPTIONS), checked)


def member(parsed: Column, name: str, convert) -> Column:
    """``convert`` applied to a member of :func:`parse_object`, null unless ok."""
    return F.when(parsed["ok"], convert(parsed[name]))


def variant_type(member: Column) -> Column:
    """Type name of a parsed member: BIGINT, DECIMAL(..), STRING, VOID for null..."""
    return F.schema_of_variant(member)


def as_integer(member: Column, bits: int = 64) -> Column:
    """An integer literal member within the signed ``bits`` range, else null."""
    target = "bigint" if bits == 64 else "int"
    return F.when(
        variant_type(member).isin(*INTEGER_TYPES),
        F.try_variant_get(member, "$", target),
    )


def as_boolean(member: Column) -> Column:
    """The literal true or false, else null (strings such as "true" included)."""
    return F.when(variant_type(member) == "BOOLEAN", F.variant_get(member, "$", "boolean"))


def message_id(text: Column, bits: int = 64) -> Column:
    """``message_id`` of a one-object payload text when it is an integer
    literal in the signed ``bits``-bit range (64 or 32), otherwise null."""
    # The usual shape is read by one regular expression; coalesce evaluates
    # the JSON reader only for rows the expression did not read.
    fast = F.regexp_extract(text, CANONICAL_ID, 1).try_cast("bigint" if bits == 64 else "int")
    parsed = parse_object(text, ["message_id"])
    general = computed_once(parsed, lambda p: member(p, "message_id", lambda m: as_integer(m, bits)))
    return F.coalesce(fast, general)


def raw_message_id(value: Column, bits: int = 64) -> Column:
    """``message_id`` straight from a binary record value."""
    return message_id(decode_utf8(value), bits)


# A JSON string.  Possessive, so that long strings need no stack.
STRING = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER = r"^-?[0-9]"


def member_literals(text: Column) -> Column:
    """What stands behind each top-level member of a one-object text, in order.

    Numbers and words stand as written; a string is reduced to ``""``, an object
    to ``{`` and an array to ``[``.
    """
    # Without strings, commas and brackets are those of the structure.
    inner = F.regexp_replace(F.regexp_replace(text, STRING, '""'), r"^\s*\{|\}\s*\z", "")
    brackets = F.length(inner) - F.length(F.translate(inner, "{[", ""))

    def without_innermost(t: Column, _i: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(t, r"\{[^{}\[\]]*\}", "<"), r"\[[^{}\[\]]*\]", ">")

    flat = F.when(brackets == 0, inner).otherwise(F.aggregate(F.sequence(F.lit(1), brackets), inner, without_innermost))
    return F.transform(F.split(flat, ","), lambda m: F.translate(F.regexp_extract(m, r":\s*(\S*)", 1), "<>", "{["))


def top_level_texts(text: Column) -> Column:
    """The top-level members of an object as a map of texts, repeated names kept."""
    return F.from_json(text, "map<string,string>", JSON_OPTIONS)


def member_text(text: Column, name: str) -> Column:
    """A top-level member of a one-object JSON text, as text, first occurrence.

    Strings give their content with escapes resolved, true/false and numbers
    their literal text, objects and arrays their compact JSON; a missing
    member, JSON null, or a text that is not exactly one JSON object give null.
    """
    ok = parse_object(text, [])["ok"]
    # A map keeps repeated members in order and is looked up from the front.
    members = top_level_texts(text)
    read = members[name]
    # The reader renders fractions anew, so a number is taken from the text.
    literal = F.get(member_literals(text), F.array_position(F.map_keys(members), name).cast("int") - 1)
    exact = F.when(read.rlike(NUMBER) & literal.rlike(NUMBER), literal).otherwise(read)
    return F.when(ok & text.rlike(STARTS_OBJECT), exact)


# An object of plain members only: names and strings without escapes, short
# numbers without exponents, and words.  Such a text is strict JSON.
_PLAIN_STRING = r'"[^"\\\x00-\x1F]{0,1000}+"'
_PLAIN_NUMBER = r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,18}+)?+"
_PLAIN_MEMBER = rf" ?{_PLAIN_STRING} ?: ?(?:{_PLAIN_STRING}|{_PLAIN_NUMBER}|true|false|null)"
PLAIN_OBJECT = rf"^\{{{_PLAIN_MEMBER}(?: ?,{_PLAIN_MEMBER})*+ ?\}}\z"

# Each member of a plain object, with groups for its name and for a mark of its type.
_MARKED_MEMBER = r'[ {,]*+"([^"]*+)" ?: ?(?:(")[^"]*+"|(t)rue|(f)alse|(n)ull|-?[0-9]++(?:(\.)[0-9]++)?+)[ }]*+'
_MARKS = {"": "integer", ".": "float", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def plain_shape(text: Column) -> Column:
    """The names and types of a plain object's members as one short text, which
    :func:`shape_types` reads; null for all other texts.

    Plain strings hold no control characters, so these can separate the parts.
    """
    marked = F.regexp_replace(text, _MARKED_MEMBER, "$1\x01$2$3$4$5$6\x02")
    return F.when(text.rlike(CANONICAL_ID), "message_id\x01\x02").when(text.rlike(PLAIN_OBJECT), marked)


def _last_of_each(members: Column) -> Column:
    """Of members with the same name, only the last."""
    return F.filter(members, lambda m, i: ~F.exists(F.slice(members, i + 2, F.size(members)), lambda n: n["member"] == m["member"]))


def shape_types(shape: Column) -> Column:
    """The members that a :func:`plain_shape` stands for, as :func:`member_types` gives them."""

    def typed(part: Column) -> Column:
        mark = F.substring_index(part, "\x01", -1)
        kind = F.coalesce(*[F.when(mark == m, name) for m, name in _MARKS.items()])
        return F.struct(F.substring_index(part, "\x01", 1).alias("member"), kind.alias("json_type"))

    # Every part ends in a separator, so the last piece is empty.
    parts = F.filter(F.split(shape, "\x02"), lambda p: p != "")
    return _last_of_each(F.transform(parts, typed))


def member_types(text: Column) -> Column:
    """The top-level members of a one-object text: an array of ``member`` and
    ``json_type``, and of repeated names only the last.

    Types are string, integer (no fraction or exponent, of any size), float,
    boolean, object, array and null.  Other texts give null.
    """

    def kind(literal: Column) -> Column:
        first = F.substring(literal, 1, 1)
        names = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
        named = F.coalesce(*[F.when(first == mark, name) for mark, name in names.items()])
        return F.coalesce(named, F.when(literal.rlike(r"^-?[0-9]+\z"), "integer").otherwise("float"))

    ok = parse_object(text, [])["ok"] & text.rlike(STARTS_OBJECT)
    members = F.arrays_zip(F.map_keys(top_level_texts(text)).alias("member"), member_literals(text).alias("literal"))
    # An empty object has a literal, an empty text, but no name.
    named = F.filter(members, lambda m: m["member"].isNotNull())
    typed = F.transform(_last_of_each(named), lambda m: F.struct(m["member"].alias("member"), kind(m["literal"]).alias("json_type")))
    return F.when(ok, typed)


# What Spark's own string-to-boolean cast trims: control characters and the space.
FLAG_SPACE = r"[\x00-\x20\x7F]"


def read_flag(flag_text: Column) -> Column:
    """Read a text flag as a boolean: true/t/yes/y/1 and false/f/no/n/0, in any
    case and trimmed of ASCII control characters and spaces; anything else,
    a no-break space included, gives null."""
    word = F.lower(F.regexp_replace(flag_text, rf"^{FLAG_SPACE}+|{FLAG_SPACE}+\z", ""))
    return F.when(word.isin("true", "t", "yes", "y", "1"), True).when(word.isin("false", "f", "no", "n", "0"), False)


def parity_flag(mid: Column) -> Column:
    """True when the id is even, false otherwise; a null id gives false."""
    return F.coalesce(mid % 2 == 0, F.lit(False))


def successor(mid: Column) -> Column:
    """``id + 1``; null for a null id or when the sum leaves 64 bits."""
    return F.try_add(mid, F.lit(1))
