"""Column functions: payload reading, derived columns, JSON encoding."""

from msgflow.functions.payload import (
    JSON_OPTIONS,
    as_boolean,
    as_integer,
    decode_utf8,
    member_text,
    message_id,
    parity_flag,
    parse_object,
    raw_message_id,
    read_flag,
    successor,
)
from msgflow.functions.registry import UP_LOW_NAME, call_up_low, register_up_low
from msgflow.functions.scalars import (
    alternate_case,
    json_value,
    keyed_bucket,
    last_digit_factorial,
    message_text,
    random_bucket,
)

__all__ = [
    "JSON_OPTIONS",
    "UP_LOW_NAME",
    "alternate_case",
    "as_boolean",
    "as_integer",
    "call_up_low",
    "decode_utf8",
    "json_value",
    "keyed_bucket",
    "last_digit_factorial",
    "member_text",
    "message_id",
    "message_text",
    "parity_flag",
    "parse_object",
    "random_bucket",
    "raw_message_id",
    "read_flag",
    "register_up_low",
    "successor",
]
