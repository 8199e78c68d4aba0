"""Plain-Python models of what each job returns, row by row.

They read the Parquet tables with pyarrow and apply the documented rules
directly, with Python's strict JSON parser, so the Spark plans can be checked
against an independent implementation.
"""

from __future__ import annotations

import hashlib
import json
import math

import pyarrow.parquet as pq

INVALID = object()
INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)
TRUE_WORDS = {"true", "t", "yes", "y", "1"}
FALSE_WORDS = {"false", "f", "no", "n", "0"}


def table(data_dir, name, columns=None):
    return pq.read_table(f"{data_dir}/{name}.parquet", columns=columns).to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _reject(x):
    raise ValueError(x)


def parse(text, number_text=False):
    """A strict JSON value with objects as ("OBJ", pairs), or INVALID."""
    if text is None:
        return INVALID
    hooks = {"object_pairs_hook": lambda p: ("OBJ", p), "parse_constant": _reject}
    if number_text:
        hooks["parse_int"] = lambda s: ("NUM", s)
        hooks["parse_float"] = lambda s: ("NUM", s)
    try:
        return json.loads(text, **hooks)
    except (ValueError, RecursionError):
        return INVALID


def is_object(v):
    return isinstance(v, tuple) and v[0] == "OBJ"


def last_member(v, name):
    found, out = False, None
    for k, x in v[1]:
        if k == name:
            found, out = True, x
    return found, out


def as_int(x, bits=64):
    lo, hi = INT64 if bits == 64 else INT32
    if isinstance(x, bool) or not isinstance(x, int):
        return None
    return x if lo <= x <= hi else None


def message_id(value, bits=64):
    v = parse(decode(value))
    if not is_object(v):
        return None
    return as_int(last_member(v, "message_id")[1], bits)


def enrich(mid):
    even = mid is not None and mid % 2 == 0
    nxt = None if mid is None or mid + 1 > INT64[1] else mid + 1
    return mid, even, nxt


def last_digit_factorial(mid):
    if mid is None:
        return None
    r = abs(mid) % 10 * (1 if mid >= 0 else -1)
    return None if r < 0 else math.factorial(r)


def keyed_bucket(mid):
    if mid is None:
        return None
    return int(hashlib.md5(str(mid).encode()).hexdigest()[:8], 16) % 100


def alternate_case(s):
    if s is None:
        return None
    return "".join(c.upper() if i % 2 == 0 else c.lower() for i, c in enumerate(s))


def compact(v):
    """Compact JSON text of a parsed value (objects keep member order)."""
    if is_object(v):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v[1]) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    if isinstance(v, tuple) and v[0] == "NUM":
        return v[1]
    return json.dumps(v, ensure_ascii=False)


def is_even_text(value):
    v = parse(decode(value), number_text=True)
    if not is_object(v):
        return None
    for k, x in v[1]:
        if k == "is_even":
            if x is None:
                return None
            if isinstance(x, str):
                return x
            if isinstance(x, bool):
                return "true" if x else "false"
            return compact(x)
    return None


def read_flag(text):
    if text is None:
        return None
    t = text.strip("".join(map(chr, [*range(0x21), 0x7F]))).lower()
    return True if t in TRUE_WORDS else False if t in FALSE_WORDS else None


def declared(value, bits):
    v = parse(decode(value))
    if not is_object(v):
        return None, None, None
    mid = as_int(last_member(v, "message_id")[1], bits)
    flag = last_member(v, "is_even")[1]
    nxt = as_int(last_member(v, "next_message_id")[1], bits)
    return mid, flag if isinstance(flag, bool) else None, nxt


def status(value):
    if value is None:
        return "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    v = parse(text)
    if v is INVALID:
        return "not_json"
    if not is_object(v):
        return "not_object"
    found, m = last_member(v, "message_id")
    if not found or m is None:
        return "no_message_id"
    return "ok" if as_int(m) is not None else "bad_message_id"


_ESC = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\t": "\\t", "\r": "\\r", "\b": "\\b", "\f": "\\f"}


def json_string(s):
    out = []
    for c in s:
        if c in _ESC:
            out.append(_ESC[c])
        elif ord(c) < 0x20:
            out.append("\\u%04X" % ord(c))
        else:
            out.append(c)
    return '"' + "".join(out) + '"'


def encode_row(row_id, my_col):
    if my_col is None:
        return '{"row_id":%d}' % row_id
    return '{"row_id":%d,"my_col":%s}' % (row_id, json_string(my_col))


def enriched_json(mid):
    m, e, n = enrich(mid)
    parts = []
    if m is not None:
        parts.append('"message_id":%d' % m)
    parts.append('"is_even":%s' % ("true" if e else "false"))
    if n is not None:
        parts.append('"next_message_id":%d' % n)
    return "{" + ",".join(parts) + "}"


def latest_commits(rows):
    best = {}
    for r in rows:
        k = (r["group_id"], r["topic"], r["partition"])
        cand = (r["committed_at"], r["committed_offset"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: v for k, v in best.items()}


def offset_ranges(rows):
    out = {}
    for r in rows:
        k = (r["topic"], r["partition"])
        lo, hi = out.get(k, (r["offset"], r["offset"]))
        out[k] = (min(lo, r["offset"]), max(hi, r["offset"]))
    return {k: (lo, hi + 1) for k, (lo, hi) in out.items()}
