"""Payload members and group catch-up against brute-force versions."""

from collections import defaultdict
from datetime import timedelta

import models as M
from pyspark.sql import functions as F

from msgflow.functions import payload as P
from msgflow.plans import batch as B


def json_type(value):
    if M.is_object(value):
        return "object"
    if isinstance(value, tuple):
        return "integer" if value[1].lstrip("-").isdigit() else "float"
    return {str: "string", bool: "boolean", list: "array", type(None): "null"}[type(value)]


def test_payload_members(spark, data_dir):
    seen = defaultdict(dict)
    for name in ("raw_messages", "enriched_messages"):
        for r in M.table(data_dir, name):
            value = M.parse(M.decode(r["value"]), number_text=True)
            if M.is_object(value):
                for member, x in dict(value[1]).items():
                    seen[r["topic"], member, json_type(x)][r["partition"], r["offset"]] = r["timestamp"].replace(tzinfo=None)
    want = {key: (len(at), min(at.values()), max(at.values())) for key, at in seen.items()}
    got = B.payload_members(spark, data_dir)
    assert got.columns == ["topic", "member", "json_type", "records", "first_seen", "last_seen"]
    rows = got.collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want and len(rows) == len(want)


def test_group_catch_up(spark, data_dir):
    hours, commits = {}, defaultdict(set)
    for r in M.table(data_dir, "raw_messages", ["topic", "partition", "offset", "timestamp"]):
        at = r["timestamp"].replace(tzinfo=None)
        key = (r["topic"], r["partition"], at.replace(minute=0, second=0, microsecond=0))
        hours[key] = max(hours.get(key, (-1, at)), (r["offset"], at))
    for r in M.table(data_dir, "group_offsets"):
        commits[r["group_id"], r["topic"], r["partition"]].add((r["committed_at"].replace(tzinfo=None), r["committed_offset"]))
    want = {}
    for (topic, partition, hour), (last, at) in hours.items():
        for (group, t, p), made in commits.items():
            if (t, p) == (topic, partition):
                reached = min((c for c, offset in made if c >= at and offset > last), default=None)
                took = None if reached is None else (reached - at) // timedelta(microseconds=1)
                want[group, topic, partition, hour] = (last, at, reached, took)
    got = B.group_catch_up(spark, data_dir)
    assert got.columns == ["group_id", "topic", "partition", "hour", "last_offset", "record_at", "reached_at", "catch_up_us"]
    rows = got.collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in rows} == want and len(rows) == len(want)
    assert any(v[2] is None for v in want.values()) and any(v[2] and v[2].date() > v[1].date() for v in want.values())


def test_plain_shapes_are_the_parsed_types(spark):
    # Texts made up for the test: plain objects, and look-alikes that are none.
    plain = [
        '{"message_id": 7}', '{"a":1,"b":"x"}', '{ "a" : -0 , "b":1.50, "c":null }', '{"a":true,"b":false,"a":"t"}',
        '{"":"","a:":1,":":"{,}"}', '{"x , y":"é: 1","n":123456789012345678}',
    ]
    other = [
        None, "", "{}", '{"a":01}', '{"a":1}}', '{"a":1,}', '{"a" 1}', '{"a":1} {"b":2}', '{"a":"\t"}', '{"a":NaN}', "[1]",
        '{"a":[1]}', '{"a":{"b":1}}', '{"a\\"b":1}', '{"a":1e5}', '{"a":1.}', "{'a':1}", '{"a":tru}', '﻿{"a":1}', '{"a":1}\n',
    ]
    texts = spark.createDataFrame([(t,) for t in plain + other], "text string").withColumn("shape", P.plain_shape(F.col("text")))
    rows = texts.select("text", "shape", P.shape_types(F.col("shape")).alias("short"), P.member_types(F.col("text")).alias("parsed")).collect()
    assert {r.text for r in rows if r.shape is not None} == set(plain)
    assert all(r.short == r.parsed for r in rows if r.shape is not None)
