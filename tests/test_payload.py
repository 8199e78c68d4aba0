"""Edge cases of payload reading and the derived columns, on small rows
built here (the odd payloads are made up for the test)."""

import json

import models as M
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgflow.functions import payload as P
from msgflow.functions import scalars as S
from msgflow.functions.registry import call_up_low, register_up_low
from msgflow.operators import validation
from msgflow.plans import derive as D
from msgflow.plans import enrich as E

# Made-up payloads with a line terminator after the object, which is not JSON
# white space.
AFTER = [c.encode() for c in ("\x85", "\u2028", "\u2029")]
RAW_CASES = [
    b'{"message_id": 2}',
    b'{"message_id": 0}',
    b'{"message_id": -3}',
    b'{"message_id": 2147483647}',
    b'{"message_id": 9223372036854775807}',
    b'{"message_id": 9223372036854775808}',
    b'{"message_id": -9223372036854775808}',
    b'{"message_id": null}',
    b"{}",
    b"not json",
    b"",
    None,
    b'{"message_id": 1} x',
    b'{"message_id": 5}]',
    b'{"message_id": 5}, 1',
    b'{"message_id": 5}{"a": 1}',
    b'{"message_id": 007}',
    b"{'message_id': 5}",
    b'{"message_id": 5, "x": NaN}',
    b'{"message_id": 5, "message_id": "x"}',
    b'{"message_id": "x", "message_id": 5}',
    b'{"message_id": 12.0}',
    b'{"message_id": 1e2}',
    b'{"message_id": true}',
    b'{"message_id": "42"}',
    b'{"message_id": {"value": 3}}',
    b'{"Message_ID": 7}',
    b'\xef\xbb\xbf{"message_id": 8}',
    b'  {"message_id": 9}\n',
    b'\x0c{"message_id": 9}',
    b'{ "message_id" :\t11 }',
    b'[{"message_id": 1}, {"message_id": 2}]',
    b'{"message_id": 4, "note": "\xff\xfe\xc3"}',
    b'{"message_id": 6, "tags": ["a", "]"], "geo": {"lat": 1.5}}',
    b'{"message_id": 6, "n": "a\x01b"}',
    b'{"message_id": -0}',
    b'{"message_id": 5, "a": {"b": 1}} {"c": 2}',
    b'{"message_id":10',
    b'{"message_id": {"a": 1, "a": 2}}',
    b'{"message_id": 5, "x": {"a": {"a": 1, "a": 2}}}',
    b'{"message_id": 1e400}',
    b'{"message_id": 123456789012345678901234567890}',
    b'{"message_id":\n5}',
    *[b'{"message_id": 7}' + c for c in AFTER],
    *[b'{"a":1, "message_id": 7}' + c for c in AFTER],
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(RAW_CASES)], "i int, value binary")


def test_message_id_matches_strict_model(raw):
    got = dict(raw.select("i", P.raw_message_id(F.col("value"))).collect())
    want = {i: M.message_id(v) for i, v in enumerate(RAW_CASES)}
    assert got == want


def test_message_id_32_bits(raw):
    got = dict(raw.select("i", P.raw_message_id(F.col("value"), bits=32)).collect())
    assert got == {i: M.message_id(v, 32) for i, v in enumerate(RAW_CASES)}


def test_enriched_json_values(raw):
    got = dict(E.enrich_columns(raw, keep=("i",)).select("i", E.enriched_value()).collect())
    assert got == {i: M.enriched_json(M.message_id(v)) for i, v in enumerate(RAW_CASES)}
    assert got[0] == '{"message_id":2,"is_even":true,"next_message_id":3}'
    assert got[2] == '{"message_id":-3,"is_even":false,"next_message_id":-2}'
    assert got[4] == '{"message_id":9223372036854775807,"is_even":false}'
    assert got[8] == '{"is_even":false}'


def test_payload_status(raw):
    got = dict(raw.select("i", validation.payload_status(F.col("value"))).collect())
    assert got == {i: M.status(v) for i, v in enumerate(RAW_CASES)}


ENRICHED_CASES = [
    b'{"message_id":1,"is_even":false,"next_message_id":2}',
    b'{"message_id":10,"is_even":true,"next_message_id":11}',
    b'{"message_id":9,"is_even":false,"next_message_id":10}',
    b'{"message_id":-3,"is_even":false,"next_message_id":-2}',
    b'{"is_even":false}',
    b'{"message_id":5}',
    b'{"message_id":2147483647,"is_even":false,"next_message_id":2147483648}',
    b'{"message_id":8,"is_even":"maybe"}',
    b'{"is_even":"true"}',
    b'{"is_even":1}',
    b'{"is_even":" TRUE "}',
    b'{"is_even":"true\xc2\xa0"}',
    b'{"is_even":"no"}',
    b'{"is_even":true,"is_even":false}',
    b'{"is_even":{"a" : [1, 2]}}',
    b'{"is_even":null}',
    b'{"is_even":true',
    b'{"is_even":true} x',
    b"not json",
    b"null",
    b"[]",
    b"",
    None,
    b'{ "next_message_id" : 13 , "is_even" : false , "message_id" : 12 }',
    b'{"message_id":12.0,"is_even":true,"next_message_id":13}',
    b'{"message_id":"7","is_even":false,"next_message_id":"8"}',
    *[b'{"message_id":1,"is_even":false,"next_message_id":2}' + c for c in AFTER],
    b'{"is_even": 1.50}',
    b'{"is_even":1e2}',
    b'{"is_even":-0}',
    b'{"is_even":null,"is_even":true}',
    b'{"is_even":"\\u0000true"}',
    b'{"is_even":"true\\u007f"}',
]


@pytest.fixture(scope="module")
def enriched(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(ENRICHED_CASES)], "i int, value binary")


def test_declared_parse_both_widths(enriched):
    for bits in (64, 32):
        text = P.decode_utf8(F.col("value"))
        got = {r[0]: tuple(r[1:]) for r in enriched.select("i", *D.enriched_members(text, bits)).collect()}
        assert got == {i: M.declared(v, bits) for i, v in enumerate(ENRICHED_CASES)}


def test_derive_golden(spark, enriched):
    register_up_low(spark)
    rows = D.derive(enriched.select("value"), seed=1, by_name="up_low_str").collect()
    by_id = {(r.message_id, r.is_even, r.next_message_id): r for r in rows}
    assert by_id[(1, False, 2)].mod_ten_fact == 1 and by_id[(1, False, 2)].ind_even_up_low == "FaLsE"
    assert by_id[(10, True, 11)].ind_even_up_low == "TrUe"
    assert by_id[(9, False, 10)].mod_ten_fact == 362880
    assert by_id[(-3, False, -2)].mod_ten_fact is None
    assert by_id[(2147483647, False, None)].mod_ten_fact == 5040
    assert by_id[(5, None, None)].ind_even_up_low is None and by_id[(5, None, None)].mod_ten_fact == 120
    assert all(0 <= r.rand_value <= 99 for r in rows)


def test_last_digit_factorials(spark):
    df = spark.range(-12, 1001).select(F.col("id"), S.last_digit_factorial(F.col("id")).alias("f"))
    got = dict(df.collect())
    assert got == {i: M.last_digit_factorial(i) for i in range(-12, 1001)}
    # The canonical ids 1 to 1000 sum to 40,911,400.
    assert sum(v for k, v in got.items() if k >= 1) == 40911400
    assert got[0] == 1 and got[-3] is None and got[9] == 362880


def test_keyed_bucket_stable(spark):
    df = spark.range(-50, 2000).select("id", S.keyed_bucket(F.col("id")).alias("b"))
    assert dict(df.collect()) == {i: M.keyed_bucket(i) for i in range(-50, 2000)}


def test_message_template(spark):
    df = spark.range(1, 1001).select(S.message_text(F.col("id")).alias("t"))
    assert [r.t for r in df.orderBy("t").collect()] == sorted('{"message_id": %d}' % i for i in range(1, 1001))


ALT_CASES = ["true", "false", "a b-c", "", None, "ßa", "a😀bc", "ﬁx", "ΣΣΣ", "İi", "ǅǅ", "👩‍👩‍👧x", "éé"]


def test_alternate_case_golden(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ALT_CASES)], "i int, s string")
    register_up_low(spark)
    got = df.select("i", S.alternate_case(F.col("s")).alias("a"), call_up_low(F.col("s")).alias("b")).collect()
    for r in got:
        assert r.a == M.alternate_case(ALT_CASES[r.i]) == r.b
    assert [r.a for r in sorted(got)][:6] == ["TrUe", "FaLsE", "A B-C", "", None, "SSa"]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_alternate_case_property(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = dict(df.select("i", S.alternate_case(F.col("s"))).collect())
    assert got == {i: M.alternate_case(s) for i, s in enumerate(texts)}


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=20))
def test_json_encoding_round_trip(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "row_id bigint, my_col string")
    got = dict(df.select("row_id", S.json_value("row_id", "my_col")).collect())
    for i, s in enumerate(texts):
        assert got[i] == M.encode_row(i, s)
        assert json.loads(got[i]).get("my_col") == s


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(
            st.integers(min_value=-(2**70), max_value=2**70).map(lambda n: '{"message_id": %d}' % n),
            st.recursive(
                st.none() | st.booleans() | st.integers() | st.text(max_size=5),
                lambda c: st.lists(c, max_size=3) | st.dictionaries(st.sampled_from(["message_id", "a", "Message_ID"]), c, max_size=3),
                max_leaves=6,
            ).map(json.dumps),
            st.text(max_size=12),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_message_id_property(spark, texts):
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    got = dict(df.select("i", P.raw_message_id(F.col("value"))).collect())
    assert got == {i: M.message_id(t.encode()) for i, t in enumerate(texts)}
    status = dict(df.select("i", validation.payload_status(F.col("value"))).collect())
    assert status == {i: M.status(t.encode()) for i, t in enumerate(texts)}


_MEMBER = st.sampled_from(["message_id", "is_even", "next_message_id", "IS_EVEN", "x"])
_VALUE = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**66), max_value=2**66),
    st.sampled_from(["true", " TRUE ", "yes", "0", "maybe", "t"]),
    st.floats(allow_nan=False, allow_infinity=False).filter(lambda f: f != int(f)),
    st.lists(st.integers(), max_size=2),
)


def test_read_flag_trims_white_space(spark):
    texts = ["true", " TRUE ", "true\u00a0", "\u3000yes ", "\tno\n", "0", "1", "maybe", "tr ue", "\u200btrue", "", None, "y\x1f", "F"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", P.read_flag(F.col("t"))).collect())
    assert got == {i: M.read_flag(t) for i, t in enumerate(texts)}
    assert got[0] is True and got[2] is None and got[3] is None and got[9] is None


def test_numbers_are_read_from_the_top_level(spark):
    texts = [
        '{"geo":{"is_even":1.50},"is_even":1.5}', '{"geo":{"is_even":1.0},"is_even":1}', '{"is_even":1.50,"is_even":2}', '{"a":"{[,\\"","is_even" : 1e3 }',
        '{"a":[[1,{"b":[2]}],3],"is_even":-0.0}', '{"a":"is_even\\":7","is_even":100000000000000000000000}', '{"is_even":"1.50"}', '{"is_\\u0065ven":1.250}',
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = dict(df.select("i", P.member_text(F.col("t"), "is_even")).collect())
    assert got == {i: M.is_even_text(t.encode()) for i, t in enumerate(texts)}
    assert got[0] == "1.5" and got[1] == "1" and got[2] == "1.50"
