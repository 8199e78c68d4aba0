"""Repeated lines against a brute-force version, on made-up texts."""

import random
from collections import defaultdict

import numpy as np

from msgflow.llm import line_dedup

WHITE = "\t\n\x0b\f\r "
UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, least=10):
    def key(line):
        return line.strip(WHITE).translate(UPPER)

    def order(i):
        return (i is None, i)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 2 or min(holders[key(x)], key=order) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    want = brute_force(rows)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    return want


def test_random_texts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BUCKET_BYTES", 2000)
    rng = random.Random(3)
    lines = ["", "short", "exactly10!", "nine char", "A licence line that many share", "a LICENCE line that many share", "  padded line of text\t", "padded line of text",
             "\x0bzehn Zeichen ä", "ääääääääää", "äääääääää", "no-break space line ", "no-break space line", "ends with return\r", "ends with return", "İstanbul is a city", "i̇stanbul is a city"]
    rows = []
    for i in range(300):
        own = [f"line {rng.randrange(400)} of a text" for _ in range(rng.randrange(4))]
        text = own + rng.choices(lines, k=rng.randrange(6))
        rng.shuffle(text)
        rows.append((i, rng.choice([None, "", "\n", "\n\n"]) if i % 29 == 0 else "\n".join(text)))
    rows += [(5, "A licence line that many share"), (None, "line 1 of a text\nonly without an id"), (None, "only without an id"), (-3, lines[4])]
    want = check(spark, rows)
    assert sum(r[2] for r in want) > 100


def test_one_line_in_every_document_and_long_texts(spark):
    common = "the same words stand in every text"
    rows = [(i, f"{common}\nbut this is line {i}") for i in range(500)]
    rows += [(1000, "\n".join(f"line number {i % 50_000}" for i in range(120_000))), (1001, "x" * 3_000_000), (1002, "x" * 3_000_000)]
    check(spark, rows)


def test_empty_table_and_clashing_names(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(1, "one line of text", 7, "b"), (2, "one line of text", 8, "c")], "doc_id long, text string, bucket int, lines string")
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == [(1, 1, 0, "one line of text"), (2, 1, 1, "")]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64))
    for n in (0, 1, 2, 1000, len(keys)):
        numbers = line_dedup.PerfectHash(keys[:n]).numbers(keys[:n])
        assert np.array_equal(np.sort(numbers), np.arange(n))
    index = line_dedup.LineIndex(keys[:1000], np.arange(1000), np.ones(1000))
    documents, _ = index.probe(keys)
    assert documents[:1000].all() and not documents[1000:].any()
