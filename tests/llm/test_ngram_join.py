"""The blocked shingle product against all pairs compared one by one."""

import random
import re

import pyarrow as pa
import pytest

from msgflow.llm import components, ngram_join, words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute(docs):
    sets = [(i, shingles(t)) for i, t in docs]
    group = {k: k for k in range(len(docs))}
    for x in range(len(sets)):
        for y in range(x):
            a, b = sets[x][1], sets[y][1]
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[x] != group[y]:
                old, new = group[x], group[y]
                group = {k: new if g == old else g for k, g in group.items()}
    smallest = {}
    for k, g in group.items():
        smallest[g] = min(smallest.get(g, docs[k][0]), docs[k][0])
    return sorted((i, len(s), smallest[group[k]]) for k, (i, s) in enumerate(sets))


def edited(rng, text, times):
    parts = text.split(" ")
    for _ in range(times):
        parts[rng.randrange(len(parts))] = f"new{rng.random()}"
    return " ".join(parts)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \n", "one", "One", "a b c d", "A b c d", "a b c d e", "a b c d e f", "é É", "é É"]
    for _ in range(6):
        base = " ".join(rng.choices(vocabulary, k=rng.choice([8, 30, 120, 300])))
        texts += [base, base.upper(), base + " tail", passage + " " + base]
        for _ in range(12):
            texts.append(edited(rng, base, rng.choice([1, 1, 2, 3, 5])))
    texts += [passage + f" {i}" for i in range(12)]
    docs = list(enumerate(texts, 100))
    rng.shuffle(docs)
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, node int").repartition(4)
    got = sorted(tuple(r) for r in ngram_join.link_documents(frame).collect())
    assert got == brute(docs)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "x"), (None, None), (3, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in ngram_join.link_documents(frame).collect())))
    assert got == sorted(map(str, [(5, 1, 5), (5, 1, 5), (None, 1, 5), (None, 1, None), (None, 0, None), (3, 0, 3)]))
    assert ngram_join.link_documents(frame.limit(0)).count() == 0


def test_shingles_of_sliced_columns_and_small_blocks():
    texts = ["x", None, "Ab c  d\te f g", "ab c d e f", "", "ab c d e f", "f g"]
    column = pa.array(["skip this", *texts]).slice(1)
    sets = [frozenset(s.tolist()) for s in words.shingle_sets(column, 5)]
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts]
    assert sets[3] == sets[5] and len(sets[2] & sets[3]) == 1
    blocks = [b for b in words.text_blocks(column, 4)]
    assert sum(len(o) - 1 for _, o in blocks) == len(texts)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 150)] + [(200, 201), (201, 200), (202, 202)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}
