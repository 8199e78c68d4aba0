"""Search against scores computed one document at a time."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from msgflow.llm import search as S
from msgflow.llm.saved import saved
from msgflow.llm.words import text_blocks, word_hashes


def brute(docs, queries, k):
    split = {i: (t or "").lower().split() for i, t in docs}
    split = {i: w for i, w in split.items() if w}
    average = sum(map(len, split.values())) / len(split)
    texts = Counter(t for w in split.values() for t in set(w))
    out = {}
    for q, text in queries:
        scores = {}
        for i, words in split.items():
            tf, score = Counter(words), 0.0
            for term, times in Counter((text or "").lower().split()).items():
                if tf[term]:
                    idf = math.log(1 + (len(split) - texts[term] + 0.5) / (texts[term] + 0.5))
                    score += times * idf * tf[term] * (S.K1 + 1) / (tf[term] + S.K1 * (1 - S.B + S.B * len(words) / average))
            if score:
                scores[i] = score
        out[q] = sorted(scores.values(), reverse=True)[:k], scores
    return out


def test_matches_full_scoring(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 80)))) for i in range(1500)]
    docs += [(2000, None), (2001, ""), (2002, docs[3][1]), (2003, "long " * 5000)]
    monkeypatch.setattr(S, "SHARD_WORDS", 20_000)
    frame = spark.createDataFrame([(i, t, 1.0) for i, t in docs] + [(None, "w1", 1.0)], "doc_id long, text string, score double")
    queries = [d for d in docs if d[0] % 20 == 0]
    rows = S.search(frame, frame.where("doc_id % 20 = 0"), 5).collect()
    want = brute(docs, queries, 5)
    for q, (best, scores) in want.items():
        got = sorted((r.rank, r.doc_id, r.score) for r in rows if r.query_id == q)
        assert len(got) == len(best)
        for (rank, doc, score), top in zip(got, best):
            assert abs(score - top) < 1e-3 * max(1, top) and abs(scores[doc] - top) < 1e-3 * max(1, top)
    assert S.search(frame.limit(0), frame.limit(0)).count() == 0


def test_queries_pass_through_a_batch_at_a_time():
    (data, offsets), = text_blocks(pa.array(["red"]))
    red = int(word_hashes(data, offsets)[0].view("int64")[0])
    taken = []

    def shards():
        for shard in (0, 1):
            texts = [pa.record_batch([pa.array([10 * shard + i for i in range(3)]), pa.array(["red fox", "blue", "red"])], ["id", "text"])]
            yield from S.shards(iter(texts), 100)

    def batches():
        for shard in shards():
            for q in range(3):
                asked = pa.record_batch([pa.array([q]), pa.array([100 + q]), pa.array([red]), pa.array([1.0], pa.float32())], ["pack", "query_id", "term", "weight"])
                (pack,) = S.packs(iter([asked]))
                taken.append(q)
                yield pa.RecordBatch.from_arrays([*shard.columns, *pack.columns], [*shard.schema.names, *pack.schema.names])

    found = S.answers(batches(), 1.5, 5)
    # Shards pass by one after the other; only the best of all of them are given out.
    assert next(found).to_pydict()["id"] == [2, 12, 0, 10] and len(taken) == 6
    rest = [b.to_pydict() for b in found]
    assert [(b["query_id"][0], b["id"]) for b in rest] == [(101, [2, 12, 0, 10]), (102, [2, 12, 0, 10])]


def test_rows_do_not_grow_with_the_number_of_shards(spark, monkeypatch):
    monkeypatch.setattr(S, "SHARD_WORDS", 50)
    written = {}
    monkeypatch.setattr(S, "saved", lambda df, name: written.setdefault(name, saved(df, name)))
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 11} c") for i in range(600)], "doc_id long, text string").repartition(25)
    assert S.search(docs, docs.where("doc_id % 20 = 0"), 3).count() == 90
    # Queries are stored once and give their best documents once, whatever the shards.
    assert written["shards"].count() == 25
    assert written["query_terms"].count() == 90 and written["found"].count() == 90


def test_a_term_in_every_document_finds_some(spark):
    rows = [(i, "common") for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "common"), (2, "common"), (2, "common"), (3, "unknown")], "doc_id long, text string")
    found = S.search(docs, asked, 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.doc_id) for r in found] == [(q, i + 1, i) for q in (1, 2) for i in range(3)]
    assert abs(found[3].score - 2 * found[0].score) < 1e-9


def test_terms_of_a_document_lie_together():
    texts = ["red fox", "blue", "", "fox red red den"]
    (shard,) = S.shards(iter([pa.record_batch([pa.array(range(4)), pa.array(texts)], ["id", "text"])]), 100)
    index = S.Index({name: shard[name][0].as_py() for name in shard.schema.names}, 2.0)
    pairs, weights = index.by_document
    assert (pairs // len(index.terms)).tolist() == [0, 0, 1, 3, 3, 3] and (pairs[1:] > pairs[:-1]).all()
    # Every document scores the same by its own terms as by the postings.
    terms = len(index.terms)
    once = index.exact(np.arange(4), np.zeros(4, int), np.full(4, terms), np.arange(terms), np.ones(terms, np.float32))
    assert np.allclose(once, np.bincount(index.document, index.weight, 4)) and np.isclose(weights.sum(), once.sum())
