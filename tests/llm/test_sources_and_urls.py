"""Source mixing and URL judgements against plain versions of their rules, and
the pipeline over odd rows."""

import re
from collections import defaultdict

import corpus_pipeline
from pyspark.sql import functions as F

from msgflow.llm import source_mix, url_filter


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else level * weight[s]
            left -= target[s]
        open_ -= full or open_
    return target


def test_mix_reaches_targets(spark):
    rows = [(i, "word " * (i % 40), ["b", "a", None, "é", "hot", "hot", "hot"][i % 7]) for i in range(4000)]
    rows += [(None, None, "a"), (None, "x y", "empty"), (7, rows[7][1], rows[7][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    text = F.col("text")
    runs = [source_mix.mix(docs, source_mix.word_count(text), source_mix.cleanness(text)).collect() for _ in range(2)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1])) and len(runs[0]) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for i, t, s in rows:
        sizes[s] += len((t or "").split())
    want = {v: k for k, v in sizes.items()}
    for r in runs[0]:
        s = want[r.source_size]
        taken[s], target[s] = taken[s] + r.taken, r.target
        assert 0 <= r.taken <= 2 * r.size
    for s, t in plain_targets(dict(sizes)).items():
        assert abs(target[s] - t) < 1e-6 * max(t, 1) and abs(taken[s] - t) <= 20
    assert source_mix.mix(docs.limit(0), F.length("text"), F.lit(1.0)).count() == 0


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = [None, "", "no url", "HTTP://A.Example.NET/en/x?q#f", "http://example.net/de/", "http://net", "http://anet/", "http://x.org/fr/1"]
    urls += ["https://www.bad.com/p/?a=1", "http://bad.com/p", "http://bad.com/p/q", "s://a://b/c", "http://h.com\n/x"] + [f"http://ok{i}.com/" for i in range(3000)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("http://bad.com/p/",), (None,), ("http://bad.com/p",)], "url string")
    rows = {r.page_id: r for r in url_filter.judge(pages, listed, rules).collect()}
    assert len(rows) == len(urls)
    for i, u in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u or "")
        assert (rows[i].host, rows[i].path) == ((m[1].lower(), m[2]) if m else ("", ""))
    assert [rows[i].rule for i in range(3, 8)] == ["example.net/en/", "net/", None, None, "org/fr/"]
    assert [i for i in rows if rows[i].verdict == "block"] and {i for i in rows if rows[i].verdict == "block"} == {4, 8, 9}
    assert url_filter.judge(pages, listed.limit(0), rules).where("is_listed").count() == 0


def test_pipeline_stages_keep_columns(spark):
    base = [(i, f"The quick brown fox number {i} jumps over many lazy dogs in field {i * 7} today", "en", "s", 1) for i in range(40)]
    odd = [(100, None, None, None, None), (101, "", "en", None, 0), (102, "!!! 123", None, "s", 7), (103, base[0][1], "en", "s", 1), (None, "no id here at all", "en", "t", 1)]
    docs = spark.createDataFrame(base + odd + [base[1]], "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), None).count() == 0, name
        docs = stage(spark, docs, None).cache()
        if name != "token ids":
            assert docs.columns == columns
        if name == "near duplicates":
            assert {r.doc_id for r in docs.collect()} == {*range(40), None}
    assert docs.count() > 0


def test_rows_that_share_an_id_are_told_apart(spark):
    text = "The quick brown fox jumps over many lazy dogs in the field behind our house today"
    other = "Nothing in this one reads like the rest because it tells of boats and harbours"
    rows = [(1, text, "a"), (5, text, "b"), (5, other, "c"), (6, "Ships sail from here to the far islands every single week", "d")]
    docs = spark.createDataFrame([*rows, rows[3], (7, "", "e"), (7, "", "e")], "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each(spark, docs, None).collect()
    assert sorted(r.source for r in kept) == ["a", "c", "d", "e", "e"]
