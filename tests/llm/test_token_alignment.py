"""Token alignment against a brute-force version, on made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from msgflow.llm import token_alignment

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def spans(tokens, ids):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return out


def brute_force(rows, files):
    a, b = token_alignment.ByteLevel(files[0]), token_alignment.Pieces(files[1])
    aligned, counts = {}, Counter()
    for i, text in rows:
        ids_a, ids_b = a.encode([text or ""])[0], b.encode([text or ""])[0]
        spelt = b" " + (text or "").encode()
        if not text or b"".join(a.tokens[t] for t in ids_a) != spelt or b"".join(b.tokens[t] for t in ids_b) != spelt:
            aligned[i] = ([], [], [], "")
            continue
        at_a, at_b = spans(a.tokens, ids_a), spans(b.tokens, ids_b)
        links = [(x, y) for s, e, x in at_a for t, f, y in at_b if s < f and t < e]
        counts.update(links)
        groups, last = [], 0
        for end in sorted({e for _, e, _ in at_a} & {e for _, e, _ in at_b}):
            sides = [",".join(str(x) for s, e, x in side if last <= s and e <= end) for side in (at_a, at_b)]
            groups.append("|".join(sides))
            last = end
        aligned[i] = (at_a, at_b, links, ";".join(groups))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return sorted(
        (
            i, len(at_a), len(at_b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[link] == best[link[1]] for link in links),
            sum(counts[link] for link in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for i, (at_a, at_b, links, groups) in aligned.items()
    )


@pytest.fixture(scope="module")
def files(vocab_dir):
    return os.path.join(vocab_dir, "byte_bpe_50k.json"), os.path.join(vocab_dir, "piece_bpe_32k.model")


def test_random_texts(spark, files, monkeypatch):
    rng = random.Random(11)
    words = "the cat's tokenization naïve Straße 12,345 日本語 עברית <|endoftext|> <s> </s> <0x41> ▁ ﬁ é \n\n \t  don't 🙂👩‍👩‍👧 ĠĊ x\x00y \xa0".split(" ") + ["", "\r\n"]
    rows = [(i, " ".join(rng.choices(words[: rng.choice([4, 8, len(words)])], k=rng.randrange(1, 14)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "a" * 600), (1004, " two  spaces  inside "), (1005, "<|endoftext|>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got, pairs = token_alignment.align_documents(docs, *files)
    want = brute_force(rows, files)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == want
    assert sum(r[1] > 0 for r in want) > 200
    assert pairs.agg({"count": "sum"}).first()[0] == sum(r[4] for r in want)


def test_no_rows_and_nothing_to_align(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(none, *files)[0].count() == 0
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6)], "doc_id long, text string, block int")
    got = token_alignment.align_documents(docs, *files)[0]
    assert sorted(map(tuple, got.collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]


def test_byte_level_ids_are_the_tokenizer_s_own(files):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(files[0])
    whole.encode_special_tokens = True
    rng = random.Random(13)
    parts = ["the", " cat", "'s", "'S", " 12", "345", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\x00", "é", "e\u0301", "ß", "日本", "🙂", "\u200d", "<|endoftext|>", "!?", "_", "Ġ"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(50_000)]
    want = [e.ids for e in whole.encode_batch([" " + t for t in texts], add_special_tokens=False)]
    assert token_alignment.ByteLevel(files[0]).encode(texts) == want


def test_windows_are_remembered_by_their_ids(files):
    tool = token_alignment.Aligner(*files)
    (_, _, first), (_, _, second) = tool.align(["some words and more", "more and some words"])
    assert set(first) & set(second) and len(tool.groups) < len(first) + len(second)


def test_blocks_are_rated_one_by_one(spark, files, monkeypatch):
    rated = token_alignment._rated

    def single(batches):
        for batch in batches:
            assert len(batch) <= 1
            yield from rated(iter([batch]))

    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 20)
    monkeypatch.setattr(token_alignment, "_rated", single)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = spark.createDataFrame([(i, f"some words and {i} more") for i in range(60)], "doc_id long, text string")
    assert token_alignment.align_documents(docs.coalesce(1), *files)[0].count() == 60
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_a_block_is_smaller_than_its_texts(files):
    rng = random.Random(19)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(1000)]
    block = token_alignment._block(pa.array(range(1000)), texts, token_alignment.Aligner(*files))
    assert len(block) == 1 and block.nbytes < sum(map(len, texts))


def test_words_are_tokenised_once_and_as_in_the_whole_text(files, monkeypatch):
    tool = token_alignment.Aligner(*files)
    rng = random.Random(17)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\xa0", " ", "\x1c", "a", "the", "cat's", "12", "é", "日本", "!?", "▁", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(20_000)]
    for text, a, b, (n_a, n_b, words) in zip(texts, tool.a.encode(texts), tool.b.encode(texts), tool.align(texts)):
        groups = ";".join(tool.groups[w] for w in words)
        if "▁" in text:
            assert (n_a, n_b, groups) == (0, 0, "")
            continue
        sides = [g.split("|") for g in groups.split(";")]
        assert [",".join(side) for side in zip(*sides)] == [",".join(map(str, a)), ",".join(map(str, b))]
        assert (n_a, n_b) == (len(a), len(b))

    taken = []
    encode = tool.b.encode
    monkeypatch.setattr(tool.b, "encode", lambda texts: taken.extend(texts) or encode(texts))
    (n_a, _, words), = tool.align(["seven new words stand in this text " * 300 + "now"])
    assert len(words) == 2101 and n_a >= 2101
    assert sum(map(len, taken)) < 100
