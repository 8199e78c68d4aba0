"""Token counts and byte-level BPE against the libraries that define them."""

import base64
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from msgflow.llm import byte_bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS = [
    None,
    "",
    " ",
    "Hello, World. It's 42 o'clock...",
    "a<|endoftext|>b c <|startoftext|>",
    "x y ́z ΑΣ Σ. İstanbul É.",
    "tabs\tand\x0b\x0cfeeds\r\n\n\n  end  \n",
    "\x1c a\x1db   \x00 \U0001f600\U0001f468‍\U0001f469",
    "word " * 300 + "\n\n  " * 40 + "don't 1234567 !!! " * 50,
    "a" * 3000,
    "é" * 2500 + "  \n" * 700 + "tail",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_token_counts_match_the_library(docs, vocab_dir):
    path = os.path.join(vocab_dir, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    got = token_counts.token_counts(docs, path, limit=500)
    rows = got.join(docs, got.doc_id.eqNullSafe(docs.doc_id)).dropDuplicates(["text"]).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        n = len(whole.encode(r.text or "", add_special_tokens=False))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 500), r.text
    assert got.count() == len(TEXTS) + 2


def test_long_texts_are_cut_at_white_space_only():
    text = "one two  three\nfour"
    pieces = [p for block in token_counts.blocks([None, text, ""], 4) for _, p in block]
    assert "".join(pieces) == text
    assert all(p[0].isspace() for p in pieces[1:])


@pytest.mark.parametrize("size,overlap", [(1 << 16, 1 << 10), (64, 24), (400, 30)])
def test_bpe_matches_the_library_and_decodes(docs, vocab_dir, size, overlap):
    path = os.path.join(vocab_dir, "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path, size=size, overlap=overlap)
    rows = encoded.withColumn("data", byte_bpe.decode(F.col("ids"), path)).collect()
    want = sorted((str(r.doc_id), r.text or "") for r in docs.collect())
    got = sorted((str(r.doc_id), bytes(r.data).decode(), r.ids) for r in rows)
    assert [g[:2] for g in got] == want
    for _, text, ids in got:
        assert ids == library.encode_ordinary(text), text[:50]


def test_huge_white_run(vocab_dir):
    vocab = byte_bpe.Vocabulary(os.path.join(vocab_dir, "byte_bpe_multi_50k.tiktoken"))
    text = "a" + " " * 1_000_000 + "b\n"
    assert vocab.decode(vocab.encode(text)) == text.encode()


def test_empty_table(spark, vocab_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(none, os.path.join(vocab_dir, "word_bpe_49k.json")).count() == 0
    assert byte_bpe.encode_documents(none, os.path.join(vocab_dir, "byte_bpe_multi_50k.tiktoken")).count() == 0


def test_counts_of_many_short_texts_are_the_tokenizer_s_own(vocab_dir):
    path = os.path.join(vocab_dir, "word_bpe_49k.json")
    counter = token_counts.WordCounter(path)
    rng = random.Random(12)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "|>", "word", "Word", "STRASSE", "don't", "'S", "'ll", *".,;:!?'<>-_", "İ", "ı", "ß", "ẞ", "é",
             "e\u0301", "\u0307", "\u0958", "\u0b5c", "ﬁ", "ǅ", "Σ", "ς", "12", "٣", "½", "日本", "🙂", "\u200d", "\xa0", "\u2028", "\x1c", "\x85", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 7))) for _ in range(60_000)]
    want = [len(e) for e in counter.tokenizer.encode_batch(texts, add_special_tokens=False)]
    wrong = [(t, g, w) for t, g, w in zip(texts, counter.count(texts), want) if g != w]
    assert not wrong, wrong[:10]


def test_results_leave_in_parts():
    rows = pa.array([f"text {i}" for i in range(2 * byte_bpe.PART_ROWS + 3)])
    parts = list(byte_bpe.parts(iter([rows, rows[:0], rows[:1]])))
    assert [len(p) for p in parts] == [byte_bpe.PART_ROWS, byte_bpe.PART_ROWS, 3, 1]
    assert pa.concat_arrays(parts[:3]) == rows
