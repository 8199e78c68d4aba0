"""Token counts by a tokenizer file, without returning the tokens.

The tokenizer drops white space, so white space is a safe place to cut: the
tokens of a text are those of its words.  Texts are taken in blocks of about
``BLOCK_BYTES`` (a longer text spans several blocks), each block's distinct
words are encoded as one batch, and only lengths leave the Arrow function.
Counts of words seen before are remembered up to a fixed number.

A null text counts as empty: 0 bytes, 0 tokens.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 22
REMEMBERED_WORDS = 1 << 20
MARKS = ".,;:!?"
# Special strings stand in such brackets and match in their own case only.
BRACKET = b"<"
_CUT = re.compile(r"[\t\n\r ]")


def blocks(texts: list[str | None], size: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """Group (row, text piece) pairs into lists of about ``size`` characters,
    cutting long texts at white space only."""
    block: list[tuple[int, str]] = []
    room = size
    for row, text in enumerate(texts):
        start = 0
        while text is not None and start < len(text):
            cut = _CUT.search(text, start + room) if start + room < len(text) else None
            end = cut.start() if cut else len(text)
            block.append((row, text[start:end]))
            room -= end - start
            start = end
            if room <= 0:
                yield block
                block, room = [], size
    if block:
        yield block


def ends_in_letter(word: str) -> bool:
    """Whether a word still ends in a letter once it is normalised: some letters
    become a letter and a combining mark."""
    return word[-1:].isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower()[-1].isalpha())


class WordCounter:
    """Counts tokens of texts through the distinct words they hold."""

    def __init__(self, tokenizer_path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[bytes, int] = {}
        self.marks = dict(zip(MARKS, self._encode(list(MARKS))))

    def _encode(self, words: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not seen yet.

        A mark after a letter is a token of its own, so ``end.`` and ``End``
        both come from ``end``.
        """
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(words)
        texts = [(w.lower() if w.isascii() and BRACKET not in w else w).decode() for w in new]
        stems = [t[:-1] if t[-1] in self.marks and ends_in_letter(t[:-1]) else t for t in texts]
        distinct = list(set(stems))
        counts = dict(zip(distinct, self._encode(distinct)))
        for word, text, stem in zip(new, texts, stems):
            self.known[word] = counts[stem] + (self.marks[text[-1]] if len(stem) < len(text) else 0)

    def count(self, texts: list[str | None], size: int = BLOCK_BYTES) -> list[int]:
        totals = [0] * len(texts)
        for block in blocks(texts, size):
            # bytes.split cuts at ASCII white space only.
            split = [(row, piece.encode().split()) for row, piece in block]
            self.learn(set().union(*(words for _, words in split)))
            for row, words in split:
                totals[row] += sum(map(self.known.__getitem__, words))
        return totals


@functools.cache
def word_counter(tokenizer_path: str) -> WordCounter:
    """One counter per worker process, shared by the tasks it runs."""
    return WordCounter(tokenizer_path)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of each text, without special tokens added.

    ``tokenizer_path`` is a tokenizers JSON file that every worker can open,
    for a lower-casing tokenizer that discards white space and keeps letters
    apart from punctuation.
    """

    @F.arrow_udf(T.LongType())
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = word_counter(tokenizer_path)
        for batch in texts:
            yield pa.array(counter.count(batch.to_pylist()), pa.int64())

    return count(text)


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds ``limit``."""
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col(text_col), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
