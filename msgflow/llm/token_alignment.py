"""Align the tokens of two tokenizers over the same texts.

No token of either kind reaches over a space between two words.  So a text is cut
at these spaces, and its words are tokenised and aligned on their own, each once
while it is remembered, however often it occurs.

How often two ids overlap is counted over the whole corpus.  Documents are
taken in blocks; a block names each of its id pairs once to the global count,
and what comes back is multiplied with its sparse matrix of documents by
words by pairs, so no text is read twice.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.byte_bpe import Vocabulary
from msgflow.llm.saved import one_row_at_a_time, saved
from msgflow.llm.words import sized

# Bytes of text in a block, and characters in one call of a tokenizer.  A block is
# a row, and every step holds some of them at once.
BLOCK_BYTES = 1 << 20
CALL_CHARS = 1 << 18
# Characters of new words that are tokenised together.
LEARNT_CHARS = 1 << 14
# Characters of the words that a process remembers from one block to the next.
REMEMBERED_CHARS = 1 << 20
SPACE = "▁"
# A space between two characters that are no white space.
BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
ID_BITS = 32
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


class ByteLevel:
    """A byte-level tokenizer file; it reads a text behind a space."""

    def __init__(self, path: str) -> None:
        self.vocabulary = Vocabulary(path)
        self.tokens = self.vocabulary.tokens

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.vocabulary.encode(" " + t).tolist() for t in texts]


class Pieces:
    """A sentencepiece model, which puts a space before a text itself."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(number) else piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Aligns texts and remembers the words it has seen."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a, self.b = ByteLevel(path_a), Pieces(path_b)
        self.size_a, self.size_b = (np.array([len(t) for t in x.tokens]) for x in (self.a, self.b))
        self.names = np.array([str(i) for i in range(max(len(self.size_a), len(self.size_b)))], object)
        # Byte-level tokens never hold a space behind other characters.
        self.cut = not any(b" " in t.lstrip(b" ") for t in self.b.tokens)
        self.forget()

    def forget(self) -> None:
        self.chars = 0
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Tokens of each kind and groups of every word; its pairs end at ``ends``.
        self.n_a, self.n_b, self.counts, self.ends, self.pairs = (array("q") for _ in range(5))

    def learn(self, words: list[str]) -> None:
        """Align new words, each with the space before it."""
        self.chars += sum(map(len, words))
        # White space at an end of a text would join the space of the next word.
        alone = [w for w in words if not w or w[0].isspace() or w[-1].isspace()] if self.cut else words
        for word in alone:
            self._learn([word])
        for part in sized(list(set(words).difference(alone)), LEARNT_CHARS):
            self._learn(part)

    def _learn(self, words: list[str]) -> None:
        text = " ".join(words)
        (a,), (b,) = self.a.encode([text]), self.b.encode([text])
        # Byte-level tokens always spell their text.
        if not text or b"".join(map(self.b.tokens.__getitem__, b)) != b" " + text.encode():
            if len(words) == 1:
                self.known[text] = -1
            else:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        a, b = np.array(a), np.array(b)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        end = np.cumsum([len(w.encode()) + 1 for w in words])
        # Between two neighbouring ends of either kind lies one pair of tokens.
        ends, shared = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b, assume_unique=True)
        pairs = a[np.searchsorted(end_a, ends)] << ID_BITS | b[np.searchsorted(end_b, ends)]
        n_a, n_b, counts = (np.diff(np.searchsorted(e, end, "right"), prepend=0) for e in (end_a, end_b, shared))
        # The tokens of a group: first all of a, then all of b.
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        after_a = np.where(shared[group_a] == end_a, "|", ",")
        after_b = np.where(shared[group_b] == end_b, ";", ",")
        after_b[np.searchsorted(end_b, end)] = "\n"
        spelt = np.empty((len(order), 2), object)
        spelt[:, 0] = self.names[np.concatenate([a, b])[order]]
        spelt[:, 1] = np.concatenate([after_a, after_b])[order]
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += "".join(spelt.ravel().tolist()).split("\n")[:-1]
        self.ends.extend((len(self.pairs) + np.searchsorted(ends, end, "right")).tolist())
        for column, values in ((self.n_a, n_a), (self.n_b, n_b), (self.counts, counts), (self.pairs, pairs)):
            column.frombytes(values.astype(np.int64).tobytes())

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, list[int]]]:
        """Tokens of each kind and the numbers of the words of every text; none where
        a text is empty or its tokens do not spell it."""
        split = [BETWEEN_WORDS.split(t) if self.cut else [t] for t in texts]
        self.learn(list(set().union(*split).difference(self.known)))
        for words in split:
            numbers = list(map(self.known.__getitem__, words))
            if -1 in numbers:
                numbers = []
            yield sum(map(self.n_a.__getitem__, numbers)), sum(map(self.n_b.__getitem__, numbers)), numbers


@functools.cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process, shared by the tasks it runs."""
    return Aligner(path_a, path_b)


def _packed(values: np.ndarray) -> pa.Array:
    """Numbers from 0 on as one value: as few bytes each as the largest needs, and
    last how many that are."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    return pa.array([values.tobytes() + bytes([values.itemsize])], pa.binary())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[-1]}", (len(data) - 1) // data[-1])


def _block(ids: pa.Array, texts: list[str], tool: Aligner) -> pa.RecordBatch:
    """A block of documents as one row.

    ``held``, ``word`` and ``times`` are the matrix of documents by words: how many
    words each document holds, which, and how often.  ``size`` and ``pair`` are the
    pairs of each word, and ``pairs`` and ``links`` the distinct pairs with their
    links in the block.
    """
    if tool.chars > REMEMBERED_CHARS:
        tool.forget()
    figures, digests, found = [], [], []
    for part in sized(texts, CALL_CHARS):
        for n_a, n_b, words in tool.align(part):
            figures.append((n_a, n_b, sum(map(tool.counts.__getitem__, words))))
            groups = ";".join(map(tool.groups.__getitem__, words))
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if words else "")
            found.append(np.array(words, np.int32))
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    used, word = np.unique(np.concatenate(found), return_inverse=True)
    cells, times = np.unique(row * max(len(used), 1) + word, return_counts=True)
    text, word = cells // max(len(used), 1), cells % max(len(used), 1)
    ends = np.array([0, *tool.ends])
    size = ends[used + 1] - ends[used]
    held = np.array(tool.pairs)[np.arange(size.sum()) + np.repeat(ends[used] - np.cumsum(size) + size, size)]
    pairs, pair = np.unique(held, return_inverse=True)
    often = np.bincount(word, times, len(used))
    links = np.bincount(pair, np.repeat(often, size), len(pairs)).astype(np.int64)
    n_links = np.bincount(text, times * size[word], len(found)).astype(np.int64)
    n_a, n_b, n_groups = zip(*figures)
    columns = {"block": pa.array([uuid.uuid4().int >> 65]), "ids": pa.ListArray.from_arrays([0, len(ids)], ids), "digests": pa.array([digests])}
    columns |= {name: pa.array([list(v)], pa.list_(pa.int64())) for name, v in zip(FIGURES, (n_a, n_b, n_groups, n_links))}
    packed = {"held": np.bincount(text, minlength=len(found)), "word": word, "times": times, "size": size, "pair": pair}
    columns |= {name: _packed(v) for name, v in packed.items()}
    columns |= {name: pa.array([v], pa.list_(pa.int64())) for name, v in (("pairs", pairs), ("links", links))}
    return pa.RecordBatch.from_pydict(columns)


BLOCK = (
    "block long, ids array<long>, digests array<string>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "held binary, word binary, times binary, size binary, pair binary, pairs array<long>, links array<long>"
)


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up what the corpus says about each document's links."""
    for batch in batches:
        for row in range(len(batch)):
            at = {name: batch[name][row] for name in batch.schema.names}
            held, word, times, size, pair = (_unpacked(at[c].as_py()) for c in ("held", "word", "times", "size", "pair"))
            n = len(at["ids"])
            text = np.repeat(np.arange(n), held)
            known = at["counts"].values
            count, best = known.field("count").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
            of_word = np.repeat(np.arange(len(size)), size)
            total = np.zeros(len(size), np.int64)
            np.add.at(total, of_word, count[pair])
            n_best = np.bincount(of_word, best[pair], len(size)).astype(np.int64)
            count_sum = np.zeros(n, np.int64)
            np.add.at(count_sum, text, total[word] * times)
            columns = [at["ids"].values, *(at[c].values for c in FIGURES)]
            columns += [pa.array(np.bincount(text, n_best[word] * times, n).astype(np.int64)), pa.array(count_sum), at["digests"].values]
            yield pa.RecordBatch.from_arrays(columns, ["id", *FIGURES, "n_best", "count_sum", "groups_sha256"])


def align_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align all texts; gives the documents and the id pairs.

    Documents: ``id_col``; tokens of each kind (``n_a``, ``n_b``); groups of
    tokens between shared ends; links, which are overlapping tokens; ``n_best``,
    the links to the A id that their B id overlaps most often in the corpus,
    ties included; ``count_sum``, the corpus counts of all links added up; and
    the SHA-256 of the groups as text, ``a1,a2|b1;a3|b2,b3``.  Null and empty
    texts, and those that a tokenizer does not spell exactly, have zeros and
    an empty digest.

    Pairs: ``a``, ``b``, their ``count`` and whether it is the ``best`` of the B id.

    ``path_a`` is a byte-level tokenizers file and ``path_b`` a sentencepiece
    model, which every worker can open.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
            for begin, end in itertools.pairwise([0, *cuts.tolist(), len(batch)] if len(batch) else []):
                texts = [t or "" for t in batch["text"][begin:end].to_pylist()]
                yield _block(batch["id"][begin:end], texts, tool)
        # The process may wait for long while other stages need the memory.
        tool.forget()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    aligned = saved(rows.mapInArrow(blocks, BLOCK), "aligned_blocks")
    named = aligned.select("block", F.posexplode(F.arrays_zip("pairs", "links")).alias("i", "p"))
    counted = named.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.links").alias("count"))
    b = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    # No B id has more rows here than the A vocabulary has entries.
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    pairs = saved(counted.withColumn("b", b).withColumn("best", best), "id_pairs")
    known = named.select("block", "i", F.col("p.pairs").alias("pair")).join(pairs, "pair")
    in_order = F.sort_array(F.collect_list(F.struct("i", "count", "best"))).alias("counts")
    answers = known.groupBy("block").agg(in_order)
    nothing = F.expr("cast(array() as array<struct<i:int,count:bigint,best:boolean>>)")
    complete = aligned.drop("pairs", "links").join(answers, "block", "left").withColumn("counts", F.coalesce("counts", nothing))
    figures = ", ".join(f"{c} long" for c in ["id", *FIGURES, "n_best", "count_sum"])
    rated = complete.mapInArrow(_rated, f"{figures}, groups_sha256 string")
    with one_row_at_a_time(docs.sparkSession):
        documents = saved(rated, "aligned_documents").withColumnRenamed("id", id_col)
    return documents, pairs.select(F.shiftright("pair", ID_BITS).alias("a"), "b", "count", "best")
