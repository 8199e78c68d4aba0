"""Exact top-k search by BM25 over an inverted index.

Documents are indexed where they are read, in shards of a bounded number of
words, and terms are weighed with the statistics of the whole collection, so
scores from different shards compare.  Queries are dealt into packs.  A task
holds one pack and lets the shards of its part of the collection pass by, so
neither queries nor documents are copied to disk for each other, and only the
best documents of each query leave a task.

Within a shard, terms that many documents hold are a dense matrix, and one
matrix product scores a group of queries by them.  The postings of all other
terms are added to it.  Documents that can reach the k-th best score known so
far are then scored once more, term by term in a fixed order, so that documents
with the same words tie.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.saved import one_row_at_a_time, saved
from msgflow.llm.words import text_blocks, word_hashes

K1, B = 1.2, 0.75
# What a shard's index takes grows with its words, not with its documents.
SHARD_WORDS = 2_000_000
SHARD_TEXTS = 1 << 16
# Words that pass through one task; beyond, the collection is dealt to several.
PART_WORDS = 400_000_000
PACK_QUERIES = 1024
COMMON_SHARE = 1 / 20  # of a shard's documents; terms held by more are dense
GROUP_CELLS = 1 << 18  # scores held at once
RESCORED = 1 << 18  # terms looked up at once

SHARD = "ids binary, length binary, terms binary, held binary, document binary, times binary"
PACK = "pack int, queries binary, sizes binary, asked binary, weights binary"


def _shard(ids: np.ndarray, words: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    """One row: the texts, and the postings of every term in order."""
    terms, term = np.unique(words, return_inverse=True)
    pairs, times = np.unique(term * len(ids) + np.repeat(np.arange(len(ids)), length), return_counts=True)
    held = np.bincount(pairs // len(ids), minlength=len(terms))
    columns = {"ids": ids, "length": length, "terms": terms, "held": held.astype(np.int32)}
    columns |= {"document": (pairs % len(ids)).astype(np.uint16), "times": times.astype(np.int32)}
    return pa.RecordBatch.from_pydict({name: pa.array([c.tobytes()], pa.binary()) for name, c in columns.items()})


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Index (id, text) rows in shards of about ``size`` words."""
    ids, words, lengths = [], [], []
    for batch in batches:
        row = 0
        for data, offsets in text_blocks(batch.column(1)):
            hashes, bounds = word_hashes(data, offsets)
            n = len(offsets) - 1
            if ids and (sum(map(len, words)) + len(hashes) > size or sum(map(len, ids)) + n > SHARD_TEXTS):
                yield _shard(*map(np.concatenate, (ids, words, lengths)))
                ids, words, lengths = [], [], []
            length = np.diff(bounds)
            for begin in range(0, n, SHARD_TEXTS):
                end = min(begin + SHARD_TEXTS, n)
                part = batch.column(0)[row + begin : row + end].to_numpy(), hashes[bounds[begin] : bounds[end]], length[begin:end]
                if end < n:
                    yield _shard(*part)
                    continue
                for kept, new in zip((ids, words, lengths), part):
                    kept.append(new)
            row += n
    if ids:
        yield _shard(*map(np.concatenate, (ids, words, lengths)))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard: every term with the number of texts that hold it, and one row
    without a term for the texts and their words."""
    for batch in batches:
        for terms, held, length in zip(*(batch.column(c).to_pylist() for c in ("terms", "held", "length"))):
            terms, held, length = np.frombuffer(terms, np.int64), np.frombuffer(held, np.int32), np.frombuffer(length, np.int64)
            columns = [pa.array(terms), pa.array(held.astype(np.int64)), pa.array(np.zeros(len(terms), np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["term", "texts", "words"])
            whole = [pa.array([None], pa.int64()), pa.array([int((length > 0).sum())]), pa.array([int(length.sum())])]
            yield pa.RecordBatch.from_arrays(whole, ["term", "texts", "words"])


def _query_terms(batches):
    for batch in batches:
        ids = batch.column(0)
        row = 0
        for data, offsets in text_blocks(batch.column(1)):
            words, bounds = word_hashes(data, offsets)
            query = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(bounds))
            order = np.lexsort((words, query))
            words, query = words[order], query[order]
            first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (query[1:] != query[:-1]))[: len(words)])
            times = np.diff(np.append(first, len(words)))
            columns = [ids.take(pa.array(query[first])), pa.array(words[first].view(np.int64)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "term", "times"])
            row += len(offsets) - 1


def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of all (pack, query_id, term, weight) rows of a pack, which come in
    the order of their queries and terms."""
    parts = [[c.to_numpy() for c in batch.columns] for batch in batches if len(batch)]
    if parts:
        pack, query, asked, weights = map(np.concatenate, zip(*parts))
        queries, sizes = np.unique(query, return_counts=True)
        columns = {"queries": queries, "sizes": sizes, "asked": asked.view(np.uint64), "weights": weights}
        packed = {name: pa.array([c.tobytes()], pa.binary()) for name, c in columns.items()}
        yield pa.RecordBatch.from_pydict({"pack": pa.array(pack[:1])} | packed)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Index:
    """The inverted index of one shard."""

    def __init__(self, row: dict[str, bytes], average: float) -> None:
        self.ids, length = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["length"], np.int64)
        self.terms, self.held = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["held"], np.int32)
        self.document, times = np.frombuffer(row["document"], np.uint16), np.frombuffer(row["times"], np.int32)
        norm = K1 * (1 - B + B * length / average)
        self.weight = (times * (K1 + 1) / (times + norm[self.document])).astype(np.float32)
        self.start = np.cumsum(self.held, dtype=np.int64) - self.held
        common = np.flatnonzero(self.held > len(self.ids) * COMMON_SHARE)
        self.column = np.full(len(self.terms), -1)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), len(self.ids)), np.float32)
        postings = _spans(self.start[common], self.held[common])
        self.dense[np.repeat(np.arange(len(common)), self.held[common]), self.document[postings]] = self.weight[postings]

    def scores(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        """Scores of all documents for ``n`` queries, rounded as sums come."""
        column, texts = self.column[term], len(self.ids)
        dense = column >= 0
        asked = np.bincount(query[dense] * len(self.dense) + column[dense], weight[dense], n * len(self.dense))
        out = asked.reshape(n, -1).astype(np.float32) @ self.dense if len(self.dense) else np.zeros((n, texts), np.float32)
        query, term, weight = query[~dense], term[~dense], weight[~dense]
        held = self.held[term]
        postings = _spans(self.start[term], held)
        cells = np.repeat(query * texts, held) + self.document[postings]
        out += np.bincount(cells, self.weight[postings] * np.repeat(weight, held), n * texts).reshape(n, texts)
        return out

    def exact(self, document: np.ndarray, first: np.ndarray, size: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Scores of some documents, each for the terms of one query: ``size`` of
        them from ``first`` on, always added up in this order."""
        out = np.empty(len(document))
        pairs, weights = self.by_document
        parts = np.flatnonzero(np.diff(np.cumsum(size) // RESCORED)) + 1
        for begin, end in zip([0, *parts], [*parts, len(document)]):
            at, pair = _spans(first[begin:end], size[begin:end]), np.repeat(np.arange(end - begin), size[begin:end])
            wanted = document[begin:end][pair] * len(self.terms) + term[at]
            place = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            gain = np.where(pairs[place] == wanted, weights[place] * weight[at], 0)
            out[begin:end] = np.bincount(pair, gain, end - begin)
        return out

    @functools.cached_property
    def by_document(self) -> tuple[np.ndarray, np.ndarray]:
        """Document and term of every posting as one number, in order, and its weight.

        The terms of a document lie together, so looking up many of them is quick.
        """
        order = np.argsort(self.document, kind="stable")
        term = np.repeat(np.arange(len(self.terms)), self.held)
        return self.document[order] * np.int64(len(self.terms)) + term[order], self.weight[order]


class Pack:
    """Some queries and the best documents found for each so far."""

    def __init__(self, row: dict[str, bytes], k: int) -> None:
        self.k, self.queries = k, np.frombuffer(row["queries"], np.int64)
        self.size = np.frombuffer(row["sizes"], np.int64)
        self.terms, self.term = np.unique(np.frombuffer(row["asked"], np.uint64), return_inverse=True)
        self.weight = np.frombuffer(row["weights"], np.float32)
        self.query = np.repeat(np.arange(len(self.queries)), self.size)
        self.least = np.zeros(len(self.queries))
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def search(self, index: Index) -> None:
        """Take the documents of one more shard into account."""
        if not len(index.terms):
            return
        at = np.minimum(np.searchsorted(index.terms, self.terms), len(index.terms) - 1)
        known = (index.terms[at] == self.terms)[self.term]
        query, term, weight = self.query[known], at[self.term[known]], self.weight[known]
        bounds = np.searchsorted(query, np.arange(len(self.queries) + 1))
        step = max(GROUP_CELLS // len(index.ids), 1)
        new = [self.found]
        for begin in range(0, len(self.queries), step):
            end = min(begin + step, len(self.queries))
            part = slice(bounds[begin], bounds[end])
            scores = index.scores(query[part] - begin, term[part], weight[part], end - begin)
            least = self.least[begin:end]
            if scores.shape[1] > self.k:
                fresh = np.flatnonzero(least == 0)
                least[fresh] = np.partition(scores[fresh], -self.k, axis=1)[:, -self.k]
            row, document = np.nonzero((scores > 0) & (scores >= (least * (1 - 1e-5)).astype(np.float32)[:, None]))
            row += begin
            exact = index.exact(document, bounds[row], bounds[row + 1] - bounds[row], term, weight)
            new.append((row, index.ids[document], exact))
        row, ids, scores = map(np.concatenate, zip(*new))
        order = np.lexsort((ids, -scores, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = order[rank < self.k]
        self.found = row[rank < self.k], ids[best], scores[best]
        last = rank == self.k - 1
        self.least[row[last]] = scores[order[last]]


def answers(batches: Iterator[pa.RecordBatch], average: float, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents for every query, of all shards that pass by.

    Every row is a shard beside a pack of queries.  One shard is held at a time.
    """
    known: dict[int, Pack] = {}
    for batch in batches:
        for row in range(len(batch)):
            at = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            if at["pack"] not in known:
                known[at["pack"]] = Pack(at, k)
            known[at["pack"]].search(Index(at, average))
    for pack in known.values():
        row, ids, scores = pack.found
        yield pa.RecordBatch.from_arrays([pa.array(pack.queries[row]), pa.array(ids), pa.array(scores)], ["query_id", "id", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every query text: (query_id, rank, id, score).

    Both tables have ``id_col`` and ``text_col``.  Ties go to the smaller id.
    Texts without words are neither found nor answered, and rows without an id
    take no part.  Rows of ``queries`` that share an id are one query of all
    their words.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    asked = queries.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    size = SHARD_WORDS
    index = saved(docs.mapInArrow(lambda batches: shards(batches, size), SHARD), "shards")
    counted = index.select("terms", "held", "length").mapInArrow(_terms, "term long, texts long, words long")
    terms = saved(counted.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words")), "terms")
    whole = terms.where("term is null").first()
    texts, words = (whole["texts"], whole["words"]) if whole else (0, 0)
    average = max(words, 1) / max(texts, 1)
    inverse = F.log(1 + (texts - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    weighed = asked.mapInArrow(_query_terms, "query_id long, term long, times long").join(terms.drop("words"), "term")
    weighed = saved(weighed.select("query_id", "term", (F.col("times") * inverse).cast("float").alias("weight")), "query_terms")
    n = weighed.agg(F.approx_count_distinct("query_id")).first()[0]
    dealt = max(n // PACK_QUERIES + 1, min(n, docs.sparkSession.sparkContext.defaultParallelism))
    ordered = weighed.repartition(dealt, "query_id").sortWithinPartitions("query_id", "term", "weight")
    packed = saved(ordered.select(F.spark_partition_id().alias("pack"), "*").mapInArrow(packs, PACK), "packs")
    # Each part of the index meets each pack in a task of its own.
    each = packed.repartitionById(dealt, "pack").hint("shuffle_replicate_nl")
    together = index.coalesce(words // PART_WORDS + 1).join(each)
    found = together.mapInArrow(lambda batches: answers(batches, average, k), "query_id long, id long, score double")
    with one_row_at_a_time(docs.sparkSession):
        found = saved(found, "found")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
