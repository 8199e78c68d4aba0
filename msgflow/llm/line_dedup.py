"""Drop lines that several documents share from all of them but one.

Documents are dealt into buckets and distinct line hashes into shards.  Every
bucket names each of its distinct lines to the line's shard once, however many
of its documents hold it.  A shard numbers its lines by a minimal perfect hash,
which takes a few bits a line and indexes plain arrays: a fingerprint, how many
documents hold the line, and the smallest id among them.  The buckets' lines
probe these arrays, and only what the repeated ones say returns to the bucket,
where it meets the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.words import line_keys, text_blocks

LEAST_CHARS = 10
# Text in a bucket of documents, and text whose lines one shard indexes.
BUCKET_BYTES = 1 << 25
NO_ID = np.iinfo(np.int64).max


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1, in levels.

    Each level is a bit array about twice as large as its keys.  Keys that hit
    a bit of their own are numbered by its rank; the others go on to the next.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken = 0
        while len(keys):
            size = 2 * len(keys) + 64
            place = self._place(keys, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(np.append(alone, np.zeros(-size % 64, bool)), bitorder="little").view(np.uint64)
            held = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((size, bits, taken + np.cumsum(held) - held))
            taken += int(held.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; of an unknown key any number, or -1."""
        out = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            place = self._place(keys[rest], level, size)
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[hit]] = (before[place >> 6] + below)[hit]
            rest = rest[~hit]
        return out


class LineIndex:
    """The lines of one shard: how many documents hold each, and the first of them.

    A line that is not indexed is taken for one that is with a chance of one in
    four billion.
    """

    def __init__(self, lines: np.ndarray, first: np.ndarray, documents: np.ndarray) -> None:
        """``lines`` may repeat; the counts of ``documents`` then add up."""
        distinct = np.unique(lines)
        self.hash = PerfectHash(distinct)
        self.fingerprint = np.zeros(len(distinct), np.uint32)
        self.fingerprint[self.hash.numbers(distinct)] = distinct >> np.uint64(32)
        at = self.hash.numbers(lines)
        self.documents = np.bincount(at, documents, len(distinct)).astype(np.int64)
        self.first = np.full(len(distinct), NO_ID)
        np.minimum.at(self.first, at, first)

    def probe(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per line: the number of documents that hold it and the smallest id."""
        at = self.hash.numbers(lines)
        known = (at >= 0) & (self.fingerprint[at] == lines >> np.uint64(32)) if len(self.first) else at >= 0
        documents, first = np.zeros(len(lines), np.int64), np.full(len(lines), NO_ID)
        documents[known], first[known] = self.documents[at[known]], self.first[at[known]]
        return documents, first


def _named_lines(docs: pa.Table, least: int, shards: int) -> pa.Table:
    """The distinct lines of a bucket by shard, packed: their hashes, the smallest
    id that holds each, and the number of ids."""
    ids = docs["id"].to_numpy()
    lines, holders, done = [], [], 0
    for chunk in docs["text"].chunks:
        for data, offsets in text_blocks(chunk):
            row, _, _, hashes, size = line_keys(data, offsets)
            lines.append(hashes[size >= least])
            holders.append(ids[done + row[size >= least]])
            done += len(offsets) - 1
    line, holder = np.concatenate(lines), np.concatenate(holders)
    order = np.lexsort((holder, line, line % np.uint64(shards)))
    line, holder = line[order], holder[order]
    new_line = np.append(True, line[1:] != line[:-1])[: len(line)]
    new_pair = new_line | np.append(True, holder[1:] != holder[:-1])[: len(line)]
    first = np.flatnonzero(new_line)
    documents = np.add.reduceat(new_pair.astype(np.int32), first) if len(first) else np.empty(0, np.int32)
    line, holder = line[first], holder[first]
    cuts = np.searchsorted(line % np.uint64(shards), np.arange(shards + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    packed = [[values[cuts[s] : cuts[s + 1]].tobytes() for s in used] for values in (line, holder, documents.astype(np.int32))]
    bucket = np.full(len(used), docs["bucket"][0].as_py())
    return pa.table([pa.array(used), pa.array(bucket), *(pa.array(p, pa.binary()) for p in packed)], ["shard", "bucket", "lines", "first", "documents"])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _repeated_lines(named: pa.Table) -> pa.Table:
    """What a shard knows of the repeated lines that each bucket named."""
    index = LineIndex(_joined(named["lines"], np.uint64), _joined(named["first"], np.int64), _joined(named["documents"], np.int32))
    out: list[list] = [[], [], []]
    for bucket, packed in zip(named["bucket"].to_pylist(), named["lines"].to_pylist()):
        lines = np.frombuffer(packed, np.uint64)
        documents, first = index.probe(lines)
        repeated = documents > 1
        if repeated.any():
            for values, value in zip(out, (bucket, lines[repeated].tobytes(), first[repeated].tobytes())):
                values.append(value)
    return pa.table([pa.array(out[0], pa.int64()), *(pa.array(o, pa.binary()) for o in out[1:])], ["bucket", "lines", "first"])


def _kept_lines(docs: pa.Table, repeated: pa.Table, least: int) -> pa.Table:
    """The documents of a bucket without the lines that belong to others."""
    lines, owner = _joined(repeated["lines"], np.uint64), _joined(repeated["first"], np.int64)
    order = np.argsort(lines)
    lines, owner = lines[order], owner[order]
    ids = docs["id"].to_numpy()
    counts, dropped, texts = [], [], []
    for chunk in docs["text"].chunks:
        for data, offsets in text_blocks(chunk):
            row, starts, ends, hashes, size = line_keys(data, offsets)
            own = ids[sum(map(len, counts)) + row]
            drop = np.zeros(len(row), bool)
            if len(lines):
                at = np.minimum(np.searchsorted(lines, hashes), len(lines) - 1)
                drop = (size >= least) & (lines[at] == hashes) & (owner[at] != own)
            counts.append(np.bincount(row, minlength=len(offsets) - 1))
            dropped.append(np.bincount(row, drop, len(offsets) - 1).astype(np.int64))
            raw, bounds = data.tobytes(), np.append(0, np.cumsum(counts[-1]))
            for i, lost in enumerate(dropped[-1]):
                if lost:
                    kept = np.arange(bounds[i], bounds[i + 1])[~drop[bounds[i] : bounds[i + 1]]]
                    texts.append(b"\n".join([raw[a:b] for a, b in zip(starts[kept], ends[kept])]))
                else:
                    texts.append(raw[offsets[i] : offsets[i + 1]])
    columns = [docs["own_id"], pa.array(np.concatenate(counts)), pa.array(np.concatenate(dropped)), pa.array(texts, pa.binary()).cast(pa.string())]
    return pa.table(columns, ["id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """(``id_col``, ``n_lines``, ``n_dropped``, ``text``) for every document.

    A line is repeated when documents of at least two ids hold it, compared
    without ASCII white space at its ends and with A-Z lower-cased.  It stays,
    as often as it stands there, in the document with the smallest id and goes
    from all others.  Lines of fewer than ``least_chars`` code points always
    stay.  A null text is one empty line.  Rows that share an id count as one
    document, and so do all rows without an id, which come after all ids.
    """
    own = F.col(id_col).cast("long")
    rows = docs.select(own.alias("own_id"), F.coalesce(own, F.lit(int(NO_ID))).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // BUCKET_BYTES + 1
    # Rows without an id are dealt out by their texts.
    bucket = F.pmod(F.xxhash64("own_id", F.when(F.col("own_id").isNull(), F.col("text"))), F.lit(parts))
    rows = rows.withColumn("bucket", bucket)
    named = rows.groupBy("bucket").applyInArrow(
        lambda t: _named_lines(t, least_chars, parts), "shard long, bucket long, lines binary, first binary, documents binary"
    )
    repeated = named.groupBy("shard").applyInArrow(_repeated_lines, "bucket long, lines binary, first binary")
    kept = rows.groupBy("bucket").cogroup(repeated.groupBy("bucket")).applyInArrow(
        lambda t, r: _kept_lines(t, r, least_chars), "id long, n_lines long, n_dropped long, text string"
    )
    return kept.withColumnRenamed("id", id_col)
