"""Byte-level BPE encoding and decoding by a rank file.

Encoding first cuts a text into pre-tokens by the vocabulary's split pattern
and then merges the bytes of each pre-token.  The pattern only looks ahead, so
where two readings of a text cut at one common place, they cut alike from
there on.  That lets a long text be read as overlapping chunks: every chunk
starts at an arbitrary place, is pre-tokenised on its own in parallel, and
takes over from the chunk before it at the first cut both have made inside
their overlap.  A chunk that never agrees with the one before it (a single
run without a cut) is read again together with it.

Decoding joins the bytes of the ids, so it restores the text exactly.  A null
text encodes to no ids, and no ids decode to no bytes.
"""

from __future__ import annotations

import base64
import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space is named explicitly: for Python's \\s the ASCII separators
# 0x1C-0x1F count as white space, for the vocabulary's pattern they do not.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
WHITE_RUN = r"\p{White_Space}{10000}"
CHUNK_CHARS = 1 << 16
# Rows encoded or decoded at once; a batch's results leave in parts of this size.
PART_ROWS = 256
OVERLAP_CHARS = 1 << 10


@functools.cache
def compiled(pattern: str):
    import regex

    return regex.compile(pattern)


@functools.cache
def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level JSON vocabulary stands for:
    printable characters for themselves, the others from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file, or of a tokenizers JSON file whose ids
    follow its merges; special tokens are left out."""
    with open(path, "rb") as file:
        if not path.endswith(".json"):
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        whole, symbols = json.load(file), byte_symbols()
    special = {t["content"] for t in whole["added_tokens"]}
    return {bytes(map(symbols.__getitem__, t)): i for t, i in whole["model"]["vocab"].items() if t not in special}


class Vocabulary:
    """The ranks of a file, ready to encode and decode."""

    def __init__(self, path: str) -> None:
        import tiktoken

        ranks = read_ranks(path)
        pattern = SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
        self.texts = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    @functools.cached_property
    def pieces(self):
        """An encoder for single pre-tokens, which few texts need."""
        import tiktoken

        ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if len(text) >= 10000 and compiled(WHITE_RUN).search(text):
            # The library's matcher overflows its stack on huge white runs, so
            # these texts are cut into pre-tokens here.
            parts = [self.pieces.encode_to_numpy(p, disallowed_special=()) for p in compiled(SPLIT_PATTERN).findall(text)]
            return np.concatenate(parts)
        return self.texts.encode_to_numpy(text, disallowed_special=())

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per worker process, shared by the tasks it runs."""
    return Vocabulary(path)


def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in smaller arrays."""
    for batch in batches:
        for begin in range(0, len(batch), PART_ROWS):
            yield batch.slice(begin, PART_ROWS)


def encode(text: Column | str, ranks_path: str) -> Column:
    """The token ids of a text, encoded in one piece."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(ranks_path)
        for part in parts(texts):
            encoded = [vocab.encode(t.as_py() or "") for t in part]
            ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint32), *encoded]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return ids(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for."""

    @F.arrow_udf(T.BinaryType())
    def data(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(ranks_path)
        for part in parts(arrays):
            yield pa.array([vocab.decode(a.values.to_numpy()) if a.is_valid else b"" for a in part], pa.binary())

    return data(ids)


def chunks(text: Column, size: int, overlap: int) -> Column:
    """Pieces of ``size`` characters, each followed by its overlap with the next."""

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = [t.as_py() for t in batch]
            yield pa.array([[t[i : i + size + overlap] for i in range(0, len(t), size)] for t in rows], pa.list_(pa.string()))

    return cut(text)


def cuts(text: str, size: int, overlap: int) -> tuple[list[int], list[int]]:
    """Where a chunk's pre-tokens begin inside its two overlaps, the second
    counted from ``size``.

    Places after white space are left out: what is read before such a place
    could change if the text ended there.
    """
    places = [m.start() for m in compiled(SPLIT_PATTERN).finditer(text)]
    places = [p for p in places if p and not text[p - 1].isspace()]
    return [p for p in places if p < overlap], [p - size for p in places if p >= size]


def chunk_cuts(text: Column, size: int, overlap: int) -> Column:
    places = T.ArrayType(T.IntegerType())

    @F.arrow_udf(T.StructType([T.StructField("head", places), T.StructField("tail", places)]))
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [cuts(t.as_py(), size, overlap) for t in batch]
            columns = [pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.StructArray.from_arrays(columns, ["head", "tail"])

    return find(text)


def encode_long(docs: DataFrame, ranks_path: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Encode (id, text) rows of long texts chunk by chunk; gives (id, ids).

    Chunks are spread over the tasks, so one very long text keeps several
    busy.  Only the cuts near the seams are compared, per text.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    parts = rows.select("_row", "id", F.posexplode(chunks(F.col("text"), size, overlap)).alias("k", "part"))
    read = parts.repartition("_row", "k").withColumn("cuts", chunk_cuts(F.col("part"), size, overlap))
    in_text = Window.partitionBy("_row").orderBy("k")
    shared = F.array_min(F.array_intersect("cuts.head", F.lag("cuts.tail").over(in_text)))
    seams = read.withColumn("seam", F.when(F.col("k") == 0, 0).otherwise(shared)).drop("cuts")
    seams = seams.withColumn("next", F.lead("seam").over(in_text))
    seams = seams.withColumn("whole", F.max(F.col("seam").isNull()).over(Window.partitionBy("_row")))
    last = F.lead("k").over(in_text).isNull()
    start = F.when(F.col("whole"), 0).otherwise(F.col("seam"))
    end = F.when(last, F.length("part")).otherwise(size + F.when(F.col("whole"), 0).otherwise(F.col("next")))
    pieces = seams.select("_row", "id", "k", "whole", F.col("part").substr(start + 1, end - start).alias("piece"))
    # A text whose chunks never agree at some seam is joined again.
    joined = pieces.groupBy("_row", "id", F.when(F.col("whole"), 0).otherwise(F.col("k")).alias("k")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "piece"))), lambda p: p["piece"]), "").alias("piece")
    )
    encoded = joined.select("_row", "id", "k", encode(F.col("piece"), ranks_path).alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("k", "ids")))
    return encoded.groupBy("_row", "id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids")).drop("_row")


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """The token ids of every text: (``id_col``, ``ids``), one row per input row.

    Texts of up to ``size`` bytes are encoded where they are read; only longer
    ones are cut into chunks and moved.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.octet_length("text") > size, F.lit(False))
    short = rows.where(~long).select("id", encode(F.col("text"), ranks_path).alias("ids"))
    return short.unionByName(encode_long(rows.where(long), ranks_path, size, overlap)).withColumnRenamed("id", id_col)
