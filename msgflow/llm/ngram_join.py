"""Link documents whose sets of word shingles have a Jaccard similarity of at
least a threshold.

Overlaps are entries of the product of the sparse document-by-shingle matrix
with its transpose.  The product is taken in blocks and only where it can
reach the threshold:

1. The matrix is cut into blocks of columns by shingle hash.  A block keeps
   the columns that at least two different documents share; a shingle found in
   one document adds to no overlap.
2. A document of n shingles that lacks any n - ceil(t n) + 1 of another's
   cannot reach threshold t with it.  So each document takes part with that
   many of its rarest shingles only, and most documents, whose rarest ones are
   all their own, drop out.
3. Documents that meet in a column are paired with the least edited one there,
   if their sizes and places in the column leave room for enough overlap, and
   the full overlap is counted.  That connects groups of near copies without
   pairing all of them.
4. Whatever still meets in a column without being connected is paired and
   counted as well, so no link between different texts is missed.

Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.llm.components import connected_components
from msgflow.llm.saved import saved
from msgflow.llm.words import shingle_sets

WIDTH = 5
THRESHOLD = 80  # percent
# Matrix entries per column block, which one task holds at a time.
BLOCK_ENTRIES = 2_500_000
# Entries that are cut into column blocks at once.
CUT_ENTRIES = 1 << 18
# An entry as one sortable number: how common its column is (as a power of
# two), the column's key inside its block, and the block.
KEY_BITS, BLOCK_BITS = 36, 22


def set_name(hashes: np.ndarray) -> int:
    """A 63-bit name for a set of hashes."""
    import xxhash

    return xxhash.xxh3_64_intdigest(hashes.tobytes()) >> 1


def shingle_set(text: Column | str, width: int = WIDTH) -> Column:
    """The size of a text's shingle set and the set's name (null when empty)."""

    @F.arrow_udf(T.StructType([T.StructField("n", T.LongType()), T.StructField("node", T.LongType())]))
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [(len(s), set_name(s) if len(s) else None) for s in shingle_sets(batch, width)]
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
            yield pa.StructArray.from_arrays(columns, ["n", "node"])

    return measure(text)


def _distinct_sets(texts: pa.Array, width: int) -> Iterator[dict[int, np.ndarray]]:
    """The distinct shingle sets of a column by name, about ``CUT_ENTRIES`` at a time."""
    seen: set[int] = set()
    sets: dict[int, np.ndarray] = {}
    entries = 0
    for shingles in shingle_sets(texts, width):
        if len(shingles) and (name := set_name(shingles)) not in seen:
            seen.add(name)
            sets[name] = shingles
            entries += len(shingles)
            if entries >= CUT_ENTRIES:
                yield sets
                sets, entries = {}, 0
    if sets:
        yield sets


def _column_blocks(texts: DataFrame, width: int, blocks: int) -> DataFrame:
    """The incidence matrix cut by column: per group of texts and block, the
    documents' names, their entry counts, and the entries' column keys."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in (s for batch in batches for s in _distinct_sets(batch.column(0), width)):
            names = np.array(list(sets), np.int64)
            sizes = np.array([len(s) for s in sets.values()], np.int32)
            hashes = np.concatenate(list(sets.values()))
            block = (hashes % np.uint64(blocks)).astype(np.uint32)
            order = np.argsort(block, kind="stable")
            row = np.repeat(np.arange(len(names)), sizes)[order]
            keys = (hashes[order] // np.uint64(blocks)) & np.uint64((1 << KEY_BITS) - 1)
            bounds = np.searchsorted(block[order], np.arange(blocks + 1))
            out: list[list] = [[], [], [], [], []]
            for b in range(blocks):
                part = slice(bounds[b], bounds[b + 1])
                if part.start < part.stop:
                    rows, counts = np.unique(row[part], return_counts=True)
                    low, high = keys[part].astype(np.uint32), (keys[part] >> np.uint64(32)).astype(np.uint8)
                    for values, value in zip(out, (b, names[rows], counts.astype(np.int32), low, high)):
                        values.append(value if isinstance(value, int) else value.tobytes())
            columns = [pa.array(out[0], pa.int32()), *(pa.array(v, pa.binary()) for v in out[1:])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "names", "counts", "low", "high"])

    return texts.mapInArrow(cut, "block int, names binary, counts binary, low binary, high binary")


def _shared_columns(block: pd.DataFrame) -> pd.DataFrame:
    """The entries of one block in columns that several documents share."""

    def joined(column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(block[column]), kind)

    row = np.repeat(np.arange(sum(map(len, block["names"])) // 8, dtype=np.int32), joined("counts", np.int32))
    keys = joined("low", np.uint32).astype(np.int64) | joined("high", np.uint8).astype(np.int64) << 32
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    alone = np.ones(len(keys), bool)
    alone[1:] &= keys[1:] != keys[:-1]
    alone[:-1] &= keys[:-1] != keys[1:]
    names = joined("names", np.int64)[row[order[~alone]]]
    rows = pd.DataFrame({"node": names, "key": keys[~alone]}).drop_duplicates()
    shared_by = rows.groupby("key")["node"].transform("size").to_numpy(np.int64)
    common = np.floor(np.log2(np.maximum(shared_by, 1))).astype(np.int64)
    place = rows["key"].to_numpy() << BLOCK_BITS | int(block["block"].iloc[0])
    return pd.DataFrame({"node": rows["node"], "entry": common << (KEY_BITS + BLOCK_BITS) | place})[shared_by > 1]


def _least_shared(n: Column, threshold: int) -> Column:
    """ceil(t n): what a set of size n has in common with any similar one."""
    return F.ceil(n * threshold / 100)


def _room(a: str, b: str, threshold: int) -> Column:
    """Whether two entries of one column leave room for enough overlap: nothing
    before an entry's place can be shared if this is the first shared column."""
    most = F.least(F.expr(f"{a}.n - {a}.place"), F.expr(f"{b}.n - {b}.place"))
    return most * (100 + threshold) >= threshold * F.expr(f"{a}.n + {b}.n")


def similar_sets(texts: DataFrame, sizes: DataFrame, width: int = WIDTH, threshold: int = THRESHOLD) -> DataFrame:
    """(node, component) of every shingle set linked to a different one.

    ``sizes`` has the name and size (node, n) of every distinct set.
    """
    entries_in_all = sizes.agg(F.sum("n")).first()[0] or 0
    blocks = min(entries_in_all // BLOCK_ENTRIES + 1, 1 << BLOCK_BITS)
    entries = _column_blocks(texts, width, blocks).groupBy("block").applyInPandas(
        _shared_columns, "node long, entry long"
    )
    rows = entries.groupBy("node").agg(F.sort_array(F.collect_list("entry")).alias("keys")).join(sizes, "node")
    sets = saved(rows.where(F.size("keys") >= _least_shared(F.col("n"), threshold)), "shingle_sets")
    # Shingles of its own come first in a document's order, rarest first.
    own = F.col("n") - F.size("keys")
    rare = F.col("n") - _least_shared(F.col("n"), threshold) + 1 - own
    placed = sets.select("node", "n", own.alias("own"), F.posexplode(F.slice("keys", 1, rare.cast("int"))).alias("i", "key"))
    meetings = placed.select("key", F.struct((F.col("own") / F.col("n")).alias("edited"), "node", "n", (F.col("own") + F.col("i")).alias("place")).alias("doc"))
    in_column = Window.partitionBy("key")
    meetings = saved(meetings.withColumn("hub", F.min("doc").over(in_column)), "meetings")

    def linked(pairs: DataFrame) -> DataFrame:
        a = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("keys").alias("keys_a"))
        b = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("keys").alias("keys_b"))
        both = pairs.distinct().join(a, "a").join(b, "b")
        overlap = F.size(F.array_intersect("keys_a", "keys_b"))
        counted = both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), overlap.alias("overlap"))
        return counted.where(F.col("overlap") * 100 >= threshold * (F.col("n") - F.col("overlap"))).select("a", "b")

    to_hub = meetings.where((F.col("doc.node") != F.col("hub.node")) & _room("doc", "hub", threshold))
    first = saved(linked(to_hub.select(F.col("hub.node").alias("a"), F.col("doc.node").alias("b"))), "links")
    groups = connected_components(first)
    # Documents a column still holds outside its hub's group meet all others there.
    named = meetings.join(groups.withColumnRenamed("component", "g"), F.col("doc.node") == F.col("node"), "left").drop("node")
    named = named.join(groups.withColumnRenamed("component", "h"), F.col("hub.node") == F.col("node"), "left").drop("node")
    named = named.select("key", "doc", "hub", F.coalesce("g", "doc.node").alias("g"), F.coalesce("h", "hub.node").alias("h"))
    apart = named.where("g <> h").select("key", F.col("doc").alias("x"), F.col("g").alias("gx"))
    others = named.select("key", F.col("doc").alias("y"), F.col("g").alias("gy"), F.col("h").alias("hy"))
    rest = apart.join(others, "key").where((F.col("gx") != F.col("gy")) & _room("x", "y", threshold))
    rest = rest.where((F.col("gy") == F.col("hy")) | (F.col("x.node") < F.col("y.node")))
    second = linked(rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))
    return connected_components(first.unionByName(second))


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, threshold: int = THRESHOLD
) -> DataFrame:
    """(``id_col``, ``n_shingles``, ``component_id``) for every document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  A document without words is linked with nothing.  Rows that
    share an id count as separate documents; a null id never names a component
    that holds another one.
    """
    measured = docs.select(F.col(id_col).alias("id"), shingle_set(F.col(text_col), width).alias("s")).select("id", "s.n", "s.node")
    measured = saved(measured, "documents")
    sizes = measured.where("node is not null").select("node", "n").distinct()
    groups = similar_sets(docs.select(text_col), sizes, width, threshold)
    worded = measured.where("node is not null").join(groups, "node", "left")
    worded = worded.select("id", "n", F.coalesce("component", "node").alias("component"))
    names = worded.groupBy("component").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("copies"))
    together = worded.join(names.where("copies > 1"), "component", "left")
    result = together.select("id", "n", F.coalesce("component_id", "id").alias("component_id"))
    empty = measured.where("node is null").select("id", "n", F.col("id").alias("component_id"))
    return result.unionByName(empty).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")
