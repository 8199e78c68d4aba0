"""Language identification with character models.

For every language an interpolated Kneser-Ney model of four-character runs is
counted from labelled texts.  All models live in shared sorted arrays of run
hashes, one row of log probabilities per run and one column per language, so
one binary search scores a character for all languages.  A text gets the
language with the lowest cross-entropy per character; it is rejected when it
holds no letter, or when even that cross-entropy lies outside what texts of
the language reach, as measured on labelled texts kept out of the counts.

Only letters matter: case is folded, and everything between two words reads as
one space.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.llm.words import sized

UNKNOWN = "und"
PAD, SPACE = 1, 32
ORDER = 4
BLOCK_CHARS = 1 << 18
# The most labelled texts per language that models are counted from, and about
# the most characters in them.
TRAINING_TEXTS = 1500
TRAINING_CHARS = 6_000_000
# Below so many labelled texts, a language keeps none out of its counts.
FEW_TEXTS = 50


@functools.cache
def symbol_table() -> np.ndarray:
    """Code point to 16-bit symbol: lower-case letters, and a space for the rest."""
    table = np.full(0x110000, SPACE, np.uint16)
    for point in range(0x33480):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            # Letters beyond 16 bits share the private-use symbols.
            table[point] = ord(low[0]) if ord(low[0]) < 0x10000 else 0xE000 + point % 0x1900
    table[0] = PAD
    return table


def symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one symbol array, with each text's start and end.

    Three pads come before every text, so that no run reaches into the text
    before it.
    """
    pads = "\0" * (ORDER - 1)
    joined = "".join([pads + (t or "").replace("\0", " ") for t in texts]) + pads
    codes = symbol_table()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    between = codes == SPACE
    after = np.empty_like(between)
    after[0] = False
    after[1:] = codes[:-1] <= SPACE
    codes = codes[~(between & after)]
    pad = np.flatnonzero(codes == PAD)
    return codes, pad[ORDER - 2 :: ORDER - 1][:-1] + 1, pad[ORDER - 1 :: ORDER - 1]


def runs(codes: np.ndarray) -> np.ndarray:
    """The hash of the four symbols that end at each place from the fourth on."""
    wide = codes.astype(np.uint64)
    shift = np.uint64(16)
    return ((wide[:-3] << shift | wide[1:-2]) << shift | wide[2:-1]) << shift | wide[3:]


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class Models:
    """Per order: run hashes with log probabilities, and context hashes with
    the log weight left to the next shorter order."""

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_rest: list[np.ndarray]
    unseen: np.ndarray
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    limit: np.ndarray | None = None
    sharpness: float = 1.0

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each run's last symbol, one column per language."""
        if order == 0:
            return np.broadcast_to(self.unseen, (len(keys), len(self.languages)))
        at, hit = find(self.keys[order - 1], keys)
        out = self.log_p[order - 1][at]
        miss = np.flatnonzero(~hit)
        if len(miss):
            short = keys[miss] & np.uint64((1 << 16 * (order - 1)) - 1)
            rest = self.log_probability(short, order - 1)
            if order > 1:
                context, known = find(self.contexts[order - 1], keys[miss] >> np.uint64(16))
                rest = rest + np.where(known[:, None], self.log_rest[order - 1][context], 0)
            out[miss] = rest
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Scored characters of each text and its cross-entropy per character in
        every language."""
        codes, starts, ends = symbols(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(3, len(codes), BLOCK_CHARS):
            part = codes[begin - 3 : begin + BLOCK_CHARS]
            log_p = self.log_probability(runs(part)).astype(np.float64)
            log_p[part[3:] == PAD] = 0
            first = np.searchsorted(ends, begin, "right")
            last = np.searchsorted(starts, begin + len(log_p), "left")
            sums = np.concatenate([np.zeros((1, log_p.shape[1])), np.cumsum(log_p, 0)])
            low = np.clip(starts[first:last] - begin, 0, len(log_p))
            high = np.clip(ends[first:last] - begin, 0, len(log_p))
            total[first:last] += sums[high] - sums[low]
        length = ends - starts
        # A text without letters is at most one space long.
        letters = np.where((length > 1) | (codes[np.minimum(starts, len(codes) - 1)] > SPACE), length, 0)
        return letters, -total / np.maximum(letters, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number (-1 without letters), score, and whether to reject."""
        length, entropy = self.cross_entropy(texts)
        best = entropy.argmin(1)
        lead = np.exp(-self.sharpness * np.sqrt(length)[:, None] * (entropy - entropy.min(1, keepdims=True)))
        score = np.where(length > 0, 1 / lead.sum(1), 0.0)
        far = (entropy.min(1) - self.mean[best]) * np.sqrt(length) / self.spread[best]
        return np.where(length > 0, best, -1), score, (length == 0) | (far > self.limit[best])


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Models:
    """Models from each language's four-symbol runs and their counts.

    The longest order uses counts; shorter ones count the distinct symbols seen
    before a run.  Each order's discount comes from its runs seen once and twice.
    """
    languages = sorted(counts)
    per_order: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER)]
    for language in languages:
        keys, times = counts[language]
        for order in range(ORDER, 0, -1):
            per_order[order - 1].append((keys, times.astype(np.float64)))
            keys, times = np.unique(keys & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
    models = Models(languages, [], [], [], [], np.zeros(len(languages)))
    below = None
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([k for k, _ in per_order[order - 1]]))
        contexts, context = np.unique(keys >> np.uint64(16), return_inverse=True)
        p = np.zeros((len(keys), len(languages)))
        rest = np.ones((len(contexts), len(languages)))
        if below is None:
            lower = np.full(p.shape, 1 / (len(keys) + 1))
        else:
            lower = below[find(models.keys[-1], keys & np.uint64((1 << 16 * (order - 1)) - 1))[0]]
        for j, (own, times) in enumerate(per_order[order - 1]):
            once, twice = (times == 1).sum(), (times == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            seen = np.zeros(len(keys))
            seen[np.searchsorted(keys, own)] = times
            total = np.bincount(context, seen, len(contexts))
            kinds = np.bincount(context, seen > 0, len(contexts))
            some = total > 0
            rest[some, j] = discount * kinds[some] / total[some]
            p[:, j] = np.maximum(seen - discount, 0) / np.maximum(total, 1)[context]
        p += rest[context] * lower
        if order == 1:
            models.unseen = np.log(rest[0] / (len(keys) + 1))
        models.keys.append(keys)
        models.log_p.append(np.log(p).astype(np.float32))
        models.contexts.append(contexts)
        models.log_rest.append(np.log(rest).astype(np.float32))
        below = p
    return models


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pandas()
        for language, texts in rows.groupby("lang")["text"]:
            codes, _, _ = symbols(texts.tolist())
            keys, times = np.unique(runs(codes)[codes[3:] != PAD], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(keys)), pa.array(keys.view(np.int64)), pa.array(times)], ["lang", "run", "n"]
            )


def train(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, texts: int = TRAINING_TEXTS) -> Models:
    """Fit models on at most about ``texts`` labelled texts per language, or fewer
    if they hold more than ``TRAINING_CHARS`` characters.

    The sample is drawn by a hash of the id, and a fifth of it is kept out of
    the counts to calibrate scores and rejection, except in languages with
    fewer than ``FEW_TEXTS`` texts.  Rows without text or
    language are not used; without any left there is no model to fit and a
    ``ValueError`` says so.
    """
    rows = labelled.select(
        F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30)).alias("h"),
        F.col(text_col).alias("text"),
        F.col(lang_col).alias("lang"),
    ).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    held = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text").cast("long")).alias("chars")).collect()
    sizes = {r["lang"]: r["n"] for r in held}
    if not sizes:
        raise ValueError("no labelled text to learn languages from")
    shares = {r["lang"]: min(1.0, texts / r["n"], TRAINING_CHARS / max(r["chars"], 1)) for r in held}
    share = F.coalesce(*[F.when(F.col("lang") == k, part) for k, part in shares.items()])
    sample = rows.where(F.col("h") < share * (1 << 30))
    kept_out = F.pmod(F.xxhash64("h"), F.lit(5)) == 0
    # Languages with too few texts to spare any are calibrated on what they were counted from.
    few = F.col("lang").isin([k for k, n in sizes.items() if n < FEW_TEXTS])
    counted = sample.where(~kept_out | few).select("lang", "text")
    grams = counted.mapInArrow(_count_runs, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    table = grams.toPandas()
    counts = {}
    for language, own in table.groupby("lang"):
        keys = own["run"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        counts[language] = (keys[order], own["n"].to_numpy()[order])
    models = kneser_ney(counts)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, entropy = models.cross_entropy(batch["text"].tolist())
            yield pd.DataFrame({"lang": batch["lang"], "length": length, "entropy": entropy.tolist()})

    check = sample.where(kept_out | few).select("lang", "text")
    calibrate(models, check.mapInPandas(measure, "lang string, length long, entropy array<double>").toPandas())
    return models


def calibrate(models: Models, measured: pd.DataFrame) -> None:
    """Set score sharpness and rejection limits from texts of known language.

    A language's limit lies half as far again beyond its own farthest text, so
    texts like the labelled ones are never rejected.
    """
    measured = measured[(measured["length"] > 0) & measured["lang"].isin(models.languages)]
    n = len(models.languages)
    models.mean, models.spread, models.limit = np.full(n, 3.0), np.ones(n), np.full(n, 30.0)
    if measured.empty:
        return
    entropy = np.stack(measured["entropy"].to_numpy())
    root = np.sqrt(measured["length"].to_numpy(np.float64))
    truth = measured["lang"].map(models.languages.index).to_numpy()
    own = entropy[np.arange(len(truth)), truth]
    for j in np.unique(truth):
        mine = truth == j
        models.mean[j] = np.median(own[mine])
        deviation = (own[mine] - models.mean[j]) * root[mine]
        models.spread[j] = max(float(np.sqrt(np.mean(deviation**2))), 1e-3)
        models.limit[j] = 1.5 * max(float((deviation / models.spread[j]).max()), 4.0)

    def loss(sharpness: float) -> float:
        z = -sharpness * root[:, None] * (entropy - own[:, None])
        return float(np.logaddexp.reduce(z, axis=1).mean())

    models.sharpness = min(np.geomspace(0.05, 20, 40), key=loss)


def identify(text: Column | str, models: Models) -> Column:
    """A struct of ``lang`` (``und`` without a letter), ``score`` from 0 to 1,
    and ``rejected``."""
    fields = [T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())]
    names = np.array([*models.languages, UNKNOWN], object)

    @F.arrow_udf(T.StructType(fields))
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [models.predict(part) for part in sized(batch.to_pylist(), BLOCK_CHARS)]
            best, score, rejected = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(rejected.astype(bool))],
                ["lang", "score", "rejected"],
            )

    return predict(text)
