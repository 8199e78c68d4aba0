"""Toxicity scores learned from toxic examples and unlabelled text.

Texts nobody marked as toxic are not clean, only unlabelled.  The classifier
is a logistic model of the words a text holds, trained with the non-negative
positive-unlabelled risk: the loss of unlabelled texts as negatives, minus the
part that toxic texts among them account for (the class prior times the loss
of toxic texts as negatives), and never less than zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
# The most texts of each kind in the training sample, and the words it uses.
TOXIC_TEXTS = 4000
UNLABELLED_TEXTS = 12000
VOCABULARY = 2000
STEM = 6


def words(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and their first letters as
    ``stem*``, which catch forms of a word that no example holds."""
    found = set(WORD.findall((text or "").lower()))
    return found | {w[:STEM] + "*" for w in found if len(w) > STEM}


@F.arrow_udf(T.ArrayType(T.StringType()))
def distinct_words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([sorted(words(t.as_py())) for t in batch], pa.list_(pa.string()))


@dataclass
class Classifier:
    """Word weights and a bias; the score is the logistic of their sum."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        weights = self.weights
        total = self.bias + sum(weights[w] for w in words(text) & weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(toxic: list[np.ndarray], other: list[np.ndarray], size: int, prior: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk over texts given as arrays of word numbers."""
    flat = np.concatenate([np.empty(0, np.int64), *toxic, *other]).astype(np.int64)
    row = np.repeat(np.arange(len(toxic) + len(other)), [len(x) for x in [*toxic, *other]])
    positive = np.arange(len(toxic) + len(other)) < len(toxic)
    weights, first, second = (np.zeros(size + 1) for _ in range(3))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = np.bincount(row, weights[flat], len(positive)) + weights[-1]
        p = 1 / (1 + np.exp(-z))
        as_negative = np.logaddexp(0, z)
        negative_risk = as_negative[~positive].mean() - prior * as_negative[positive].mean()
        # Slopes of each text's part of the risk in its own sum.
        slope = np.where(positive, -prior * p / positive.sum(), p / (~positive).sum())
        if negative_risk < 0:
            slope = -slope
        else:
            slope += np.where(positive, prior * (p - 1) / positive.sum(), 0)
        gradient = np.append(np.bincount(flat, slope[row], size) + 1e-4 * weights[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Fit a classifier on bounded samples of toxic and of unlabelled texts.

    ``labels`` marks some documents; only those marked 1 are used as examples,
    and the share of 1 among all marks is the class prior.  Samples are drawn
    by a hash of the id.  Without a toxic example the score is 0.01 everywhere.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
    total = marks.agg(F.count("toxic").alias("marked"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    if not total["toxic"]:
        return Classifier({}, float(np.log(0.01 / 0.99)))
    prior = min(max(total["toxic"] / total["marked"], 1e-3), 0.5)
    chance = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1 << 30)) / (1 << 30)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = marks.where((F.col("toxic") == 1) & (chance < TOXIC_TEXTS / total["toxic"])).select("id")
    # About TOXIC_TEXTS ids at most, so no text has to move for this join.
    toxic = texts.join(F.broadcast(examples), "id", "left_semi").select(F.lit(True).alias("toxic"), "text")
    unlabelled = texts.where(chance < UNLABELLED_TEXTS / max(docs.count(), 1)).select(F.lit(False).alias("toxic"), "text")
    sample = toxic.unionByName(unlabelled).select("toxic", distinct_words("text").alias("words")).persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
        if not n_toxic or not n_other:
            return Classifier({}, float(np.log(prior / (1 - prior))))
        used = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
            F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u")
        )
        rate = (F.col("p") + F.col("u")) / (n_toxic + n_other)
        lift = (F.col("p") / n_toxic - F.col("u") / n_other) / F.sqrt(rate)
        top = used.where("p >= 3").orderBy(F.desc(F.abs(lift)), "word").limit(VOCABULARY)
        vocabulary = {r["word"]: i for i, r in enumerate(top.select("word").collect())}
        known = F.array(*[F.lit(w) for w in vocabulary]) if vocabulary else F.array().cast("array<string>")
        rows = sample.select("toxic", F.array_intersect("words", known).alias("words")).collect()
    finally:
        sample.unpersist()
    numbered = [(r["toxic"], np.array([vocabulary[w] for w in r["words"]], np.int64)) for r in rows]
    weights, bias = fit([x for t, x in numbered if t], [x for t, x in numbered if not t], len(vocabulary), prior)
    return Classifier({w: float(weights[i]) for w, i in vocabulary.items()}, bias)


def toxicity(text: Column | str, classifier: Classifier) -> Column:
    """The score of each text, 0 to 1; a null text scores like an empty one."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([classifier.score(t.as_py()) for t in batch], pa.float64())

    return score(text)
