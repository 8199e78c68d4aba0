"""Quality rules kept as a ledger of bits and measurements.

Every document is measured once and every rule is evaluated once.  The ledger
stores the measurements and one integer whose bit *i* is set when rule *i*
failed.  A policy is a named, versioned set of rules: applying one, changing
one or asking what a rule costs is bit arithmetic on the ledger, without
reading the texts again.

A null text measures like an empty one: no words, every count 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b"\t\n\x0b\x0c\r "
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower"]


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts
    words inside three-word windows that occur at least twice.
    """
    data = (text or "").encode()

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (
        len(words),
        len(text or "") - count(WHITE_SPACE),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        count(UPPER),
        count(LOWER),
    )


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measurements(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        rows = [measure(t.as_py()) for t in batch]
        columns = zip(*rows) if rows else [[]] * len(MEASURES)
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


@dataclass(frozen=True)
class Rule:
    """A named failure condition over the measurements; ``bit`` never changes
    once ledgers have been written with it."""

    bit: int
    name: str
    fails: Column | str


RULES = [
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 20 * n_words"),
    Rule(3, "repeated_lines", "n_lines >= 10 and 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "shouting", "n_upper > n_lower"),
    Rule(5, "word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]

# Versioned policies: a document is kept when none of the policy's rules failed.
POLICIES = {
    "base": ["few_words", "repeated_windows"],
    "v1": ["few_words", "repeated_windows", "symbols", "repeated_lines", "shouting", "word_length"],
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = {r.name: r.bit for r in RULES}
    return sum(1 << bits[name] for name in POLICIES[policy])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements, and ``failures``, the
    bit mask of failed rules."""
    measured = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("_m")).select(id_col, "_m.*")
    failures = F.lit(0).cast("bigint")
    for rule in RULES:
        failures = failures.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0).cast("bigint"))
    return measured.withColumn("failures", failures)


def passes(policy: str, failures: str = "failures") -> Column:
    """True where a ledger row breaks no rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and documents that
    fail through it alone (they would come back if the rule were dropped).

    The ledger is reduced to one row per distinct mask first.
    """
    mask = policy_mask(policy)
    masks = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("bigint")).alias("m")).count()
    rules = [r for r in RULES if mask >> r.bit & 1]
    per_rule = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("bigint").alias("bit")) for r in rules]))
    return (
        masks.select("m", "count", per_rule.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("m").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("m") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )
