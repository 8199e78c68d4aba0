"""Judge URLs by rules and by a list of blocked URLs.

The list is held as a blocked Bloom filter: the canonical URL's hash picks one
64-bit block and a few bits in it.  The filter has a fixed largest size, so it
can go to every task; URLs it lets through are certainly not listed, and only
the few possible hits are joined with the list itself, which removes the false
positives.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL = 16
BITS_SET = 5
# At most 2^20 blocks of 64 bits: 8 MB of filter, whatever the list's length.
MOST_BLOCKS = 1 << 20
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, LETTERS, LETTERS.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without a leading ``www.`` and path without a closing slash; null
    for a text that is no URL."""
    name = F.regexp_replace(host(url), r"^www\.", "")
    return F.when(name != "", F.concat(name, F.regexp_replace(path(url), "/+$", "")))


def matching_rule(host_col: Column, path_col: Column, rules: list[str]) -> Column:
    """The longest rule ``host/path`` that fits a URL, else null.

    A rule fits its host and every subdomain, for paths that begin with its own.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        on_host = (host_col == name) | host_col.endswith("." + name)
        fits.append(F.when(on_host & path_col.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _bits(key: Column) -> Column:
    """The bits that a key sets inside its block."""
    spread = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_SET):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return mask


def bloom_filter(keys: DataFrame, column: str, blocks: int) -> DataFrame:
    """One row per used block: ``block`` and its ``bits``."""
    placed = keys.select(F.pmod(F.xxhash64(column), F.lit(blocks)).alias("block"), _bits(F.col(column)).alias("mask"))
    return placed.groupBy("block").agg(F.bit_or("mask").alias("bits"))


def judge(pages: DataFrame, listed: DataFrame, rules: dict[str, str], url_col: str = "url", listed_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """A verdict for every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; a matching rule
    decides.  Without one, a page is blocked when its canonical URL is among
    those of ``listed``.  A null URL has an empty host and path and is allowed.
    """
    blocked = listed.select(canonical(F.col(listed_col)).alias("listed_url")).where("listed_url is not null").distinct()
    blocks = min(MOST_BLOCKS, blocked.count() * BITS_PER_URL // 64 + 1)
    bloom = bloom_filter(blocked, "listed_url", blocks)
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), host(url).alias("host"), path(url).alias("path"), canonical(url).alias("key"))
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    rows = rows.withColumn("rule", rule).withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    probed = rows.join(F.broadcast(bloom), "block", "left").withColumn("mask", _bits(F.col("key")))
    possible = F.coalesce(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"), F.lit(False)) & F.col("key").isNotNull()
    hits = probed.where(possible).join(blocked, F.col("key") == F.col("listed_url"), "left")
    hits = hits.withColumn("is_listed", F.col("listed_url").isNotNull())
    rest = probed.where(~possible).withColumn("is_listed", F.lit(False))
    columns = [id_col, "host", "path", "rule", "is_listed"]
    judged = rest.select(columns).unionByName(hits.select(columns))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("is_listed"), "block").otherwise("allow")))
