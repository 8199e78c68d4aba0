"""Find credentials in texts and drop the false positives with a random forest.

Any long run of letters and digits is a candidate.  A forest judges it by its
length, how often it changes between kinds of characters, how much of it is
dictionary words, path characters around it, and the words beside it.  The
forest learns from labelled findings; :func:`evident_findings` makes some from
the texts themselves where nobody has reviewed any.  Some of these are learned
without the name beside them, so that keys are found where no name is.

The trained trees are applied as one SQL expression to the candidates inside
each row, so scanning is a single pass that moves no text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.llm.saved import saved

VALUE = r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
# What an address or path is made of, up to its parameters.
PART = r"""[^"'=&?,;]"""
# A value with all that stands between it and the one before, and what follows it.
# What an equals sign assigns to is the name of a value and none itself.
RUN = rf"""(?s)(.*?)(?<![A-Za-z0-9+/_-])({VALUE}+)(?!=["']?[A-Za-z0-9])(?=({PART}*))"""
CREDENTIAL_NAME = r"(?i)(token|secret(?!ar)|passw|api.?key|credential|private|auth(?!or(?!i[sz])))"
# A name without its value yet, at most one word back.
NAME_WAITS = CREDENTIAL_NAME + r"""[\w-]*["'\\)\]]*[:=]*>?(\s\S+)?$"""
# A value of any kind behind a credential's name: in the same word, or at the
# start of one (marked by a space) that follows the name.  Quoted values reach to
# the closing quote.  Addresses and assignments hold values of their own.
NAMED = (
    rf"""(?s)((?:^\x20[:=>]*|{CREDENTIAL_NAME.replace("(token", "(?:token")}[\w-]*["'\\\]]*[:=]+>?)["'\\(\[{{<]*)"""
    r"""(?![A-Za-z+]{2,12}://|[\w.-]+=["']?[A-Za-z0-9])(?=[^"'\s]*[A-Za-z0-9])"""
    r"""((?<=")[^"]*[^"\\](?=\\?")|(?<=')[^']*[^'\\](?=\\?')|[^"'\s&,;<>(){}\[\]]*[^"'\s&,;<>(){}\[\].:\\])"""
)
# Keys whose issuers give them a form of their own.
KEY_FORMAT = (
    r"^(AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|glpat-[0-9A-Za-z_-]{20}|AIza[0-9A-Za-z_-]{35}"
    r"|[sr]k_(live|test)_[0-9A-Za-z]{24,}|xox[abp]-[0-9A-Za-z-]{20,}|npm_[0-9A-Za-z]{36})$"
)
# Word parts that identifiers and file names are made of, besides the common
# words of the texts.
DICTIONARY = (
    "access account admin app archive article backup base blog build cache case client code config content copy count "
    "data date day default demo document download draft event example file final first form group home html image "
    "index info item key last list local log mail main manual master member message model month name network new news "
    "note number old order page part path photo post product profile project public record release report request "
    "result sample script section server service session site source stage start state story summary system table "
    "task template test text thread time title topic type update upload user value version video view week year"
).split()
FEATURES = ["length", "changes", "dictionary", "path", "named", "digits", "assigned"]
TRAINING_FINDINGS = 20_000
# The most texts that findings are looked for in: of those with a credential's
# name or a known kind of key, and of the others.
TRAINING_TEXTS = 20_000
COMMON_WORDS = 400
# Keys of this length and more are learned without their names too.
BARE_LENGTH = 20
# The most negative findings for each positive one in training.
NEGATIVES_EACH = 3
TREES = 15


@dataclass(frozen=True)
class Scanner:
    """A dictionary, and the forest's share of votes for a candidate ``c`` as SQL."""

    dictionary: list[str]
    votes: str


def _candidates(words: Column, near_names: Column, dictionary: list[str]) -> Column:
    """An array of the candidates among a text's words: ``value``, the number of
    the ``word`` that holds it, and its features.

    A word without white space can be a whole address or file, so every run in
    it is a candidate, judged by what stands next to that run.  Behind a
    credential's name, values of any length and kind are candidates too;
    ``near_names`` has the words of texts that hold such a name.
    """
    long = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda c: c["w"].rlike(VALUE))

    def before(i: Column) -> Column:
        start = F.greatest(i - 1, F.lit(1))
        return F.array_join(F.slice(words, start, i + 1 - start), " ")

    def behind_name(w: Column, i: Column) -> Column:
        text = F.when(before(i).rlike(NAME_WAITS), F.concat(F.lit(" "), w)).when(w.rlike(CREDENTIAL_NAME), w)
        return F.struct(i.alias("i"), text.alias("w"))

    def values(c: Column) -> Column:
        runs = F.arrays_zip(*[F.regexp_extract_all(c["w"], F.lit(NAMED), F.lit(group)) for group in (1, 2)])
        return F.struct(c["i"].alias("i"), before(c["i"]).alias("beside"), runs.alias("runs"))

    def place_named(c: Column) -> Column:
        def one(run: Column) -> Column:
            near = F.concat(c["beside"], run["0"])
            return F.struct(c["i"].alias("i"), F.lit("").alias("before"), run["1"].alias("value"), F.lit("").alias("after"), near.alias("near"))

        # Long runs are candidates already.
        return F.transform(F.filter(c["runs"], lambda run: ~run["1"].rlike(f"^{VALUE}$")), one)

    def cut(c: Column) -> Column:
        beside = before(c["i"])
        runs = F.arrays_zip(*[F.regexp_extract_all(c["w"], F.lit(RUN), F.lit(group)) for group in (1, 2, 3)])
        return F.struct(c["i"].alias("i"), F.concat(beside, F.lit(" ")).alias("beside"), runs.alias("runs"))

    def place(c: Column) -> Column:
        def one(run: Column, j: Column) -> Column:
            last = F.get(c["runs"], j - 1)
            # Without a name of its own, a run continues the list the last one is in.
            earlier = F.when(run["0"].rlike("[A-Za-z]"), last["1"]).otherwise(F.concat(last["0"], last["1"]))
            near = F.concat(F.when(j == 0, c["beside"]).otherwise(earlier), run["0"])
            return F.struct(c["i"].alias("i"), run["0"].alias("before"), run["1"].alias("value"), run["2"].alias("after"), near.alias("near"))

        return F.transform(c["runs"], one)

    def describe(c: Column) -> Column:
        value = c["value"]
        size = F.length(value)
        kinds = F.regexp_count(value, F.lit("[0-9]+|[a-z]+|[A-Z]+|[^0-9A-Za-z]+"))
        unknown = F.length(F.regexp_replace(F.lower(value), "|".join(dictionary), ""))
        # A colon right before a value gives it a name and is no part of a path.
        lead = F.regexp_extract(c["before"], f"({PART}*?):?$", 1)
        features = [
            size,
            kinds / size,
            1 - unknown / size,
            F.regexp_count(F.concat(lead, value, c["after"]), F.lit(r"[/\\.@:]")),
            c["near"].rlike(CREDENTIAL_NAME).cast("int"),
            F.regexp_count(value, F.lit("[0-9]")) / size,
            c["near"].rlike(r"""[:=]>?[\s"'\\(\[{<]*$""").cast("int"),
        ]
        return F.struct(value.alias("value"), c["i"].alias("word"), *[f.cast("double").alias(n) for f, n in zip(features, FEATURES)])

    named = F.filter(F.transform(near_names, behind_name), lambda c: c["w"].isNotNull())
    # Values with punctuation come first, so that they are replaced before the runs inside them.
    found = F.concat(F.flatten(F.transform(F.transform(named, values), place_named)), F.flatten(F.transform(F.transform(long, cut), place)))
    return F.transform(found, describe)


def with_candidates(docs: DataFrame, text_col: str, out: str, dictionary: list[str] = DICTIONARY) -> DataFrame:
    """Add the candidates of each text; null and empty texts have none.

    Explode them with ``explode_outer``: Spark moves the test for empty arrays
    that comes with ``explode`` below the column, and finds all candidates again.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+")
    # A column of its own, so that neighbours are looked up without splitting again.
    own = "_words" + "_" * sum(c.lower().startswith("_words") for c in docs.columns)
    while own in (c.lower() for c in docs.columns):
        own += "_"
    split = docs.withColumn(own, words)
    # "api" and "key" may stand on two lines.
    holds_name = F.col(text_col).rlike(CREDENTIAL_NAME.replace("api.?key", "api"))
    near_names = F.when(holds_name, F.col(own)).otherwise(F.array().cast("array<string>"))
    return split.withColumn(out, _candidates(F.col(own), near_names, dictionary)).drop(own)


def evident_findings(found: DataFrame) -> DataFrame:
    """Label the candidates whose surroundings leave no doubt.

    A mixed value beside a credential's name is one, and so is a key of a known
    format; digits alone, values made of dictionary words, and parts of
    addresses and paths are none.  All other candidates stay unlabelled.
    """
    random = (F.col("changes") > 0.2) & (F.col("dictionary") < 0.4)
    none = (F.col("digits") == 1) | (F.col("dictionary") >= 0.6) | ((F.col("path") > 0) & (F.col("named") == 0))
    label = F.when(none, 0.0).when(random & (F.col("named") == 1), 1.0)
    # Short values and those without digits may be plain words.
    mixed = ((F.col("digits") > 0) & (F.col("changes") > 0.2)) | (F.col("changes") > 0.5) | (F.col("length") >= 16)
    chosen = (F.col("assigned") == 1) & (F.col("length") >= 8) & (F.col("dictionary") < 0.4) & mixed
    plain = (F.col("digits") == 0) & ((F.col("assigned") == 0) | ((F.col("length") < 12) & (F.col("changes") <= 0.5)))
    other = F.when(none | plain, 0.0).when(chosen, 1.0)
    label = F.when(F.col("value").rlike(KEY_FORMAT), 1.0).when(F.col("value").rlike(f"^{VALUE}$"), label).otherwise(other)
    return found.withColumn("label", label).where("label is not null")


def _expression(lines: list[str]) -> str:
    """A printed tree as nested SQL conditions; takes its lines from the front."""
    line = lines.pop(0)
    if line.startswith("Predict"):
        return line.split()[1]
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _expression(lines)
    lines.pop(0)
    return f"if(c.{FEATURES[int(feature)]} <= {limit}D, {below}, {_expression(lines)})"


def train(findings: DataFrame, seed: int = 0) -> str:
    """Fit a forest on labelled findings (features and ``label``) and return the
    share of trees that call a candidate ``c`` a secret, as SQL.

    Equal findings count once.  At most about ``TRAINING_FINDINGS`` of each
    label are used, drawn by a hash, and rare positive ones are repeated, so
    that the trees see them however many others there are.  Without a positive
    finding nothing is ever called a secret.
    """
    findings = saved(findings.select("value", "label", *FEATURES).distinct(), "findings")
    found = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    if not found.get(1.0):
        return "0.0D"
    share = F.coalesce(*[F.when(F.col("label") == k, min(1.0, TRAINING_FINDINGS / n)) for k, n in found.items()])
    sample = findings.where(F.pmod(F.xxhash64("value", *FEATURES), F.lit(1 << 30)) < share * (1 << 30))
    others, own = (min(found.get(k, 0), TRAINING_FINDINGS) for k in (0.0, 1.0))
    times = F.when(F.col("label") == 1, max(1, others // (NEGATIVES_EACH * own))).otherwise(1)
    sample = sample.withColumn("_times", F.explode(F.sequence(F.lit(1), times)))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=4, seed=seed).fit(rows.select("features", "label"))
    trees = [t.strip().splitlines() for t in re.split(r"\n\s*Tree \d+ \(.*\):\n", forest.toDebugString)[1:]]
    votes = [_expression([line.strip() for line in tree]) for tree in trees]
    return "(" + " + ".join(votes) + f") / {len(votes)}D"


def common_words(texts: DataFrame, text_col: str) -> list[str]:
    """The words of four letters or more that most of the texts hold."""
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), "[^a-z]+"))
    # Words that could be hexadecimal digits are no sign of a word.
    held = texts.select(F.explode_outer(words).alias("word")).where(r"word rlike '^[a-z]{4,}$' and word rlike '[g-z]'")
    counted = held.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(COMMON_WORDS)
    return [r["word"] for r in counted.collect()]


def learn(docs: DataFrame, text_col: str = "text") -> Scanner:
    """Train on the evident findings of a sample of the texts.

    The sample has at most about ``TRAINING_TEXTS`` different texts that hold a
    credential's name or a known kind of key, and as many others.
    """
    text = F.col(text_col)
    likely = text.rlike(CREDENTIAL_NAME.replace("api.?key", "api")) | text.rlike(KEY_FORMAT.strip("^$"))
    texts = docs.where(text.isNotNull()).select(text.alias("text"), likely.alias("likely"), F.xxhash64(text).alias("h"))
    sizes = {r["likely"]: r["n"] for r in texts.groupBy("likely").agg(F.approx_count_distinct("h").alias("n")).collect()}
    share = F.coalesce(*[F.when(F.col("likely") == k, min(1.0, TRAINING_TEXTS / n)) for k, n in sizes.items()], F.lit(0.0))
    chosen = texts.where(F.pmod(F.xxhash64("h"), F.lit(1 << 30)) < share * (1 << 30)).select("text").distinct()
    sample = saved(chosen, "training_texts")
    dictionary = sorted({*DICTIONARY, *common_words(sample, "text")}, key=lambda w: (-len(w), w))
    found = with_candidates(sample, "text", "found", dictionary).select(F.explode_outer("found").alias("c")).where("c is not null")
    findings = saved(evident_findings(found.select("c.*")), "evident_findings")
    # Credentials of the same kind can have other lengths than those the texts
    # happen to hold, or stand without a name.
    certain = findings.where("label = 1")
    shorter = certain.where("length > 16").withColumn("length", 8.0 + F.pmod(F.xxhash64("value"), F.lit(8)))
    bare = certain.where(f"length >= {BARE_LENGTH} and digits > 0 and changes > 0.2 and dictionary < 0.4")
    length = F.lit(float(BARE_LENGTH)) + F.pmod(F.xxhash64("value", F.lit("bare")), F.lit(2 * BARE_LENGTH + 1))
    bare = bare.withColumns({"length": length, "named": F.lit(0.0), "assigned": F.lit(0.0), "path": F.lit(0.0)})
    votes = train(findings.unionByName(shorter.where("named = 1")).unionByName(bare))
    # A key of a known format needs no vote.
    return Scanner(dictionary, f"if(c.value rlike r'{KEY_FORMAT}', 1.0D, {votes})")


def with_secrets(docs: DataFrame, scanner: Scanner, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add an array of the secrets in each text: ``value``, ``word``, ``score``.

    A column named ``out`` is replaced.
    """
    found = with_candidates(docs, text_col, out, scanner.dictionary)
    scored = F.expr(f"transform(`{out}`, c -> named_struct('value', c.value, 'word', c.word, 'score', {scanner.votes}))")
    return found.withColumn(out, F.filter(scored, lambda c: c["score"] >= 0.5))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found value replaced; short values only where they
    stand by themselves, not inside longer words."""
    plain = mark.replace("\\", r"\\").replace("$", r"\$")

    def replaced(t: Column, s: Column) -> Column:
        quoted = F.replace(s["value"], F.lit(r"\E"), F.lit(r"\E\\E\Q"))
        alone = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), quoted, F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(F.length(s["value"]) >= 16, F.replace(t, s["value"], F.lit(mark))).otherwise(F.regexp_replace(t, alone, F.lit(plain)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, text, replaced)).otherwise(text)
