"""The operators applied to whole tables of a data folder.

Each function takes a session and the folder and returns a lazy DataFrame with
one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm import byte_bpe, language_id, line_dedup, ngram_join, quality_rules, secrets, source_mix, toxicity
from msgflow.llm import search, token_alignment, url_filter
from msgflow.llm import token_counts as counts

# Which parts of the web are let through or kept out, whatever the list says.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Host names that advertise gambling, pills, adult content, tracking or spam.
ADVERTISING = r"(^|\.)(casino|cheap|free|adult|spam|ads)-"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2,048 tokens."""
    return counts.token_counts(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = F.col("ids")
    return byte_bpe.encode_documents(documents(spark, data_dir), ranks).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def quality_ledger(spark: SparkSession, data_dir: str, policy: str = "v1") -> DataFrame:
    """The quality ledger of all documents with the verdict of a policy."""
    rows = quality_rules.ledger(documents(spark, data_dir))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes(policy).alias("kept"),
        "failures",
    )


def fold(id_col: str, folds: int):
    """The part of the data a document belongs to, from the CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; fold 2 of 4 is never learned from."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    if docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()).isEmpty():
        # Nothing to learn from: every language is unknown.
        wordless = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        unknown = F.lit(language_id.UNKNOWN).alias("lang_pred")
        return docs.select("doc_id", held_out.alias("held_out"), unknown, F.lit(0.0).alias("score"), wordless.alias("rejected"))
    models = language_id.train(docs.where(~held_out), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify("text", models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; fold 0 of 5 is never learned from."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    classifier = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    text = F.col("text")
    mixed = source_mix.mix(documents(spark, data_dir), source_mix.word_count(text), source_mix.cleanness(text))
    return mixed.withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.link_documents(documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its pieces."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_documents(documents(spark, data_dir), *files)[0]


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to others, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page: by the rules, else blocked if it is
    on the list of all URLs seen on advertising hosts."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    listed = pages.where(url_filter.host(F.col("url")).rlike(ADVERTISING)).select("url")
    return url_filter.judge(pages, listed, URL_RULES)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential found: the document, the number of the word that holds
    it, the value and the share of trees that call it a secret."""
    docs = documents(spark, data_dir)
    found = secrets.with_secrets(docs.select("doc_id", "text"), secrets.learn(docs))
    each = found.select("doc_id", F.explode_outer("secrets").alias("s")).where("s is not null")
    return each.select("doc_id", "s.word", "s.value", "s.score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in all documents for every twentieth document, taken
    whole as a query."""
    docs = documents(spark, data_dir)
    return search.search(docs, docs.where("doc_id % 20 = 0"))
