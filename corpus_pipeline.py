"""Turn a table of documents into token ids for training.

Each stage takes the documents the one before it kept and returns them with the
same columns; the last returns token ids.  Stages are written as Parquet
between each other, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm import byte_bpe, language_id, ngram_join, secrets, source_mix
from msgflow.llm.queries import documents, tokenizer_file
from msgflow.llm.saved import saved


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or unlike every language that the
    labelled documents show."""
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    models = language_id.train(docs, "doc_id", "text", "lang")
    return docs.where(~language_id.identify("text", models)["rejected"])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without an id stay.  Rows that share an id are told apart by
    their texts, and of rows that share both one stays.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text")))
    keyed = docs.withColumn("_row", row)
    linked = saved(ngram_join.link_documents(keyed, "_row").where("_row is not null"), "linked")
    dropped = linked.where("_row <> component_id").select("_row").distinct()
    repeated = linked.where("_row = component_id and n_shingles > 0").groupBy("_row").count().where("count > 1").select("_row")
    kept = keyed.join(dropped.unionByName(repeated), "_row", "left_anti")
    once = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.unionByName(once).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    found = secrets.with_secrets(docs, secrets.learn(docs), out="_secrets")
    return found.withColumn("text", secrets.redacted(F.col("text"), F.col("_secrets"))).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    text = F.col("text")
    taken = source_mix.mix(docs, source_mix.word_count(text), source_mix.cleanness(text))
    times = taken.where("taken > 0").groupBy("id").agg(F.max(F.expr("cast(taken / size as int)")).alias("_times"))
    rows = docs.join(times, docs["doc_id"].eqNullSafe(times["id"]))
    return rows.withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each),
    ("secret scan", without_secrets),
    ("source mix", mixed),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
