"""From raw documents to token ids: language, near-duplicates, benchmark leaks, personal data, tokens.

Each stage takes what the one before has kept and returns the columns of `documents`; the last adds token ids. Between
stages the rows are written as Parquet under the session's checkpoint folder and read again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import pii
from ledgerflow.llm.bpe import Tokenizer
from ledgerflow.llm.decontaminate import benchmark_overlaps
from ledgerflow.llm.language import UNKNOWN, fit_languages, identify_languages
from ledgerflow.llm.sieve import sift
from ledgerflow.llm.simhash import near_duplicates
from ledgerflow.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and write it in `lang`; texts without letters go."""
    found = identify_languages(docs.select(*COLUMNS), fit_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: one with the smallest id, or without an id if none has any.

    Rows are told apart by a digest of all their columns, so a row without an id is not lost. Rows that are equal in every
    column share a digest; one of them stays. Only the digests of rows to drop or to thin out are stored, not the texts, and
    only rows that may be among them are moved.
    """
    content = F.to_json(F.struct("doc_id", "lang", "source", "n_chars", F.sha2("text", 256).alias("text")))
    rows = docs.select(*COLUMNS, F.unhex(F.sha2(content, 256)).alias("_row"))
    keyed = rows.select("text", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("_key"))
    found = near_duplicates(keyed, "_key", words=4, max_bits=4).select("_key._row", F.expr("_key <=> component_id").alias("first"))
    marked = materialize(found.groupBy("_row", "first").agg(F.count("*").alias("n")).where("n > 1 or not first"))
    single, listed = sift(rows, marked, "_row")
    listed = listed.dropDuplicates(["_row"]).join(marked.where("not first"), "_row", "left_anti")
    return single.unionByName(listed.select(*single.columns)).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item or a part of it. They are known by their text, as ids can be missing."""
    named = docs.withColumn("_text", F.sha2("text", 256))
    found = benchmark_overlaps(named.select(F.col("_text").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = materialize(found.select(F.col("doc_id").alias("_text")).distinct())
    clean, listed = sift(named, leaks, "_text")
    return clean.unionByName(listed.join(leaks, "_text", "left_anti").select(*clean.columns)).select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return docs.select(*COLUMNS).withColumn("text", pii.without_personal_data("text")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def with_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`."""
    coded = Tokenizer(spark).encode_rows(docs.select(*COLUMNS))
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/corpus-{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
