"""The corpus operators applied to whole tables, each as a function of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.alignment import align_tokens
from ledgerflow.llm.bpe import Tokenizer
from ledgerflow.llm.decontaminate import benchmark_overlaps
from ledgerflow.llm.filter_audit import audit_filters
from ledgerflow.llm.jaccard import shingle_groups
from ledgerflow.llm.language import fit_languages, identify_languages
from ledgerflow.llm.nearest import nearest
from ledgerflow.llm.pii import KINDS, personal_data
from ledgerflow.llm.quality import rank_quality
from ledgerflow.llm.simhash import near_duplicates
from ledgerflow.llm.substrings import without_repeats
from ledgerflow.llm.toxicity import score_toxicity

AT_CUT = 0.3  # scores from here on predict label 1


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id: one fold is held out, so that accuracy can be measured."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _classified(docs: DataFrame, scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= AT_CUT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    docs, held_out = _table(spark, sf_dir, "documents"), _fold(5) == 0
    labels = _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _classified(docs, rank_quality(docs, labels, AT_CUT), held_out)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three of four folds of the labels."""
    docs, held_out = _table(spark, sf_dir, "documents"), _fold(4) == 2
    labels = _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _classified(docs, score_toxicity(docs, labels, AT_CUT), held_out)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document, learned from two of three folds."""
    docs, held_out = _table(spark, sf_dir, "documents"), _fold(3) == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: four-word shingles, four differing bits."""
    found = near_duplicates(_table(spark, sf_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    coder = Tokenizer(spark, tokenizer)
    # Spark would run an encoding column a second time inside the decoding one, so the rows are encoded first.
    coded = coder.encode_rows(_table(spark, sf_dir, "documents").select("doc_id", "text"), ids="ids").drop("text")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(coder.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of what the patterns found, and all spans."""
    found = _table(spark, sf_dir, "documents").select("doc_id", personal_data("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.base & (s.kind == kind))).cast("long").alias(f"n_{kind}")

    base = F.sha2(listed(F.filter("found", lambda s: s.base)).cast("binary"), 256)
    return found.select("doc_id", *map(count, KINDS), base.alias("base_sha256"), listed(F.col("found")).alias("spans"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents repeat benchmark items."""
    return benchmark_overlaps(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), top=20)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once all 50-byte strings of earlier documents are removed."""
    found = without_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def shingle_set_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 80 percent."""
    return shingle_groups(_table(spark, sf_dir, "documents"), words=5, percent=80)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove at every step of every order, by source."""
    return audit_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_tokens(_table(spark, sf_dir, "documents"))
