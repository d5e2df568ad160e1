"""The text operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    exact_dedup, lm_score, near_dedup, packing, pieces, pii, quality, secrets, toxicity, urls, whitening,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stands for its text; the largest id of equal texts stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir), keep="largest")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, data_dir), size=1024)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data_report(documents(spark, data_dir))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules on every document."""
    return quality.quality_rules(documents(spark, data_dir), trusted_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.secrets_report(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates, by runs of four words."""
    return near_dedup.near_duplicates(documents(spark, data_dir), shingle=4)


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that leaves out one fold of seven."""
    scores = lm_score.language_scores(documents(spark, data_dir), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold of three."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(3) != 1)
    scores = toxicity.toxicity_scores(docs, toxicity.trained_classifier(docs, labels))
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "flagged")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary, decoded again as a proof."""
    return pieces.encode_documents(documents(spark, data_dir))


#: Sites with rules of their own.
SITE_RULES = [
    urls.UrlRule("org/", "allow", site=True),
    urls.UrlRule("example.org/es/", "block", site=True),
    urls.UrlRule("example.org/en/1", "block", site=True),
    urls.UrlRule("com/fr/", "allow", site=True),
    urls.UrlRule("com/de/", "block", site=True),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be read, by the sites' rules and the list of unwanted pages."""
    return urls.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES + urls.UNWANTED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each."""
    vectors = whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), components=4)
    each = vectors.select("vec_id", "n", "deviation", "identity_error",
                          F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened",
                       "part.explained", "identity_error")
