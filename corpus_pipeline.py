"""Prepares a document table for training: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import exact_dedup, near_dedup, packing, pii, quality
from carelake.llm.frames import stored, without
from carelake.llm.queries import trusted_documents


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    # stored before the filter, which would work out every rule a second time
    verdicts = stored(spark, quality.quality_rules(docs, trusted_documents(spark, data_dir)), "verdicts")
    return without(docs, verdicts.where("not kept"))


def exact_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by runs of five words."""
    return without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def privacy_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by placeholders."""
    return pii.redact_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces, their ids and their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, size=1024, with_ids=True)


STAGES = [
    ("quality rules", quality_stage),
    ("exact dedup", exact_stage),
    ("near dedup", near_stage),
    ("personal data", privacy_stage),
    ("best-fit packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``data_dir``, each result written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
