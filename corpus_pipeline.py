"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and applies one corpus operator. ``run`` writes what a
stage returns to the shared work folder and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import benchmark, packing, quality, simhash, templates
from halyard.llm.tables import stored


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with their length brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop template lines that recur across documents."""
    return _measured(templates.without_templates(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages, and drop documents that consist mostly of them."""
    return _measured(benchmark.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens; each piece carries its token ids."""
    return packing.packed_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
