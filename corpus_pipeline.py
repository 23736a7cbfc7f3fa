"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``, and works on the documents that the stage before
it kept. ``run`` applies them all and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.config import work_dir
from delayscope.llm.contamination import clean_documents
from delayscope.llm.line_dedup import documents_with_new_lines
from delayscope.llm.near_dup import one_of_each_group
from delayscope.llm.packing import packed_sequences
from delayscope.llm.quality import good_documents


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike trusted text."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated runs of lines out of all but the first document that has them."""
    return documents_with_new_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{stored}/{name}")
        docs = spark.read.parquet(f"{stored}/{name}")
    return docs
