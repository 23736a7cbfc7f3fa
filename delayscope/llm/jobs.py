"""Training-data jobs over stored tables, one ``(spark, folder)`` function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from delayscope.llm.contamination import contamination_report
from delayscope.llm.divergence import source_divergence
from delayscope.llm.html_text import page_texts
from delayscope.llm.line_dedup import dedup_lines
from delayscope.llm.near_dup import near_duplicate_groups
from delayscope.llm.packing import packed_sequences
from delayscope.llm.passages import repeated_passages
from delayscope.llm.quality import quality_report
from delayscope.llm.shards import shard_documents
from delayscope.llm.token_count import token_counts
from delayscope.llm.toxicity import toxicity_report


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return shard_documents(_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    return page_texts(_table(spark, folder, "pages"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packed_sequences(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return contamination_report(_table(spark, folder, "documents"),
                                _table(spark, folder, "benchmark"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_lines(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts by the SentencePiece model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(_table(spark, folder, "documents"), model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_passages(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    return source_divergence(_table(spark, folder, "documents"))
