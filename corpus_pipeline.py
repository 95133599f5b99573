"""From raw documents to training data: the stages in order, each writing its result for the next.

``STAGES`` names functions of ``(spark, docs, data_dir)``. All but the last return the columns of
``documents``; the last writes token-id files and lists what they hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from framelake.llm import decontamination, languages, mixing, near_duplicates, token_files
from framelake.session import scratch_location
from framelake.sources.tables import table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return languages.keep_identified(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.keep_clean(docs, table(spark, data_dir, "benchmark")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of small sources several times."""
    return mixing.mix(docs).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token-id files, and the place of every document in them."""
    return token_files.token_table(docs)


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result written as Parquet and read again."""
    docs = table(spark, data_dir, "documents")
    folder = scratch_location(spark, f"corpus-pipeline-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
