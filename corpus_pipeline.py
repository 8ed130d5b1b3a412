"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  All but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.contamination import drop_leaks
from carelake.llm.language_id import drop_unknown_languages
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.packing import pack, piece_checksums, read_vocabulary
from carelake.llm.secret_scan import mask_secrets
from carelake.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that resemble none of the corpus's languages."""
    return drop_unknown_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return piece_checksums(pack(docs, read_vocabulary()))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("contamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored in the shared folder and read again."""
    base = scratch_path(spark, "corpus")
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = os.path.join(base, name)
        stage(spark, rows, folder).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
