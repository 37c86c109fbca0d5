"""Prepares a text corpus for training: quality rules, near duplicates, benchmark quotes, secrets, piece ids.

Every stage is a function of the session, the documents its predecessor kept and the folder of
tables.  ``run`` writes each result as Parquet below the shared folder and reads it again as the next
stage's documents, so a lost executor or a failed stage never repeats the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creditlake.llm import decontamination, near_duplicates, outliers, secrets, sentence_pieces
from creditlake.llm.texts import documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break a fixed rule or lie far from their language and source."""
    return outliers.keep_ordinary(docs)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its shingles."""
    return near_duplicates.keep_one_of_each(docs)


def benchmark_quotes(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that quote a benchmark item."""
    return decontamination.drop_quoting(docs, decontamination.benchmark(spark, tables_dir))


def masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets within the texts."""
    return secrets.mask_secrets(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the texts; the model lies in the folder named by TOKENIZER_DIR."""
    return sentence_pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_groups),
    ("benchmark decontamination", benchmark_quotes),
    ("secret scan", masked_secrets),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of the documents that every stage keeps."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
