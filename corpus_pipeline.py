"""Preparing a corpus for training: what is kept, cleaned and turned into tokens, in order.

Each stage takes ``(spark, docs, source_dir)`` and works on all that its
predecessor kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm import benchmark_leaks, byte_pairs, near_copies, quality, secrets
from kelp.llm.texts import read_table
from kelp.sources.outputs import fresh_dir, materialize


#: Column with a number of each row's own, while a stage decides which rows to drop. Documents must not have it.
ROW = "_corpus_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with ``ROW``, stored so that every later read sees the same numbers."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered rows that are not among ``dropped``, without their numbers."""
    return rows.join(dropped.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rows = _numbered(docs)
    labels = read_table(spark, source_dir, "labels").join(rows.select("doc_id", ROW), "doc_id")
    return _without(rows, quality.classify(rows, labels, id_col=ROW).where("score < 0.5"))


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, by shingles of five words.

    It is the one with the smallest identifier; rows without one come last.
    """
    rows = _numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    copies = near_copies.near_copies(rows.select(order.alias("place"), "text"), id_col="place")
    return _without(rows, copies.where("not kept").select(f"place.{ROW}"))


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    rows = _numbered(docs)
    return _without(rows, benchmark_leaks.find_leaks(rows, read_table(spark, source_dir, "benchmark"), id_col=ROW))


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace each secret in the texts by ``[secret]``."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, with the vocabulary in ``TOKENIZER_DIR``."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.encode_texts(docs, rank_file).select("doc_id", "tokens")


STAGES = [
    ("quality", good_documents),
    ("near_copies", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
