"""Prepare a corpus for training: from raw documents to packed sequences.

``STAGES`` are applied in order. Each takes the session, the documents that
the stage before it kept, and the folder with the other tables. All but the
last return documents with their columns; the last returns where each piece of
a document lies in the training sequences. Every stage's result is written to
the shared folder, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.llm import decontaminate, language, line_dedup, near_duplicates, packing
from linkfunnel.llm.jobs import tokenizer_path
from linkfunnel.llm.membership import own, without_keys
from linkfunnel.llm.storage import settled, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents teach."""
    return language.in_known_language(docs, F.lit(True))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line; all documents stay, with their new length."""
    cleaned = line_dedup.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(own(docs))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, linked from a similarity of 80 %."""
    build = lambda: near_duplicates.near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return without_keys(docs, settled("copies", build))


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = decontaminate.leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without_keys(docs, stored(leaks.select("doc_id").distinct(), "leaks"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("line_dedup", repeated_lines),
    ("near_duplicates", near_copies),
    ("decontamination", benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(name, partial(stage, spark, docs, sf_dir))
    return docs
