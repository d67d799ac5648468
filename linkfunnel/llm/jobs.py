"""One runnable job per corpus operator, over the folder that holds the tables.

Each job applies its operator to the whole ``documents`` table and reduces the
operator's output to one row of figures per document (or piece, or match).
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.llm import (
    decontaminate,
    filter_audit,
    language,
    licenses,
    line_dedup,
    manifest,
    near_duplicates,
    packing,
    personal_data,
    quality,
    records,
    repetition,
    scoring,
)
from linkfunnel.llm.storage import new_folder


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer file that the jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(parts: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition figures and the verdict on every document."""
    return repetition.repetition_rules(documents(spark, sf_dir))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicates(documents(spark, sf_dir))


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as binary token records, read the files back and sum up each record."""
    folder = new_folder(spark, "token-records")
    files = records.write_records(documents(spark, sf_dir), folder, tokenizer_path())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [value.as_buffer() for value in batch.column("ids")]
            columns = [pa.array([f(x) for x in ids], pa.int64()) for f in (lambda x: len(x) // 4, zlib.crc32)]
            names = ["doc_id", "start", "n_tokens", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), *columns], names)

    return records.read_records(files, folder).mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's pieces lie in training sequences of 2048 tokens."""
    return packing.pack(documents(spark, sf_dir), tokenizer_path())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three of four folds."""
    docs = documents(spark, sf_dir)
    return language.identify(docs, fold(4) != 2).withColumn("held_out", fold(4) == 2)


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's log probability, learned from six of seven folds."""
    return scoring.score(documents(spark, sf_dir), fold(7) != 2)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the item."""
    return decontaminate.leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line."""
    return line_dedup.without_repeated_lines(documents(spark, sf_dir))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, with a checksum of the spans that the checked patterns find."""
    found = personal_data.find(documents(spark, sf_dir))
    return found.withColumn("base_sha256", F.sha2("base", 256)).drop("base")


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that state a known license."""
    return licenses.scan(documents(spark, sf_dir))


def tamper_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document against the manifest of the corpus, after a third of the texts were put in lower case."""
    docs = documents(spark, sf_dir)
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(fold(3) == 0, manifest.row_digest(*values, lowered)).alias("changed")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", manifest.row_digest(*values, F.col("text")).alias("leaf"), changed)
    tree = manifest.build(rows, "lang", ["doc_id"], "leaf")
    found = manifest.proofs(tree, tree.leaves, ["doc_id", "changed"]).withColumnRenamed("digest", "leaf")
    folded_root = manifest.folded(F.col("path"), F.coalesce("changed", "leaf"))
    proof = F.sha2(manifest.siblings(F.col("path")), 256)
    checked = found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded_root.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five text filters removes, in every order of them, per language."""
    failed = filter_audit.failures(documents(spark, sf_dir))
    counts = filter_audit.combinations(failed, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return filter_audit.interactions(counts)


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance of being good, learned from the labels of four of five folds."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.score(documents(spark, sf_dir), labels, fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
