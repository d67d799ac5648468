"""Approximate reports for a fast first look at very large data.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): a sketch
per group is a few kilobytes however many rows feed it, sketches of separate
slices combine with ``hll_union_agg``, and small groups are counted exactly
because the sketch keeps individual hashes until it fills. Quantiles use
``percentile_approx``, whose error is bounded by rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["institution_name", "data_provider"]

# Sketch size (log2 of buckets): 2^14 buckets give about 0.8% relative error,
# 2^16 about 0.4%.
CELL_SKETCH_LG_K = 14
SUMMARY_SKETCH_LG_K = 16


def counted(value: Column | str) -> Column:
    """The value as the sketches take it: they skip empty text, which is a value of its own here."""
    return F.concat(F.lit("v"), value)



def cell_sketches(facts: DataFrame, lg_k: int = CELL_SKETCH_LG_K) -> DataFrame:
    """Per cell: exact fact count and binary sketches of users and credentials."""
    return facts.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("connections_exact"),
        F.hll_sketch_agg(counted("user_id"), lg_k).alias("user_sketch"),
        F.hll_sketch_agg(counted("credential_id"), lg_k).alias("credential_sketch"),
    )


def merge_cell_sketches(sketches: DataFrame) -> DataFrame:
    """Combine cell sketches of several slices (for example days) into one row per cell."""
    return sketches.groupBy(*CELL).agg(
        F.sum("connections_exact").cast("long").alias("connections_exact"),
        F.hll_union_agg("user_sketch", True).alias("user_sketch"),
        F.hll_union_agg("credential_sketch", True).alias("credential_sketch"),
    )


def estimate_cells(sketches: DataFrame) -> DataFrame:
    """Turn cell sketches into estimates."""
    return sketches.select(
        *CELL,
        "connections_exact",
        F.hll_sketch_estimate("user_sketch").cast("double").alias("users_estimate"),
        F.hll_sketch_estimate("credential_sketch").cast("double").alias("credentials_estimate"),
    )


def approx_cell_users(facts: DataFrame) -> DataFrame:
    """Estimated distinct users and credentials per cell, with the exact fact count."""
    return estimate_cells(cell_sketches(facts))


def approx_hours_to_disconnect_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours to first drop, per provider."""
    dropped = facts.where(F.col("hrs_diff").isNotNull())
    q = F.percentile_approx("hrs_diff", [0.5, 0.9, 0.99], accuracy)
    out = dropped.groupBy("data_provider").agg(F.count(F.lit(1)).alias("drops"), q.alias("q"))
    return out.select(
        "data_provider",
        "drops",
        F.get(F.col("q"), 0).cast("long").alias("p50"),
        F.get(F.col("q"), 1).cast("long").alias("p90"),
        F.get(F.col("q"), 2).cast("long").alias("p99"),
    )


def approx_period_summary(facts: DataFrame, label: str = "August 2024", lg_k: int = SUMMARY_SKETCH_LG_K) -> DataFrame:
    """The period summary with sketched distinct counts; the success sum stays exact."""
    success_user = F.when(F.col("successful_connection") == 1, F.col("user_id"))
    out = facts.groupBy(F.lit(label).alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(counted("credential_id"), lg_k)).cast("double").alias("connections"),
        F.sum("successful_connection").cast("long").alias("successful_connections"),
        F.hll_sketch_estimate(F.hll_sketch_agg(counted("user_id"), lg_k)).cast("double").alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg(counted(success_user), lg_k)).cast("double").alias("successful_connection_users"),
    )
    return out


def approx_top_institutions(selected: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` institutions with the most attempts.

    Institutions form a fixed catalogue, so a hash aggregation keeps one
    counter per institution and combines map-side: one pass, bounded memory,
    and counts without error, which is tighter than any frequency sketch.
    """
    counts = (
        selected.where(F.col("institution_name").isNotNull())
        .groupBy("institution_name")
        .agg(F.count(F.lit(1)).alias("attempts_estimate"))
    )
    ordering = [F.col("attempts_estimate").desc(), F.col("institution_name").asc()]
    # A sort with a limit runs as a per-partition top-k merged once, so only
    # k rows ever meet in one task; the rank is then numbered over those k.
    top = counts.orderBy(*ordering).limit(k)
    return top.withColumn("top_rank", F.row_number().over(Window.orderBy(*ordering)))
