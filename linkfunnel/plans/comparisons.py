"""Reports that compare fairly: over time, between months and between data providers.

All of them reduce the facts to one row per cell or per provider and hour
first. What follows runs over those rows, whose number is fixed by the
institution catalogue and the period watched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.functions.time import whole_hours
from linkfunnel.plans.reports import CELL, cell_metrics


def connection_survival(facts: DataFrame, observed_until: datetime = datetime(2024, 10, 1)) -> DataFrame:
    """Estimated share of connections that outlast each hour, per data provider (Kaplan-Meier).

    A connection without a drop before ``observed_until`` only counts as at
    risk for the hours it could be watched, so recent ones are no successes.
    One row per hour in which a provider's connections dropped.
    """
    end = F.lit(observed_until).cast("timestamp_ntz")
    seen = F.coalesce(F.col("disconnected_at") < end, F.lit(False))
    length = F.when(seen, F.col("hrs_diff")).otherwise(whole_hours(F.col("created_at"), end)).alias("hours")
    ended = facts.where(F.col("created_at") < end).groupBy("data_provider", length)
    counts = ended.agg(F.count_if(seen).alias("drops"), F.count("*").alias("n"))
    hours = Window.partitionBy("data_provider").orderBy("hours")
    at_risk = F.sum("n").over(hours.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    outlasts = F.product(1 - F.col("drops") / F.col("at_risk")).over(hours.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = counts.withColumn("at_risk", at_risk).withColumn("still_connected", outlasts)
    return found.where("drops > 0").select("data_provider", "hours", "drops", "at_risk", "still_connected")


def fcs_change_drivers(facts: DataFrame, from_month: str = "2024-08", to_month: str = "2024-09") -> DataFrame:
    """Split the change in success between two months into effects of each institution and provider cell.

    ``rate_effect``: the cell's own success changed. ``mix_effect``: a cell
    better or worse than the whole gained or lost weight. All effects add up to
    the change; a cell seen in one month only keeps its rate in the other.
    Without facts in both months there are no rows.
    """
    month = F.date_format("created_at", "yyyy-MM")
    chosen = facts.select(*CELL, month.alias("month"), "successful_connection").where(F.col("month").isin(from_month, to_month))

    def per_month(value: Column, name: str) -> list[Column]:
        return [F.sum(F.when(F.col("month") == m, value).otherwise(0)).alias(f"{name}_{side}") for side, m in (("from", from_month), ("to", to_month))]

    cells = chosen.groupBy(*CELL).agg(*per_month(F.lit(1), "connections"), *per_month(F.col("successful_connection"), "successes"))
    everything = Window.partitionBy()
    total, won = ({side: F.sum(f"{name}_{side}").over(everything) for side in ("from", "to")} for name in ("connections", "successes"))
    cells = cells.select("*", *(total[s].alias(f"total_{s}") for s in total), *(won[s].alias(f"won_{s}") for s in won))
    cells = cells.where("total_from > 0 and total_to > 0")
    share = {side: F.col(f"connections_{side}") / F.col(f"total_{side}") for side in ("from", "to")}
    overall = {side: F.col(f"won_{side}") / F.col(f"total_{side}") for side in ("from", "to")}
    own = {side: F.try_divide(f"successes_{side}", f"connections_{side}") for side in ("from", "to")}
    rate = {"from": F.coalesce(own["from"], own["to"]), "to": F.coalesce(own["to"], own["from"])}
    middle = lambda pair: (pair["from"] + pair["to"]) / 2
    return cells.select(
        *CELL,
        "connections_from",
        "connections_to",
        ((rate["to"] - rate["from"]) * middle(share)).alias("rate_effect"),
        ((share["to"] - share["from"]) * (middle(rate) - middle(overall))).alias("mix_effect"),
    )


def provider_head_to_head(facts: DataFrame) -> DataFrame:
    """The difference in success between each two providers at the institutions that both serve.

    Each common institution weighs ``a * b / (a + b)`` by the two providers'
    connections there, so one that hardly uses one of them hardly counts, and
    institutions with a single provider don't count at all.
    """
    cells = cell_metrics(facts).where("institution_name is not null and data_provider is not null and connections > 0")
    cells = cells.select("institution_name", "data_provider", "connections", F.col("first_connection_success").alias("fcs"))
    sides = [cells.select("institution_name", *(F.col(c).alias(f"{c}_{side}") for c in cells.columns[1:])) for side in "ab"]
    a, b = F.col("connections_a"), F.col("connections_b")
    weight = a * b / (a + b)
    # An institution has a handful of providers, so the join makes a few rows for each.
    pairs = sides[0].join(sides[1], "institution_name").where("data_provider_a < data_provider_b")
    return pairs.groupBy(F.col("data_provider_a").alias("provider_a"), F.col("data_provider_b").alias("provider_b")).agg(
        F.count("*").alias("institutions"),
        F.sum(a).alias("connections_a"),
        F.sum(b).alias("connections_b"),
        (F.sum(weight * (F.col("fcs_a") - F.col("fcs_b"))) / F.sum(weight)).alias("fcs_difference"),
    )
