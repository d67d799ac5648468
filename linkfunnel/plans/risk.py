"""The chance that a new connection drops within its first day.

A logistic regression over what is known when a connection is created: the
institution, the data provider, both together, the client platform, the
weekday and the hour. Names are hashed into a sparse vector, so the catalogue
may grow, and the penalty on weights keeps rare institutions near the average.
Connections from a day on are held out: the model never sees them, nor any
drop after that day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.flags import ratio

HELD_FROM = datetime(2024, 8, 25)
OBSERVED_UNTIL = datetime(2024, 10, 1)
# A quick drop is one within 24 whole hours, so after 25 hours it is known whether there was one.
DECIDED = "INTERVAL 25 HOURS"
KNOWN = ["institution", "provider", "cell", "platform", "weekday", "hour"]


def split_facts(facts: DataFrame, held_from: datetime = HELD_FROM, observed_until: datetime = OBSERVED_UNTIL) -> tuple[DataFrame, DataFrame]:
    """Training facts, whose first day was over at ``held_from``, and held-out facts, created from then on.

    Held-out facts whose first day isn't over at ``observed_until`` are left out.
    """
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (held_from, observed_until))
    over = F.col("created_at") + F.expr(DECIDED)
    return facts.where(over <= start), facts.where((F.col("created_at") >= start) & (over <= end))


def with_known(facts: DataFrame) -> DataFrame:
    """Add the features, all known at the time of creation, and the label ``dropped``."""
    institution = F.coalesce(F.trim(F.lower("institution_name")), F.lit("-"))
    provider = F.coalesce(F.trim(F.lower("data_provider")), F.lit("-"))
    return facts.select(
        "credential_id",
        "created_at",
        "institution_name",
        "data_provider",
        "source",
        institution.alias("institution"),
        provider.alias("provider"),
        F.concat_ws("|", institution, provider).alias("cell"),
        F.coalesce("source", F.lit("-")).alias("platform"),
        F.dayofweek("created_at").cast("string").alias("weekday"),
        F.hour("created_at").cast("string").alias("hour"),
        (1 - F.col("successful_connection")).cast("double").alias("dropped"),
    )


def quick_disconnect_risk(
    facts: DataFrame, held_from: datetime = HELD_FROM, observed_until: datetime = OBSERVED_UNTIL, penalty: float = 0.0003, width: int = 1 << 16
) -> DataFrame:
    """Learn from the earlier facts and return the later ones with their ``risk``.

    ``provider_rate`` is the plain share of quick drops among the provider's
    earlier connections, to compare with, and ``dropped`` is what happened.
    Raises ValueError when the earlier facts hold no quick drop or nothing else.
    """
    past, later = (with_known(part) for part in split_facts(facts, held_from, observed_until))
    seen = past.agg(F.min("dropped"), F.max("dropped")).first()
    if tuple(seen) != (0.0, 1.0):
        raise ValueError("the facts before held_from need both quick drops and other connections")
    hasher = FeatureHasher(inputCols=KNOWN, outputCol="features", numFeatures=width)
    model = Pipeline(stages=[hasher, LogisticRegression(labelCol="dropped", regParam=penalty, standardization=False, maxIter=50)]).fit(past)
    rates = past.groupBy("provider").agg(ratio(F.sum("dropped"), F.count("*")).alias("provider_rate"))
    risk = vector_to_array("probability")[1].alias("risk")
    scored = model.transform(later).join(rates, "provider", "left")
    return scored.select(
        "credential_id", "created_at", "institution_name", "data_provider", "source", risk, "provider_rate", F.col("dropped").cast("int").alias("dropped")
    )
