"""Success flag and retry-delay buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the retry-delay buckets, by whole hours between drop and retry.
RETRY_BUCKETS = ["a) 0", "b) 1", "c) 2-12", "d) 13-24", "e) >24"]


def success_flag(disconnected_at: Column, hours: Column, quick_hours: int = 24) -> Column:
    """1 when the connection never dropped or lasted more than ``quick_hours`` whole hours."""
    return F.when(disconnected_at.isNull() | (hours > F.lit(quick_hours)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def retry_delay_bucket(hours: Column) -> Column:
    """Bucket label for whole hours between a drop and the retry; NULL without a retry."""
    return (
        F.when(hours == 0, F.lit(RETRY_BUCKETS[0]))
        .when(hours == 1, F.lit(RETRY_BUCKETS[1]))
        .when(hours.between(2, 12), F.lit(RETRY_BUCKETS[2]))
        .when(hours.between(13, 24), F.lit(RETRY_BUCKETS[3]))
        .when(hours > 24, F.lit(RETRY_BUCKETS[4]))
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
