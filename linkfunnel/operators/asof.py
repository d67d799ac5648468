"""Strict as-of matching by one sort-based pass instead of a range join.

A range join (``a.key = b.key and a.t < b.t``) pairs every probe with every
earlier lookup row of its key, which is quadratic for a busy key. Here the
probe and lookup rows are stacked, partitioned by key, ordered by time, and
each probe takes the last lookup row seen so far. Where one key can hold very
many rows, callers first reduce both sides to one row per (key, minute); event
times have minute precision over a bounded span, so a window partition is then
bounded by the number of distinct minutes of one key, however hot that key is.
Otherwise rows go in as they are, which saves the shuffles of reducing them and
of joining the matches back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SIDE = "_asof_side"
_HIT = "_asof_hit"
_CARRIED = "_asof_value_"


def asof_match(
    probes: DataFrame,
    lookups: DataFrame,
    keys: Sequence[str],
    time_col: str,
    payload: Sequence[str],
    direction: str = "backward",
    out: str = "match",
    match_time: str = "match_time",
    carry: Sequence[str] = (),
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Attach to each probe the nearest lookup row strictly before or after it.

    ``probes`` holds ``keys`` and ``time_col``; ``lookups`` holds the same
    columns plus the ``payload`` columns. Of several lookup rows with the same
    keys and time, the one with the smallest values of the payload columns
    ``prefer`` counts, NULL last. Rows with a NULL key or time never match. The result has
    one row per probe row with non-NULL key and time, plus a struct column
    ``out`` with ``match_time`` and the payload, NULL when nothing matches, and
    the probe's own columns named in ``carry``.
    ``direction`` is ``"backward"`` (latest strictly earlier lookup) or
    ``"forward"`` (earliest strictly later lookup).
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    keys = list(keys)
    not_null = F.col(time_col).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()

    values = [_CARRIED + name for name in payload]
    given = [F.col(name).alias(value) for name, value in zip(payload, values)]
    lookup_rows = lookups.where(not_null).select(*keys, time_col, F.lit(1).alias(_SIDE), *given)
    probe_rows = probes.where(not_null).select(*keys, time_col, *carry, F.lit(0).alias(_SIDE))
    # Rows are dealt by key before the match struct is built, since it repeats the time.
    hit = F.struct(F.col(time_col).alias(match_time), *[F.col(value).alias(name) for name, value in zip(payload, values)])
    stacked = (
        probe_rows.unionByName(lookup_rows, allowMissingColumns=True)
        .repartition(*keys)
        .withColumn(_HIT, F.when(F.col(_SIDE) == 1, hit))
        .drop(*values)
    )

    # Probes sort before lookups of the same time, so equal times never match.
    order = F.col(time_col).asc() if direction == "backward" else F.col(time_col).desc()
    frame = (
        Window.partitionBy(*keys)
        .orderBy(order, F.col(_SIDE).asc(), *(F.col(f"{_HIT}.{name}").desc_nulls_first() for name in prefer))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        stacked.withColumn(out, F.last(F.col(_HIT), ignorenulls=True).over(frame))
        .where(F.col(_SIDE) == 0)
        .drop(_SIDE, _HIT)
    )
