"""Event time parsing and whole-unit differences.

Stamps are ``M/d/yy H:mm`` text with minute precision and no zone. The parse
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape of a readable stamp: month/day/two-digit year hour:two-digit minutes.
# ``\z`` ends the text itself; ``$`` would also match before a last line break.
STAMP_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}:[0-9]{2})\z"


def parse_event_time(text: Column) -> Column:
    """Read ``M/d/yy H:mm`` as a ``timestamp_ntz``; anything else is NULL.

    The two-digit year means 20yy, hours run 0-23, minutes 00-59 and the day
    must exist in its month. Padding, line breaks, seconds, four-digit years,
    AM/PM and other forms give NULL rather than an error.
    """
    standard = F.regexp_replace(text, STAMP_PATTERN, "20$3-$1-$2 $4:00")
    return F.when(text.rlike(STAMP_PATTERN), standard.try_cast("timestamp_ntz"))


def with_parsed_time(df: DataFrame, text_col: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add the parsed time of ``text_col`` as ``out``."""
    return df.withColumn(out, parse_event_time(F.col(text_col)))


def minute_number(ts: Column) -> Column:
    """Minutes since 1970-01-01 of a ``timestamp_ntz``, as a long."""
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(1440)
        + F.hour(ts).cast("long") * F.lit(60)
        + F.minute(ts).cast("long")
    )


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def calendar_days(end: Column, start: Column) -> Column:
    """Calendar date of ``end`` minus that of ``start`` (midnights crossed)."""
    return F.datediff(end.cast("date"), start.cast("date"))
