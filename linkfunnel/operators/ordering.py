"""Sort keys for "smallest text first, NULL last" choices inside aggregates.

Picking one row per group is done with ``min`` over a struct whose leading
fields encode the preference. Aggregates combine map-side, so a hot group is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(col: Column | str, name: str) -> list[Column]:
    """Two struct fields ordering ``col`` ascending with NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull().alias(name + "_is_null"), c.alias(name)]
