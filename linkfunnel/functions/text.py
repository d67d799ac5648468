"""Institution name folding: Unicode NFC, lower case, single spaces."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space runs folded to one space.
SPACE_PATTERN = r"[ \t\n\r\f\v]+"


def _fold_udf():
    # Built inside a function so the worker receives the code itself and
    # needs nothing but the standard library and pandas.
    pattern = SPACE_PATTERN

    def fold(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        spaces = _re.compile(pattern)
        return names.map(lambda s: spaces.sub(" ", _ud.normalize("NFC", s).lower()).strip(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


def folded_name(name: Column) -> Column:
    """NFC-normalise, lower-case, collapse white space runs and trim.

    Spark has no Unicode normalisation built in, so this is a vectorised
    (Arrow-batched) UDF. Callers apply it to distinct names only, whose
    number is bounded by the institution catalogue.
    """
    return _fold_udf()(name)


def letters_and_digits(folded: Column) -> Column:
    """A folded name without anything but letters and digits; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", ""), F.lit(""))
