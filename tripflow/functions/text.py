"""Text rules applied to raw provider fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Field values that a provider file uses to mean "no value"; compared exactly,
# case-sensitive, together with the empty string.
NA_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Number of leading characters of the point text that form a trip's cell.
CELL_LENGTH = 10


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """NULL for '' and the NA tokens, the text unchanged otherwise (never trimmed)."""
    c = col(c)
    return F.when((c == "") | c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_na_or_null(c: Column | str) -> Column:
    """True when the field carries no value: NULL, '' or an NA token."""
    c = col(c)
    return c.isNull() | (c == "") | c.isin(*NA_TOKENS)


def spatial_cell(c: Column | str, length: int = CELL_LENGTH) -> Column:
    """First ``length`` characters (code points) of the point text, NULL kept.

    This is the so-called geohash cell of a trip: a plain text prefix, so
    ``POINT (14.49 50.0)`` gives ``POINT (14.`` and the cell carries only a few
    characters of longitude.
    """
    return F.substring(col(c), 1, length)


@F.pandas_udf(StringType())
def _canonical(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().lower()
    )


def canonical_region(c: Column | str) -> Column:
    """NFC form, trimmed of white space and lower-cased: spellings of one place share it.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched
    pandas UDF; callers apply it to distinct region texts, never per line.
    """
    return _canonical(col(c))
