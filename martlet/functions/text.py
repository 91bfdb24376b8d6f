"""Text normal forms used by the cleaning reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fold_udf():
    """Build the folding UDF.  Everything it needs is defined inside, so
    Spark ships it to the Python workers by value and the workers need not
    import this package."""

    def fold_series(values: pd.Series) -> pd.Series:
        import unicodedata

        def fold(text: str) -> str | None:
            decomposed = unicodedata.normalize("NFD", text)
            stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return " ".join(stripped.lower().split()) or None

        return values.map(fold, na_action="ignore")

    return F.pandas_udf(fold_series, StringType())


def normal_city(col: str | Column) -> Column:
    """Accent-, case- and space-insensitive normal form of a place name.

    NFD decomposition with combining marks dropped, lower case, trimmed, runs
    of white space collapsed; an empty result is NULL.  Spark has no Unicode
    normaliser, so this is an Arrow-batched pandas UDF: apply it to distinct
    spellings, not to every row.
    """
    return _fold_udf()(F.col(col) if isinstance(col, str) else col)


# Word pieces: maximal runs of Unicode letters.
NON_LETTER = r"[^\p{L}]+"


def words(col: str | Column, min_length: int = 3) -> Column:
    """Array of lower-cased letter runs of at least ``min_length`` letters."""
    subject = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(subject), NON_LETTER)
    return F.filter(pieces, lambda w: F.length(w) >= min_length)


def has_text(col: str | Column) -> Column:
    """True when the text holds a character other than white space; NULL is False."""
    subject = F.col(col) if isinstance(col, str) else col
    return F.coalesce(subject.rlike(r"(?U)\S"), F.lit(False))
