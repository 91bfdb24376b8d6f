"""Projection, value-override and NULL-filter helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename in one step: ``{output_name: source column}``.

    All names are resolved against the input at once, so a name may move to
    another column (``customer_id`` <- ``customer_unique_id`` while
    ``customer_address_id`` <- ``customer_id``).  Rows are not de-duplicated.
    """
    return df.select([(F.col(src) if isinstance(src, str) else src).alias(out)
                      for out, src in mapping.items()])


def override(col: str | Column, mapping: Mapping[str, str], fallback: str | Column) -> Column:
    """Searched CASE: a fixed value for listed inputs, else the fallback.

    The first matching entry wins; a NULL input takes the fallback.
    """
    subject = F.col(col) if isinstance(col, str) else col
    result = F.col(fallback) if isinstance(fallback, str) else fallback
    expr = None
    for key, value in mapping.items():
        expr = (F.when(subject == F.lit(key), F.lit(value)) if expr is None
                else expr.when(subject == F.lit(key), F.lit(value)))
    return result if expr is None else expr.otherwise(result)


def require(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of the given columns is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)
