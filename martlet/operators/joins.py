"""Joins of the warehouse: code-table lookups, parent enrichment, new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest code table that is copied to every executor.  A lookup table above
# it is joined with a regular shuffle join instead.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it is proven to hold at most ``max_rows``.

    The check is a ``limit(max_rows + 1).count()``, which stops reading once
    the bound is passed.  Beyond the bound the DataFrame is returned unhinted
    and Spark (with AQE) picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup(df: DataFrame, table: DataFrame, on: str | Sequence[str], cols: Sequence[str],
           max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left equi-join to a small code table, adding ``cols``.

    A miss gives NULL; a lookup key listed twice multiplies the row, as a
    SQL left join does.  The table is broadcast when its size is checked.
    """
    keys = _names(on)
    right = table.select(*keys, *cols)
    return df.join(sized_broadcast(right, max_rows), keys, "left")


def enrich(child: DataFrame, parent: DataFrame, on: str | Sequence[str],
           cols: Sequence[str]) -> DataFrame:
    """Left equi-join copying a parent's columns onto its child rows.

    Both sides may be large: no hint is given, so the plan is a shuffle join
    that AQE may turn into a broadcast when the parent turns out small.
    Orphans stay, with NULLs; a parent key held by k rows gives k rows.
    """
    keys = _names(on)
    return child.join(parent.select(*keys, *cols), keys, "left")


def new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose ``key`` does not occur in ``target``.

    Written as a left anti-join on the key column only, never ``NOT IN``:
    Spark plans ``NOT IN`` as a null-aware join that broadcasts the whole
    target.  Surrogate keys are never NULL, so both forms agree.
    """
    return source.join(target.select(key), key, "left_anti")
