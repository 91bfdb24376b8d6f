"""Writing models: full refresh, append of unseen versions, merge by key.

Every write is published in one step (see ``martlet.sources.storage``), so a
stopped run leaves each table as it was.  Loads are therefore safe to rerun: a
rebuilt table is replaced, and an incremental load appends only keys the table
lacks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.storage import (PARTITION_COLUMN, add_to_table, current_record, read_stored,
                                     read_table, replace_table)


def refresh(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df``; returns rows written.

    Rows deleted at the source disappear.  The input is evaluated once.
    """
    return replace_table(df, path)


@dataclass(frozen=True)
class AppendResult:
    created: bool
    rows_added: int


def append_new(spark: SparkSession, df: DataFrame, path: str, key: str,
               full_refresh: bool = False, month_of: str | None = None) -> AppendResult:
    """Incremental load: add the rows whose ``key`` the table lacks.

    The first load (or a full refresh) writes every row.  Later loads keep
    every version already stored -- changed rows gain a second version,
    rows deleted at the source stay -- and append each new row, repeats
    within the batch included.  A column that the table lacks is added to it,
    NULL in all stored rows, and later loads may come without it.  A load that
    lacks another column, or has one of another type, is rejected before
    anything is written.

    Only the target's key column is read.  With ``month_of`` (a timestamp
    column hashed into the key) the table is partitioned by that month, and
    a load reads the keys of just the months it brings: the distinct months
    of the batch (a short list) become a partition filter on the target, so
    the anti-join scans recent partitions instead of the whole history.
    """
    partition_by = [PARTITION_COLUMN] if month_of else []
    load = df
    if month_of:
        load = df.withColumn(PARTITION_COLUMN, F.trunc(F.col(month_of), "month"))
    if full_refresh or current_record(spark, path) is None:
        if month_of:
            load = load.hint("rebalance", PARTITION_COLUMN)  # few files per month
        return AppendResult(True, replace_table(load, path, partition_by=partition_by))
    target = read_stored(spark, path)
    if bool(month_of) != (PARTITION_COLUMN in target.columns):
        raise ValueError(f"{path} must be loaded with the month_of that it was made with")
    if month_of:
        months = [r[0] for r in load.select(PARTITION_COLUMN).distinct().collect()]
        keep = F.col(PARTITION_COLUMN).isin([m for m in months if m is not None])
        if any(m is None for m in months):
            keep = keep | F.col(PARTITION_COLUMN).isNull()
        target = target.where(keep)
    # Equal keys share their month, also where it is NULL, so the key is enough.
    fresh = load.join(target.select(key), key, "left_anti")
    if month_of:
        fresh = fresh.hint("rebalance", PARTITION_COLUMN)
    return AppendResult(False, add_to_table(fresh, path))


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, key: str) -> int:
    """Upsert ``updates`` into the table at ``path`` by ``key``; returns rows kept.

    A key in ``updates`` replaces its stored row, a stored key absent from
    ``updates`` stays, and a new key is inserted; ``updates`` must hold one
    row per key.  The merged table is written once and replaces
    the old one.  Merging the same updates again gives the same table.
    """
    if current_record(spark, path) is None:
        return replace_table(updates, path)
    stored = read_table(spark, path)
    if dict(stored.dtypes) != dict(updates.dtypes):
        raise ValueError(f"schema of the updates differs from the table {path}")
    kept = stored.join(updates.select(key), key, "left_anti")
    return replace_table(kept.unionByName(updates), path)
