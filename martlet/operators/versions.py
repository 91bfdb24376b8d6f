"""De-duplication and picking one current row per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.keys import row_fingerprint

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status") + ORDER_TIMESTAMPS


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Exact repeated rows kept once (NULL equals NULL, text by its characters).

    With ``keep``, only those columns are returned, one row per distinct
    *whole* row: rows are identified by a fingerprint of all columns, so wide
    columns the caller does not need (long review texts) are hashed in place
    instead of being shuffled.
    """
    if keep is None:
        return df.distinct()
    return (df.select(*keep, row_fingerprint(*df.columns).alias("_row"))
            .dropDuplicates(["_row"]).drop("_row"))


def _filled(cols: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c).isNotNull(), 1).otherwise(0)
    return total


def latest_version(df: DataFrame, key: str, preference: Sequence[Column | str],
                   versions_col: str | None = "versions") -> DataFrame:
    """One row per ``key``: the row whose ``preference`` tuple is greatest.

    Tuples compare field by field with NULL lowest.  ``versions`` counts the
    distinct rows of the key.  Both the de-duplication and the pick aggregate
    map-side before they shuffle, so repeated rows and hot keys are reduced
    where they are read.  A key's rows never meet in the driver.
    """
    cols = df.columns
    pref = [F.col(p) if isinstance(p, str) else p for p in preference]
    ranked = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(pref)],
                      *[F.col(c).alias(c) for c in cols])
    if versions_col:
        # De-duplicate first: copies collapse map-side before any shuffle, so
        # a key whose rows are mostly copies of one row never floods a task.
        picked = (df.distinct().groupBy(key)
                  .agg(F.max(ranked).alias("_pick"), F.count(F.lit(1)).alias(versions_col)))
    else:
        # Repeats cannot change a maximum: aggregate map-side, then shuffle.
        picked = df.groupBy(key).agg(F.max(ranked).alias("_pick"))
    out = [F.col(f"_pick.{c}").alias(c) for c in cols]
    if versions_col:
        out.append(F.col(versions_col))
    return picked.select(*out)


def current_orders(orders: DataFrame, with_versions: bool = False) -> DataFrame:
    """Each order's current row in an export that holds snapshots and repeats.

    The current row is the one with the most non-NULL timestamps; ties go to
    the greatest order_status, then customer_id, then each timestamp in
    column order, greatest first, NULL lowest.
    """
    preference = [_filled(ORDER_TIMESTAMPS), "order_status", "customer_id", *ORDER_TIMESTAMPS]
    return latest_version(orders.select(*ORDER_COLUMNS), "order_id", preference,
                          "versions" if with_versions else None)
