"""Order snapshots: the current row of each order and linking to persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.versions import ORDER_TIMESTAMPS, current_orders
from martlet.sources.exports import read_export


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, zone-free timestamps, as a double.

    Built from calendar days and time of day, both zone-free for
    ``timestamp_ntz``, so daylight-saving shifts of the session time zone do
    not move the result (``timestampdiff`` would go through the session
    zone).
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end

    def of_day(c: Column) -> Column:
        return (F.hour(c) * 3600 + F.minute(c) * 60).cast("double") + \
            F.date_part(F.lit("SECOND"), c).cast("double")

    return F.datediff(F.to_date(e), F.to_date(s)).cast("double") * 86400.0 + of_day(e) - of_day(s)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time in days as a double: seconds divided by 86400."""
    return seconds_between(start, end) / F.lit(86400.0)


def is_late(delivered: str = "order_delivered_customer_date",
            promised: str = "order_estimated_delivery_date") -> Column:
    """Delivered on a later calendar day than promised."""
    return F.to_date(F.col(delivered)) > F.to_date(F.col(promised))


def month_of(col: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current order rows linked to the buying person; unlinked orders dropped.

    ``shop_customers.customer_id`` is unique, so the inner join keeps at most
    one row per order.
    """
    people = customers.select("customer_id", "customer_unique_id")
    return current_orders(orders).join(people, "customer_id", "inner")


def order_latest_version_from(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per order, with the number of distinct versions seen."""
    return current_orders(read_export(spark, folder, "shop_orders"), with_versions=True)


def _filled_sql() -> str:
    return " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in ORDER_TIMESTAMPS)


# Reference SQL (DuckDB): each order's current row, as a CTE named ``cur``.
CURRENT_ORDERS_CTE = f"""cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ({_filled_sql()}) DESC,
      order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
      {', '.join(c + ' DESC NULLS LAST' for c in ORDER_TIMESTAMPS)}) AS _rn
    FROM shop_orders) WHERE _rn = 1)"""

ORDER_LATEST_VERSION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
v AS (SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id)
SELECT cur.*, v.versions FROM cur JOIN v USING (order_id)"""
