"""Monitoring reports for the loads: export freshness and status movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.plans.learn import order_status_history
from martlet.sources.exports import read_export

# The event time that orders each export's rows.
EVENT_TIME = {
    "shop_orders": "order_purchase_timestamp",
    "order_items": "shipping_limit_date",
    "order_reviews": "review_answer_timestamp",
}


def export_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and the event-time span of each timed export.

    A load that brings an older newest event than the last one, or a drop in
    distinct rows, shows a stale or truncated export before the models are
    rebuilt from it.  One aggregate pass per export.
    """
    parts = []
    for name, col in EVENT_TIME.items():
        df = read_export(spark, folder, name)
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.min(col).alias("first_event"), F.max(col).alias("last_event"),
            F.count_distinct(F.to_date(col)).alias("event_days")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """How orders move between statuses across their accumulated versions.

    Versions are ordered by progress as in ``order_status_history``; each
    consecutive pair gives a (from_status, to_status) move.  Output: moves,
    and the distinct orders that made each move.
    """
    hist = order_status_history(orders)
    w = Window.partitionBy("order_id").orderBy("version")
    moves = hist.withColumn("from_status", F.lag("order_status").over(w)).where(
        F.col("version") >= 2)
    return (moves.groupBy("from_status", F.col("order_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("moves"),
                 F.count_distinct("order_id").alias("orders")))


def order_status_transitions_from(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_transitions(read_export(spark, folder, "shop_orders"))


# Reference SQL (DuckDB).
EXPORT_FRESHNESS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS rows, min({c}) AS first_event, max({c}) AS last_event,
       count(DISTINCT CAST({c} AS DATE)) AS event_days
FROM {t}""" for t, c in EVENT_TIME.items())

_FILLED = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date"))

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM shop_orders),
h AS (SELECT order_id, order_status,
             lag(order_status) OVER w AS from_status, row_number() OVER w AS version
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ({_FILLED}),
        order_status NULLS FIRST, customer_id NULLS FIRST, order_purchase_timestamp NULLS FIRST,
        order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
        order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST))
SELECT from_status, order_status AS to_status, count(*) AS moves,
       count(DISTINCT order_id) AS orders
FROM h WHERE version >= 2 GROUP BY 1, 2"""
