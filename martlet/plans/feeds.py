"""Comparing the nightly change feed of the order system with its full export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.versions import current_orders, latest_version
from martlet.plans.orders import CURRENT_ORDERS_CTE
from martlet.sources.exports import read_export

#: The feed sends the changes of all orders placed from this day on.
FEED_START = datetime(2018, 4, 1)
COMPARED = {"status": "order_status", "promised": "order_estimated_delivery_date"}


def feed_reconciliation(feed: DataFrame, orders: DataFrame, since: datetime = FEED_START) -> DataFrame:
    """Orders whose latest state in the change feed disagrees with the full export.

    Such orders point to lost or wrong updates.  Compared are all orders of the feed,
    and those of the export that were placed since the feed began and before its last
    night.  ``difference`` is not_in_export, not_in_feed, status, promised_date or
    both; the values of a missing side are NULL.  Orders that agree are left out.
    """
    last_night = feed.agg(F.max("exported_at")).first()[0]
    sent = latest_version(feed.select("order_id", "exported_at", *COMPARED.values()), "order_id",
                          ["exported_at"], versions_col=None)
    sent = sent.select("order_id", F.lit(True).alias("in_feed"),
                       *[F.col(column).alias(f"feed_{name}") for name, column in COMPARED.items()])
    placed = F.col("order_purchase_timestamp")
    held = current_orders(orders).select(
        "order_id", F.lit(True).alias("in_export"),
        ((placed >= F.lit(since).cast("timestamp_ntz"))
         & (placed < F.lit(last_night).cast("timestamp_ntz"))).alias("due"),
        *[F.col(column).alias(f"export_{name}") for name, column in COMPARED.items()])
    other = {name: ~F.col(f"feed_{name}").eqNullSafe(F.col(f"export_{name}")) for name in COMPARED}
    difference = (F.when(F.col("in_export").isNull(), "not_in_export")
                  .when(F.col("in_feed").isNull(), F.when(F.col("due"), "not_in_feed"))
                  .when(other["status"] & other["promised"], "both")
                  .when(other["status"], "status").when(other["promised"], "promised_date"))
    return (sent.join(held, "order_id", "full").withColumn("difference", difference)
            .where("difference IS NOT NULL")
            .select("order_id", "difference", "feed_status", "export_status", "feed_promised",
                    "export_promised"))


def feed_reconciliation_from(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reconciliation(read_export(spark, folder, "order_exports"),
                               read_export(spark, folder, "shop_orders"))


# Reference SQL (DuckDB).
FEED_RECONCILIATION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
f AS (SELECT DISTINCT * FROM order_exports
      QUALIFY exported_at = max(exported_at) OVER (PARTITION BY order_id)),
joined AS (
  SELECT coalesce(f.order_id, cur.order_id) AS order_id,
         CASE WHEN cur.order_id IS NULL THEN 'not_in_export' WHEN f.order_id IS NULL THEN 'not_in_feed'
              WHEN f.order_status <> cur.order_status
               AND f.order_estimated_delivery_date <> cur.order_estimated_delivery_date THEN 'both'
              WHEN f.order_status <> cur.order_status THEN 'status'
              WHEN f.order_estimated_delivery_date <> cur.order_estimated_delivery_date
              THEN 'promised_date' END AS difference,
         f.order_status AS feed_status, cur.order_status AS export_status,
         f.order_estimated_delivery_date AS feed_promised,
         cur.order_estimated_delivery_date AS export_promised
  FROM f FULL JOIN cur ON f.order_id = cur.order_id
  WHERE f.order_id IS NOT NULL
     OR (cur.order_purchase_timestamp >= TIMESTAMP '{FEED_START}'
         AND cur.order_purchase_timestamp < (SELECT max(exported_at) FROM order_exports)))
SELECT * FROM joined WHERE difference IS NOT NULL"""
