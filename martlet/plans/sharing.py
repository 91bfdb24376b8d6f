"""Copies of the sales data that outsiders can join and count but not trace to buyers."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.keys import pseudonym
from martlet.operators.versions import distinct_rows
from martlet.plans.materialize import refresh
from martlet.session import work_folder
from martlet.sources.exports import read_export
from martlet.sources.storage import read_table

SHARED_TABLES = ("shop_customers", "shop_orders", "order_items", "order_payments", "order_reviews")
PERSONAL_IDS = ("customer_id", "customer_unique_id", "order_id", "review_id")
LEFT_OUT = ("customer_city", "review_comment_title", "review_comment_message")
#: Fewer persons than this in one region and state might be recognised.
SMALLEST_GROUP = 5


def coarse_places(customers: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Postal prefixes reduced to regions; region and state are NULL for small groups."""
    region = F.floor(F.col("customer_zip_code_prefix") / 10000).cast("int")
    placed = customers.withColumn("postal_region", region).drop("customer_zip_code_prefix")
    place = {"postal_region": "region", "customer_state": "state"}
    small = (placed.groupBy(*[F.col(name).alias(short) for name, short in place.items()])
             .agg(F.count_distinct("customer_unique_id").alias("persons"))
             .where(F.col("persons") < smallest))
    # At most one row for each region of each state, so it is safe to send to all tasks.
    same = [F.col(name).eqNullSafe(F.col(short)) for name, short in place.items()]
    return (placed.join(F.broadcast(small), same, "left")
            .withColumns({name: F.when(F.col("persons").isNull(), F.col(name)) for name in place})
            .select(placed.columns))


def share_anonymised(tables: dict[str, DataFrame], share_root: str, secret: str) -> None:
    """Write copies of the five tables without ids, cities and texts of buyers.

    Personal ids become pseudonyms under ``secret``: the same in all tables, so the
    copies join as the originals do.  Use a new secret for each share, unless two
    shares are to be joined.  The secret stands in the query plans, so keep Spark's
    event logs as closely as the secret itself.
    """
    for name in SHARED_TABLES:
        table = coarse_places(tables[name]) if name == "shop_customers" else tables[name]
        ids = {column: pseudonym(column, secret) for column in PERSONAL_IDS if column in table.columns}
        refresh(table.drop(*LEFT_OUT).withColumns(ids), f"{share_root.rstrip('/')}/{name}")


def spending_by_address(share: dict[str, DataFrame]) -> DataFrame:
    """Distinct orders and sum paid of each address record, from an anonymised share."""
    paid = (distinct_rows(share["order_payments"]).groupBy("order_id")
            .agg(F.sum("payment_value").alias("paid")))
    spent = (share["shop_orders"].select("order_id", "customer_id").distinct()
             .join(paid, "order_id", "left").groupBy("customer_id")
             .agg(F.count("order_id").alias("orders"), F.sum("paid").alias("paid")))
    return share["shop_customers"].join(spent, "customer_id", "left").select(
        F.col("customer_unique_id").alias("person"), F.col("customer_id").alias("address"),
        "postal_region", "customer_state", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"))


def anonymised_share_from(spark: SparkSession, folder: str) -> DataFrame:
    """Share the exports in ``folder`` under a new secret and sum up spending in the copies."""
    root = work_folder(spark, "share")
    share_anonymised({name: read_export(spark, folder, name) for name in SHARED_TABLES}, root,
                     secrets.token_hex(32))
    return spending_by_address({name: read_table(spark, f"{root}/{name}") for name in SHARED_TABLES})


# Reference SQL (DuckDB) of the spending, with the original ids.
ANONYMISED_SHARE_SQL = """
WITH c AS (SELECT *, CAST(floor(customer_zip_code_prefix / 10000) AS INTEGER) AS region
           FROM shop_customers),
g AS (SELECT region, customer_state, count(DISTINCT customer_unique_id) >= 5 AS shown
      FROM c GROUP BY 1, 2),
p AS (SELECT order_id, sum(payment_value) AS paid
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
s AS (SELECT customer_id, count(*) AS orders, sum(paid) AS paid
      FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) LEFT JOIN p USING (order_id)
      GROUP BY 1)
SELECT c.customer_unique_id AS person, c.customer_id AS address,
       CASE WHEN shown THEN c.region END AS postal_region,
       CASE WHEN shown THEN c.customer_state END AS customer_state,
       coalesce(orders, 0) AS orders, CAST(coalesce(s.paid, 0) AS DECIMAL(38,2)) AS paid
FROM c JOIN g ON c.region IS NOT DISTINCT FROM g.region
             AND c.customer_state IS NOT DISTINCT FROM g.customer_state
LEFT JOIN s ON s.customer_id = c.customer_id"""
