"""Tables behind the sales dashboard: order lines with all their details, all
subtotals of sales, and the orders open on each day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.versions import current_orders, distinct_rows
from martlet.plans.models import dim_products
from martlet.plans.orders import CURRENT_ORDERS_CTE, is_late
from martlet.session import checkpoint_root
from martlet.sources.exports import read_export, read_exports

CLOSED_STATUSES = ("delivered", "canceled")


def _one_per_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``cols`` of one row per key, so that a join to it repeats no line.

    They are checkpointed: Spark can split a key with very many lines in a join only if
    neither side was just grouped by it.
    """
    checkpoint_root(df.sparkSession)
    return (df.groupBy(key).agg(F.min(F.struct(*cols)).alias("_row")).select(key, "_row.*")
            .checkpoint())


def _lines_with_buyers(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct order lines with their order's current row, buyer and category."""
    buyers = _one_per_key(exports["shop_customers"], "customer_id",
                          ["customer_unique_id", "customer_state"])
    orders = (current_orders(exports["shop_orders"]).join(buyers, "customer_id", "left")
              .select("order_id", "order_status", "customer_unique_id",
                      F.to_date("order_purchase_timestamp").alias("purchase_date"),
                      F.when(F.col("order_delivered_customer_date").isNotNull(), is_late())
                      .alias("late"), F.col("customer_state").alias("buyer_state")))
    categories = _one_per_key(
        dim_products(exports["shop_products"], exports["category_translation"]),
        "product_id", ["product_category_name"])
    return (exports["order_items"].distinct().join(orders, "order_id", "left")
            .join(categories, "product_id", "left")
            .withColumn("category", F.coalesce("product_category_name", F.lit("unknown"))))


def sales_dashboard_table(exports: Mapping[str, DataFrame]) -> DataFrame:
    """One wide row per order line; whatever has no match is NULL and the line stays.

    Payments and reviews are brought to one row per order before they meet the
    lines, so no line is repeated and prices add up.
    """
    sellers = _one_per_key(exports["shop_sellers"], "seller_id", ["seller_state"])
    payments = exports["order_payments"].groupBy("order_id").agg(
        F.sort_array(F.collect_set("payment_type")).alias("types")).select(
        "order_id", F.when(F.size("types") > 0, F.array_join("types", ",")).alias("payment_types"))
    reviews = (distinct_rows(exports["order_reviews"], ["order_id", "review_score"])
               .groupBy("order_id").agg(F.avg("review_score").alias("review_score")))
    return (_lines_with_buyers(exports).join(payments, "order_id", "left")
            .join(reviews, "order_id", "left").join(sellers, "seller_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value", "order_status", "purchase_date", "late",
                    "customer_unique_id", "buyer_state", "seller_state", "category",
                    "payment_types", "review_score"))


def sales_dashboard_cube(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Sales by every subset of month, buyer state and category.

    Orders and buyers are counted once in each group, which sums over finer
    groups could not give.
    """
    lines = _lines_with_buyers(exports).select(
        F.trunc("purchase_date", "month").alias("month"), "buyer_state", "category", "order_id",
        "customer_unique_id", "price")
    return (lines.cube("month", "buyer_state", "category")
            .agg(F.grouping("month").alias("_m"), F.grouping("buyer_state").alias("_s"),
                 F.grouping("category").alias("_c"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_unique_id").alias("buyers"),
                 F.sum("price").cast("decimal(38,2)").alias("sales"))
            .select((F.col("_m") == 0).alias("by_month"), (F.col("_s") == 0).alias("by_state"),
                    (F.col("_c") == 0).alias("by_category"), "month", "buyer_state", "category",
                    "lines", "orders", "buyers", "sales"))


def open_orders_daily(changes: DataFrame) -> DataFrame:
    """Open orders per day and status, and how many of them were overdue.

    ``changes`` holds an order's state at each export.  A state lasts from its
    day until the order's next one.  Each adds one to its status on its first day
    and takes it away on the day that ends it; running totals of these changes
    give every day's count, without a row for each order and day.
    """
    state = F.struct("exported_at", "order_status", "order_estimated_delivery_date")
    daily = (changes.where(F.col("exported_at").isNotNull())
             .groupBy("order_id", F.to_date("exported_at").alias("day"))
             .agg(F.max(state).alias("state")).select("order_id", "day", "state.*"))
    ends = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    closed = F.coalesce(F.col("order_status").isin(*CLOSED_STATUSES), F.lit(False))
    spans = daily.withColumn("end", ends).where(~closed)
    overdue_from = F.greatest("day", F.date_add("order_estimated_delivery_date", 1))
    is_overdue = (F.col("order_estimated_delivery_date").isNotNull()
                  & (F.col("end").isNull() | (overdue_from < F.col("end"))))

    def step(day, orders, overdue):
        return F.struct(day.alias("day"), orders.alias("orders"), overdue.alias("overdue"))

    zero, one = F.lit(0), F.lit(1)
    steps = spans.select("order_status", F.explode(F.array(
        step(F.col("day"), one, zero),
        step(F.when(is_overdue, overdue_from), zero, one),
        step(F.col("end"), -one, F.when(is_overdue, -1).otherwise(0)))).alias("step"))
    totals = (steps.select("order_status", "step.*").where(F.col("day").isNotNull())
              .groupBy("order_status", "day")
              .agg(F.sum("orders").alias("orders"), F.sum("overdue").alias("overdue")))
    last_day = changes.agg(F.to_date(F.max("exported_at"))).first()[0]
    by_day = Window.partitionBy("order_status").orderBy("day")  # one row per day with a change
    running = totals.select(
        "order_status", "day", F.sum("orders").over(by_day).alias("orders"),
        F.sum("overdue").over(by_day).alias("overdue"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day)).alias("until"))
    return (running.where((F.col("orders") > 0) & (F.col("day") <= F.lit(last_day)))
            .select(F.explode(F.sequence("day", F.least("until", F.lit(last_day)))).alias("day"),
                    "order_status", "orders", "overdue"))


def sales_dashboard_table_from(spark: SparkSession, folder: str) -> DataFrame:
    return sales_dashboard_table(read_exports(spark, folder))


def sales_dashboard_cube_from(spark: SparkSession, folder: str) -> DataFrame:
    return sales_dashboard_cube(read_exports(spark, folder))


def open_orders_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders_daily(read_export(spark, folder, "order_exports"))


# Reference SQL (DuckDB).
_LINES_CTE = f"""{CURRENT_ORDERS_CTE},
buyer AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id,
                 min(customer_state) AS buyer_state FROM shop_customers GROUP BY ALL),
named AS (
  SELECT product_id, min(CASE product_category_name
    WHEN 'portateis_cozinha_e_preparadores_de_alimentos'
      THEN 'portable kitchen appliances and food preparers'
    WHEN 'pc_gamer' THEN 'pc_gamer' ELSE product_category_name_english END) AS category
  FROM shop_products LEFT JOIN category_translation USING (product_category_name)
  GROUP BY product_id),
line AS (
  SELECT i.*, c.order_status, CAST(c.order_purchase_timestamp AS DATE) AS purchase_date,
         CAST(c.order_delivered_customer_date AS DATE)
           > CAST(c.order_estimated_delivery_date AS DATE) AS late,
         b.customer_unique_id, b.buyer_state, coalesce(n.category, 'unknown') AS category
  FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN cur c USING (order_id)
  LEFT JOIN buyer b USING (customer_id) LEFT JOIN named n USING (product_id))"""
SALES_DASHBOARD_TABLE_SQL = f"""
WITH {_LINES_CTE},
paid AS (SELECT order_id, string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS types
         FROM order_payments GROUP BY order_id),
rated AS (SELECT order_id, avg(review_score) AS score
          FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
shop AS (SELECT seller_id, min(seller_state) AS seller_state FROM shop_sellers GROUP BY seller_id)
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, order_status,
       purchase_date, late, customer_unique_id, buyer_state, seller_state, category, types, score
FROM line LEFT JOIN paid USING (order_id) LEFT JOIN rated USING (order_id)
LEFT JOIN shop USING (seller_id)"""
SALES_DASHBOARD_CUBE_SQL = f"""
WITH {_LINES_CTE},
sale AS (SELECT *, CAST(date_trunc('month', purchase_date) AS DATE) AS month FROM line)
SELECT grouping(month) = 0, grouping(buyer_state) = 0, grouping(category) = 0, month, buyer_state,
       category, count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id), sum(price)
FROM sale GROUP BY CUBE (month, buyer_state, category)"""
OPEN_ORDERS_DAILY_SQL = """
WITH numbered AS (
  SELECT *, CAST(exported_at AS DATE) AS since, row_number() OVER (
    PARTITION BY order_id, CAST(exported_at AS DATE) ORDER BY exported_at DESC) AS place
  FROM (SELECT DISTINCT * FROM order_exports)),
state AS (
  SELECT *, lead(since) OVER (PARTITION BY order_id ORDER BY since) AS until
  FROM numbered WHERE place = 1),
calendar AS (
  SELECT CAST(unnest(generate_series(CAST(min(exported_at) AS DATE), CAST(max(exported_at) AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS day FROM order_exports)
SELECT day, order_status, count(*) AS orders,
       count(*) FILTER (CAST(order_estimated_delivery_date AS DATE) < day) AS overdue
FROM calendar JOIN state ON since <= day AND (until IS NULL OR day < until)
WHERE order_status NOT IN ('delivered', 'canceled') GROUP BY day, order_status"""
