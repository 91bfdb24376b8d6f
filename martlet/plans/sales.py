"""Sales, delivery, payment and review reports over the exports.

Each report takes export DataFrames and returns a small aggregate.  Exact
repeated rows are removed first where a report counts distinct facts, and
orders are represented by their current row (see ``martlet.plans.orders``).
All aggregates are partial (map-side) before their shuffle, so a hot seller
or product adds work to the map side only, never to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.joins import BROADCAST_ROW_LIMIT
from martlet.operators.versions import current_orders, distinct_rows
from martlet.plans.orders import (CURRENT_ORDERS_CTE, days_between, is_late, month_of,
                                  person_orders, seconds_between)
from martlet.sources.exports import read_export

MONEY = "decimal(38,2)"


def _money_sum(col: str):
    return F.sum(col).cast(MONEY)


def _lines_with_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct item lines joined to their order's current purchase time."""
    cur = current_orders(orders).select("order_id", "order_purchase_timestamp")
    return items.distinct().join(cur, "order_id", "inner")


def daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, lines, merchandise value and freight per purchase day."""
    lines = _lines_with_order(items, orders)
    return (lines.groupBy(F.to_date("order_purchase_timestamp").alias("day"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 _money_sum("price").alias("gmv"),
                 _money_sum("freight_value").alias("freight")))


def monthly_category_sales(items: DataFrame, orders: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Lines, orders and value per purchase month and stored category slug."""
    lines = _lines_with_order(items, orders).join(
        products.select("product_id", "product_category_name"), "product_id", "left")
    return (lines.groupBy(month_of("order_purchase_timestamp").alias("month"),
                          F.col("product_category_name").alias("category"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 _money_sum("price").alias("gmv")))


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, lines, sales, average review score and late deliveries.

    The seller-order pairs are de-duplicated before they meet reviews and
    order rows, so a seller holding many lines of one order counts it once.
    """
    lines = items.distinct()
    volume = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        _money_sum("price").alias("gmv"))
    pairs = lines.select("seller_id", "order_id").distinct()
    scores = (pairs.join(distinct_rows(reviews, ["order_id", "review_score"]), "order_id")
              .groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score")))
    cur = current_orders(orders).select("order_id", "order_delivered_customer_date",
                                        "order_estimated_delivery_date")
    delivery = (pairs.join(cur, "order_id").groupBy("seller_id").agg(
        F.count_if(F.col("order_delivered_customer_date").isNotNull()).alias("delivered_orders"),
        F.count_if(F.col("order_delivered_customer_date").isNotNull() & is_late())
        .alias("late_orders")))
    return (volume.join(scores, "seller_id", "left").join(delivery, "seller_id", "left")
            .select("seller_id", "orders", "lines", "gmv", "avg_review_score",
                    F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
                    F.coalesce("late_orders", F.lit(0)).alias("late_orders")))


def _delivered_with_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    cur = current_orders(orders).where(F.col("order_delivered_customer_date").isNotNull())
    states = customers.select("customer_id", F.col("customer_state").alias("state"))
    return cur.join(states, "customer_id", "left")


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered and late orders and delivery days by the buyer's state."""
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    return (_delivered_with_state(orders, customers).groupBy("state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(is_late()).alias("late_orders"),
                 F.avg(days).alias("avg_delivery_days"),
                 F.max(days).alias("max_delivery_days")))


def freight_ratio_by_route(items: DataFrame, orders: DataFrame, customers: DataFrame,
                           sellers: DataFrame) -> DataFrame:
    """Freight as a share of price per (seller state, buyer state) route."""
    cur = current_orders(orders).select("order_id", "customer_id")
    buyers = customers.select("customer_id", "customer_state")
    lines = (items.distinct()
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
             .join(cur, "order_id", "inner").join(buyers, "customer_id", "inner"))
    agg = lines.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), _money_sum("price").alias("price_total"),
        _money_sum("freight_value").alias("freight_total"))
    return agg.withColumn("freight_ratio", F.when(
        F.col("price_total") != 0,
        F.col("freight_total").cast("double") / F.col("price_total").cast("double")))


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments, orders and value per purchase month and payment type."""
    cur = current_orders(orders).select("order_id", "order_purchase_timestamp")
    rows = payments.distinct().join(cur, "order_id", "inner")
    return (rows.groupBy(month_of("order_purchase_timestamp").alias("month"), "payment_type")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("order_id").alias("orders"),
                 _money_sum("payment_value").alias("value_total")))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Card payments per instalment count: payments, total and average value."""
    card = payments.distinct().where(F.col("payment_type") == "credit_card")
    agg = card.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), _money_sum("payment_value").alias("value_total"))
    return agg.withColumn("avg_value",
                          F.col("value_total").cast("double") / F.col("payments").cast("double"))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Hours from survey to answer per score, answers before the survey included."""
    hours = seconds_between("review_creation_date", "review_answer_timestamp") \
        .cast("double") / F.lit(3600.0)
    kept = distinct_rows(reviews, ["review_score", "review_creation_date",
                                   "review_answer_timestamp"])
    return (kept.groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg(hours).alias("avg_hours"),
                 F.max(hours).alias("max_hours"),
                 F.count_if(F.col("review_answer_timestamp") < F.col("review_creation_date"))
                 .alias("answered_before_created")))


def top_products_per_category(items: DataFrame, products: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` products by sales in each stored category, ties kept.

    The window runs over one row per product, never over item lines.
    """
    gmv = items.distinct().groupBy("product_id").agg(_money_sum("price").alias("gmv"))
    ranked = (gmv.join(products.where(F.col("product_category_name").isNotNull())
                       .select("product_id", F.col("product_category_name").alias("category")),
                       "product_id", "inner")
              .withColumn("rank", F.rank().over(
                  Window.partitionBy("category").orderBy(F.col("gmv").desc()))))
    return ranked.where(F.col("rank") <= top).select("category", "product_id", "gmv",
                                                     F.col("rank").cast("int"))


def customer_rfm(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per buying person.

    ``as_of`` is the day after the latest purchase among all current order
    rows; it is a scalar subquery, evaluated once, not a join.
    """
    cur = current_orders(orders)
    as_of = cur.select(F.date_add(F.to_date(F.max("order_purchase_timestamp")), 1)).scalar()
    linked = person_orders(orders, customers).select("order_id", "customer_unique_id",
                                                     "order_purchase_timestamp")
    paid = (payments.distinct().groupBy("order_id")
            .agg(F.sum("payment_value").alias("paid")))
    per = (linked.join(paid, "order_id", "left").groupBy("customer_unique_id")
           .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                F.count_distinct("order_id").alias("frequency"),
                F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("monetary")))
    return per.select("customer_unique_id", "last_purchase",
                      F.datediff(as_of, F.to_date("last_purchase")).cast("int")
                      .alias("recency_days"), "frequency", "monetary")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons of each first-purchase month who buy again in later months."""
    active = (person_orders(orders, customers)
              .select("customer_unique_id",
                      month_of("order_purchase_timestamp").alias("month")).distinct())
    cohort = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.join(cohort, "customer_unique_id")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def late_delivery_review_impact(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review scores of orders delivered on time, late, or not delivered."""
    cur = current_orders(orders).select("order_id", "order_delivered_customer_date",
                                        "order_estimated_delivery_date")
    rows = distinct_rows(reviews, ["order_id", "review_score"]).join(cur, "order_id", "inner")
    bucket = (F.when(F.col("order_delivered_customer_date").isNull(), "undelivered")
              .when(is_late(), "late").otherwise("on_time"))
    return (rows.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
                 F.avg(F.col("review_score").isin(1, 2).cast("double")).alias("low_share")))


def category_review_scores(reviews: DataFrame, items: DataFrame, products: DataFrame,
                           translation: DataFrame) -> DataFrame:
    """Average review score of the orders holding each translated category."""
    from martlet.plans.models import dim_products

    cats = dim_products(products, translation).select(
        "product_id", F.col("product_category_name").alias("category"))
    order_cats = (items.select("order_id", "product_id").distinct()
                  .join(cats, "product_id", "left")
                  .select("order_id", F.coalesce("category", F.lit("unknown")).alias("category"))
                  .distinct())
    rows = distinct_rows(reviews, ["order_id", "review_score"]).join(order_cats, "order_id",
                                                                      "inner")
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("order_id").alias("orders"),
                 F.avg("review_score").alias("avg_score")))


def price_outliers_by_category(items: DataFrame, products: DataFrame, z_limit: float = 4.0,
                               min_lines: int = 30) -> DataFrame:
    """Item lines whose price lies more than ``z_limit`` deviations from the category mean.

    The figures of the categories go to the lines, which then need no shuffle by
    category, if products prove that the categories are few.
    """
    lines = (items.distinct()
             .join(products.where(F.col("product_category_name").isNotNull())
                   .select("product_id", F.col("product_category_name").alias("category")),
                   "product_id", "inner"))
    price = F.col("price").cast("double")
    stats = (lines.groupBy("category")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(price).alias("_mean"),
                  F.stddev_pop(price).alias("_sd"))
             .where((F.col("_n") >= min_lines) & (F.col("_sd") > 0)))
    categories = products.select("product_category_name").distinct()
    if categories.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        stats = F.broadcast(stats)
    scored = lines.join(stats, "category").withColumn(
        "z", (price - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.abs("z") > z_limit).select(
        "order_id", "order_item_id", "product_id", "category", "price", "z")


def seller_concentration_monthly(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each month's top seller and the line share of the top one and top ten.

    Only the leaders are ranked: Spark keeps ten sellers a month in each task
    before it gathers a month, so no task sorts all sellers of one.
    """
    per = (_lines_with_order(items, orders)
           .groupBy(month_of("order_purchase_timestamp").alias("month"), "seller_id")
           .agg(F.count(F.lit(1)).alias("n")))
    totals = per.groupBy("month").agg(F.sum("n").alias("lines"),
                                      F.count(F.lit(1)).alias("sellers"))
    place = Window.partitionBy("month").orderBy(F.col("n").desc(), F.col("seller_id").asc())
    leaders = (per.withColumn("_r", F.row_number().over(place)).where(F.col("_r") <= 10)
               .groupBy(F.col("month").alias("_month"))
               .agg(F.min_by("seller_id", F.col("_r")).alias("top_seller"),
                    F.max("n").alias("_top1"), F.sum("n").alias("_top10")))
    return totals.join(leaders, F.col("month").eqNullSafe(F.col("_month"))).select(
        "month", "lines", "sellers", "top_seller",
        (F.col("_top1") / F.col("lines")).alias("top1_share"),
        (F.col("_top10") / F.col("lines")).alias("top10_share"))


def repeat_buyer_orders(orders: DataFrame, customers: DataFrame,
                        partitions: int | None = None) -> DataFrame:
    """Orders after a person's first, with days since their previous order.

    A window partitioned by person would sort all of one person's orders in
    a single task.  Instead the rows are range-partitioned on (person, time,
    order) -- the sampled ranges split a person with very many orders across
    tasks -- and each task numbers its rows in order.  A person whose orders
    continue from earlier tasks starts from the count and last purchase
    those tasks end with: one summary row per task, so the carried state is
    as small as the number of tasks.
    """
    from martlet.session import checkpoint_root

    spark = orders.sparkSession
    checkpoint_root(spark)
    keys = ["customer_unique_id", "order_purchase_timestamp", "order_id"]
    linked = person_orders(orders, customers).select(*keys)
    ranged = linked.repartitionByRange(partitions, *keys) if partitions \
        else linked.repartitionByRange(*keys)
    # Fix the partitioning once: both passes below must see the same rows.
    ordered = ranged.sortWithinPartitions(*keys).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    ends = ordered.groupBy("_part").agg(F.min(F.struct(*keys)).alias("_lo"),
                                        F.max(F.struct(*keys)).alias("_hi"),
                                        F.count(F.lit(1)).alias("_n"))
    tails = (ordered.join(ends.select("_part", F.col("_hi.customer_unique_id").alias("_last")),
                          "_part")
             .where(F.col("customer_unique_id") == F.col("_last"))
             .groupBy("_part").agg(F.count(F.lit(1)).alias("_n_last")))
    summary = ends.join(tails, "_part").orderBy("_part").collect()
    carried: dict[int, tuple] = {}
    person, count, last = None, 0, None
    for r in summary:
        first_person, last_person = r._lo.customer_unique_id, r._hi.customer_unique_id
        if first_person == person:
            carried[r._part] = (person, count, last)
        if first_person == last_person == person:
            count += r._n
        else:
            person, count = last_person, r._n_last
        last = r._hi.order_purchase_timestamp

    def number(batches):
        import pandas as pd

        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            if state is None:
                state = carried.get(int(pdf["_part"].iloc[0]), (None, 0, None))
            who, ts = pdf["customer_unique_id"], pdf["order_purchase_timestamp"]
            starts = who != who.shift()
            run = starts.cumsum()
            seq = pdf.groupby(run).cumcount() + 1
            prev = ts.shift().where(~starts)
            if who.iloc[0] == state[0]:
                seq = seq + (run == 1) * state[1]
                prev.iloc[0] = state[2]
            state = (who.iloc[-1], int(seq.iloc[-1]), ts.iloc[-1])
            gap = (ts - pd.to_datetime(prev)).dt.total_seconds() / 86400.0
            out = pd.DataFrame({"customer_unique_id": who, "order_id": pdf["order_id"],
                                "seq": seq.astype("int32"), "gap_days": gap})
            yield out[out["seq"] >= 2]

    return ordered.mapInPandas(
        number, "customer_unique_id string, order_id string, seq int, gap_days double")


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per current status, their share and how many have a delivery date."""
    per = current_orders(orders).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_delivered_customer_date").isNotNull())
        .alias("with_delivery_date"))
    # The window runs over one row per status, after the aggregation.
    total = F.sum("orders").over(Window.partitionBy(F.lit(0)))
    return per.select("order_status", "orders", (F.col("orders") / total).alias("share"),
                      "with_delivery_date")


# (spark, folder) entry points: read the exports a report needs, run it.

def daily_sales_from(spark: SparkSession, folder: str) -> DataFrame:
    return daily_sales(read_export(spark, folder, "order_items"),
                       read_export(spark, folder, "shop_orders"))


def monthly_category_sales_from(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_category_sales(read_export(spark, folder, "order_items"),
                                  read_export(spark, folder, "shop_orders"),
                                  read_export(spark, folder, "shop_products"))


def seller_scorecard_from(spark: SparkSession, folder: str) -> DataFrame:
    return seller_scorecard(read_export(spark, folder, "order_items"),
                            read_export(spark, folder, "shop_orders"),
                            read_export(spark, folder, "order_reviews"))


def delivery_performance_by_state_from(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_performance_by_state(read_export(spark, folder, "shop_orders"),
                                         read_export(spark, folder, "shop_customers"))


def freight_ratio_by_route_from(spark: SparkSession, folder: str) -> DataFrame:
    return freight_ratio_by_route(read_export(spark, folder, "order_items"),
                                  read_export(spark, folder, "shop_orders"),
                                  read_export(spark, folder, "shop_customers"),
                                  read_export(spark, folder, "shop_sellers"))


def payment_mix_monthly_from(spark: SparkSession, folder: str) -> DataFrame:
    return payment_mix_monthly(read_export(spark, folder, "order_payments"),
                               read_export(spark, folder, "shop_orders"))


def installment_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    return installment_profile(read_export(spark, folder, "order_payments"))


def review_response_time_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_response_time(read_export(spark, folder, "order_reviews"))


def top_products_per_category_from(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_per_category(read_export(spark, folder, "order_items"),
                                     read_export(spark, folder, "shop_products"))


def customer_rfm_from(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm(read_export(spark, folder, "shop_orders"),
                        read_export(spark, folder, "shop_customers"),
                        read_export(spark, folder, "order_payments"))


def cohort_retention_from(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(read_export(spark, folder, "shop_orders"),
                            read_export(spark, folder, "shop_customers"))


def late_delivery_review_impact_from(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_review_impact(read_export(spark, folder, "order_reviews"),
                                       read_export(spark, folder, "shop_orders"))


def category_review_scores_from(spark: SparkSession, folder: str) -> DataFrame:
    return category_review_scores(read_export(spark, folder, "order_reviews"),
                                  read_export(spark, folder, "order_items"),
                                  read_export(spark, folder, "shop_products"),
                                  read_export(spark, folder, "category_translation"))


def price_outliers_by_category_from(spark: SparkSession, folder: str) -> DataFrame:
    return price_outliers_by_category(read_export(spark, folder, "order_items"),
                                      read_export(spark, folder, "shop_products"))


def seller_concentration_monthly_from(spark: SparkSession, folder: str) -> DataFrame:
    return seller_concentration_monthly(read_export(spark, folder, "order_items"),
                                        read_export(spark, folder, "shop_orders"))


def repeat_buyer_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_buyer_orders(read_export(spark, folder, "shop_orders"),
                               read_export(spark, folder, "shop_customers"))


def order_status_funnel_from(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_funnel(read_export(spark, folder, "shop_orders"))


# Reference SQL (DuckDB) over the export tables, one per report.
_IT = "it AS (SELECT DISTINCT * FROM order_items)"
_LATE = "CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)"
_DAYS = "(epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400.0"

DAILY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_IT}
SELECT CAST(c.order_purchase_timestamp AS DATE) AS day, count(DISTINCT i.order_id) AS orders,
       count(*) AS lines, CAST(sum(i.price) AS DECIMAL(38,2)) AS gmv,
       CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS freight
FROM it i JOIN cur c USING (order_id) GROUP BY 1"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_IT}
SELECT CAST(date_trunc('month', c.order_purchase_timestamp) AS DATE) AS month,
       p.product_category_name AS category, count(*) AS lines,
       count(DISTINCT i.order_id) AS orders, CAST(sum(i.price) AS DECIMAL(38,2)) AS gmv
FROM it i JOIN cur c USING (order_id) LEFT JOIN shop_products p USING (product_id)
GROUP BY 1, 2"""

SELLER_SCORECARD_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_IT},
pairs AS (SELECT DISTINCT seller_id, order_id FROM it),
vol AS (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
               CAST(sum(price) AS DECIMAL(38,2)) AS gmv FROM it GROUP BY 1),
sc AS (SELECT p.seller_id, avg(r.review_score) AS s FROM pairs p
       JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) GROUP BY 1),
dl AS (SELECT p.seller_id,
              count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS d,
              count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND {_LATE}) AS l
       FROM pairs p JOIN cur USING (order_id) GROUP BY 1)
SELECT v.seller_id, v.orders, v.lines, v.gmv, sc.s AS avg_review_score,
       coalesce(dl.d, 0) AS delivered_orders, coalesce(dl.l, 0) AS late_orders
FROM vol v LEFT JOIN sc USING (seller_id) LEFT JOIN dl USING (seller_id)"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT s.customer_state AS state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE {_LATE}) AS late_orders,
       avg({_DAYS}) AS avg_delivery_days, max({_DAYS}) AS max_delivery_days
FROM cur LEFT JOIN shop_customers s USING (customer_id)
WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1"""

FREIGHT_RATIO_BY_ROUTE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_IT}
SELECT s.seller_state, b.customer_state, count(*) AS lines,
       CAST(sum(i.price) AS DECIMAL(38,2)) AS price_total,
       CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS freight_total,
       CASE WHEN sum(i.price) <> 0
            THEN CAST(sum(i.freight_value) AS DOUBLE) / CAST(sum(i.price) AS DOUBLE) END
         AS freight_ratio
FROM it i JOIN shop_sellers s USING (seller_id) JOIN cur c USING (order_id)
JOIN shop_customers b ON b.customer_id = c.customer_id
GROUP BY 1, 2"""

PAYMENT_MIX_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CAST(date_trunc('month', c.order_purchase_timestamp) AS DATE) AS month, p.payment_type,
       count(*) AS payments, count(DISTINCT p.order_id) AS orders,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS value_total
FROM (SELECT DISTINCT * FROM order_payments) p JOIN cur c USING (order_id) GROUP BY 1, 2"""

INSTALLMENT_PROFILE_SQL = """
SELECT payment_installments, count(*) AS payments,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS value_total,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value
FROM (SELECT DISTINCT * FROM order_payments) WHERE payment_type = 'credit_card' GROUP BY 1"""

REVIEW_RESPONSE_TIME_SQL = """
SELECT review_score, count(*) AS reviews,
       avg((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0) AS avg_hours,
       max((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0) AS max_hours,
       count(*) FILTER (WHERE review_answer_timestamp < review_creation_date)
         AS answered_before_created
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_IT},
g AS (SELECT product_id, CAST(sum(price) AS DECIMAL(38,2)) AS gmv FROM it GROUP BY 1),
r AS (SELECT p.product_category_name AS category, g.product_id, g.gmv,
             CAST(rank() OVER (PARTITION BY p.product_category_name ORDER BY g.gmv DESC) AS INTEGER)
               AS rank
      FROM g JOIN shop_products p USING (product_id) WHERE p.product_category_name IS NOT NULL)
SELECT * FROM r WHERE rank <= 3"""

CUSTOMER_RFM_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
ref_day AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) + 1 AS d FROM cur),
linked AS (SELECT c.order_id, s.customer_unique_id, c.order_purchase_timestamp
           FROM cur c JOIN shop_customers s USING (customer_id)),
paid AS (SELECT order_id, sum(payment_value) AS paid
         FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
per AS (SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
               count(DISTINCT l.order_id) AS frequency,
               CAST(coalesce(sum(paid), 0) AS DECIMAL(38,2)) AS monetary
        FROM linked l LEFT JOIN paid USING (order_id) GROUP BY 1)
SELECT customer_unique_id, last_purchase,
       CAST(date_diff('day', CAST(last_purchase AS DATE), (SELECT d FROM ref_day)) AS INTEGER)
         AS recency_days, frequency, monetary
FROM per"""

COHORT_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
act AS (SELECT DISTINCT s.customer_unique_id AS person,
               CAST(date_trunc('month', c.order_purchase_timestamp) AS DATE) AS month
        FROM cur c JOIN shop_customers s USING (customer_id)),
coh AS (SELECT person, min(month) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
cnt AS (SELECT cohort_month,
               CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)
                    AS INTEGER) AS month_offset,
               count(*) AS active
        FROM act JOIN coh USING (person) GROUP BY 1, 2)
SELECT cohort_month, month_offset, cohort_size, active,
       CAST(active AS DOUBLE) / cohort_size AS retention
FROM cnt JOIN sz USING (cohort_month)"""

LATE_DELIVERY_REVIEW_IMPACT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN {_LATE} THEN 'late' ELSE 'on_time' END AS bucket,
       count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM (SELECT DISTINCT * FROM order_reviews) r JOIN cur USING (order_id) GROUP BY 1"""

PRICE_OUTLIERS_BY_CATEGORY_SQL = f"""
WITH {_IT},
l AS (SELECT i.*, p.product_category_name AS category FROM it i
      JOIN shop_products p USING (product_id) WHERE p.product_category_name IS NOT NULL),
s AS (SELECT category, avg(CAST(price AS DOUBLE)) AS m, stddev_pop(CAST(price AS DOUBLE)) AS sd
      FROM l GROUP BY 1 HAVING count(*) >= 30)
SELECT order_id, order_item_id, product_id, category, price,
       (CAST(price AS DOUBLE) - m) / sd AS z
FROM l JOIN s USING (category)
WHERE sd > 0 AND abs((CAST(price AS DOUBLE) - m) / sd) > 4"""

SELLER_CONCENTRATION_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_IT},
per AS (SELECT CAST(date_trunc('month', c.order_purchase_timestamp) AS DATE) AS month,
               i.seller_id, count(*) AS n
        FROM it i JOIN cur c USING (order_id) GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, seller_id) AS r FROM per)
SELECT month, sum(n) AS lines, count(*) AS sellers,
       max(CASE WHEN r = 1 THEN seller_id END) AS top_seller,
       CAST(sum(CASE WHEN r = 1 THEN n END) AS DOUBLE) / sum(n) AS top1_share,
       CAST(sum(CASE WHEN r <= 10 THEN n END) AS DOUBLE) / sum(n) AS top10_share
FROM rk GROUP BY 1"""

REPEAT_BUYER_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
l AS (SELECT s.customer_unique_id, c.order_id, c.order_purchase_timestamp AS ts
      FROM cur c JOIN shop_customers s USING (customer_id)),
q AS (SELECT *, row_number() OVER w AS seq, lag(ts) OVER w AS prev
      FROM l WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, order_id))
SELECT customer_unique_id, order_id, CAST(seq AS INTEGER) AS seq,
       (epoch(ts) - epoch(prev)) / 86400.0 AS gap_days
FROM q WHERE seq >= 2"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_status, count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS with_delivery_date
FROM cur GROUP BY 1"""
