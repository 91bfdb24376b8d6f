"""Estimates with stated error bounds, and reproducible sampling.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``), both mergeable
map-side, so a hot group costs one sketch, not one reducer full of rows.
Heavy sellers and top words are frequency counts: partial aggregation
already reduces every partition to one row per seller or word before the
shuffle, so the exact count is as cheap as a sketch there and meets the
stated bounds with no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.text import words
from martlet.operators.versions import current_orders
from martlet.plans.orders import days_between, month_of
from martlet.sources.exports import read_export

# Relative standard deviation asked of the HyperLogLog++ sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_monthly(orders: DataFrame, customers: DataFrame,
                                   rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying persons per purchase month (HyperLogLog++)."""
    linked = orders.select("customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    return (linked.groupBy(month_of("order_purchase_timestamp").alias("month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("persons")))


def approx_heavy_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order lines, with shares.

    N is a scalar subquery; per-seller counts are combined map-side.
    """
    total = items.select(F.count(F.lit(1))).scalar()
    per = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per.select("seller_id", (F.col("_n") / total).alias("share"))
            .where(F.col("share") >= min_share))


def approx_price_quantiles_by_category(items: DataFrame, products: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile price per stored category."""
    lines = items.distinct().join(
        products.where(F.col("product_category_name").isNotNull())
        .select("product_id", F.col("product_category_name").alias("category")),
        "product_id", "inner")
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("category", "lines",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_median_delivery_days_by_state(orders: DataFrame, customers: DataFrame,
                                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Delivered orders and estimated median delivery days per buyer state."""
    delivered = current_orders(orders).where(F.col("order_delivered_customer_date").isNotNull())
    rows = delivered.join(customers.select("customer_id", F.col("customer_state").alias("state")),
                          "customer_id", "left").withColumn(
        "_d", days_between("order_purchase_timestamp", "order_delivered_customer_date"))
    return rows.groupBy("state").agg(F.count(F.lit(1)).alias("delivered"),
                                     F.percentile_approx("_d", 0.5, accuracy)
                                     .alias("median_days"))


def approx_review_top_words(reviews: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent words of review messages, with counts.

    Words are lower-cased runs of at least three Unicode letters.  Counts are
    combined map-side per word; the final pick runs over one row per word.
    """
    tokens = reviews.distinct().select(F.explode(words("review_comment_message")).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("occurrences"))
    # A top-k limit: each partition keeps its best rows before they are merged.
    return counts.orderBy(F.col("occurrences").desc(), F.col("word")).limit(top)


def stratified_order_sample(orders: DataFrame, customers: DataFrame, fraction: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """Each current order kept independently with probability ``fraction``.

    The draw is a hash of (seed, order_id) mapped to [0, 1), so the same seed
    and input give the same sample on any partitioning, and every state is
    sampled at the same rate.
    """
    cur = current_orders(orders)
    cur = cur.join(customers.select("customer_id", F.col("customer_state").alias("state")),
                   "customer_id", "left").select(*cur.columns, "state")
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return cur.where(u < fraction)


def approx_distinct_buyers_monthly_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_buyers_monthly(read_export(spark, folder, "shop_orders"),
                                          read_export(spark, folder, "shop_customers"))


def approx_heavy_sellers_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_sellers(read_export(spark, folder, "order_items"))


def approx_price_quantiles_by_category_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_by_category(read_export(spark, folder, "order_items"),
                                              read_export(spark, folder, "shop_products"))


def approx_median_delivery_days_by_state_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median_delivery_days_by_state(read_export(spark, folder, "shop_orders"),
                                                read_export(spark, folder, "shop_customers"))


def approx_review_top_words_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_review_top_words(read_export(spark, folder, "order_reviews"))


def stratified_order_sample_from(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_order_sample(read_export(spark, folder, "shop_orders"),
                                   read_export(spark, folder, "shop_customers"))
