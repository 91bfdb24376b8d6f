"""Data checks on the models and data-quality reports on the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.text import normal_city
from martlet.operators.checks import (Check, not_mostly_null, not_null, run_checks, unique,
                                      unique_combination)
from martlet.plans.models import build_models, dim_orders, dim_products, fact_order_items, \
    fact_order_payments
from martlet.sources.exports import EXPORT_TABLES, read_export, read_exports


def _suite() -> list[Check]:
    """The 36 declared checks: uniqueness and presence of keys and ids, and
    no repeated tuple of non-key columns in any model."""
    declared = {
        "dim_customers": (["customer_sk"], ["customer_sk", "customer_id"],
                          ["customer_id", "customer_address_id"]),
        "dim_customer_address": (["customer_address_sk", "customer_address_id"],
                                 ["customer_address_sk", "customer_address_id"],
                                 ["customer_address_id", "customer_zip_code_prefix",
                                  "customer_city", "customer_state"]),
        "dim_seller": (["seller_sk", "seller_id"], ["seller_sk", "seller_id"],
                       ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]),
        "dim_products": (["product_sk", "product_id"],
                         ["product_sk", "product_id", "product_category_name"],
                         ["product_id", "product_category_name", "product_name_length",
                          "product_description_length", "product_photos_qty",
                          "product_weight_g", "product_length_cm", "product_height_cm",
                          "product_width_cm"]),
        "dim_orders": (["order_sk"], ["order_sk", "order_id"],
                       ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                        "order_approved_at", "order_delivered_carrier_date",
                        "order_delivered_customer_date", "order_estimated_delivery_date"]),
        "fact_order_items": (["order_item_sk"], ["order_item_sk", "order_id"],
                             ["order_id", "order_item_id", "product_id", "seller_id",
                              "shipping_limit_date", "price", "freight_value"]),
        "fact_order_payments": (["order_payment_sk"], ["order_payment_sk", "order_id"],
                                ["order_id", "payment_sequential", "payment_type",
                                 "payment_installments", "payment_value"]),
        "fact_order_reviews": (["order_review_sk"], ["order_review_sk", "review_id"],
                               ["review_id", "order_id", "review_score", "review_creation_date",
                                "review_answer_timestamp"]),
    }
    checks: list[Check] = []
    for model, (uniq, filled, combo) in declared.items():
        checks += [Check(model, "unique", (c,)) for c in uniq]
        checks += [Check(model, "not_null", (c,)) for c in filled]
        checks.append(Check(model, "unique_combination", tuple(combo)))
    return checks


DEFAULT_CHECKS: tuple[Check, ...] = tuple(_suite())


def check_suite(spark: SparkSession, models: dict[str, DataFrame],
                checks=DEFAULT_CHECKS, parallelism: int = 4) -> DataFrame:
    """Run the declared checks on the models: one row per check, each
    model's checks as one job, ``parallelism`` models at a time."""
    return run_checks(spark, models, checks, parallelism)


def check_suite_from(spark: SparkSession, folder: str) -> DataFrame:
    """The 36 declared checks on the eight models built from ``folder`` (first load)."""
    return check_suite(spark, build_models(read_exports(spark, folder))).drop("max_fraction")


def check_not_null_from(spark: SparkSession, folder: str) -> DataFrame:
    """dim_products rows without an English category name (untranslated slugs)."""
    products = dim_products(read_export(spark, folder, "shop_products"),
                            read_export(spark, folder, "category_translation"))
    return not_null(products, "product_category_name").select("product_sk", "product_id")


def check_unique_from(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated fact_order_payments keys with their counts."""
    facts = fact_order_payments(read_export(spark, folder, "order_payments"))
    return unique(facts, "order_payment_sk")


COMBINATION_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id",
                       "shipping_limit_date", "price", "freight_value"]


def check_unique_combination_from(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated tuples of the seven declared fact_order_items columns."""
    facts = fact_order_items(read_export(spark, folder, "order_items"),
                             read_export(spark, folder, "shop_orders"))
    return unique_combination(facts, COMBINATION_COLUMNS)


def check_not_mostly_null_from(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share of every dim_orders column against a one-half threshold."""
    return not_mostly_null(dim_orders(read_export(spark, folder, "shop_orders")))


def multi_review_orders(reviews: DataFrame) -> DataFrame:
    """Orders with several review rows and whether their scores differ."""
    per = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("review_id").alias("distinct_reviews"),
        F.count_distinct("review_score").alias("distinct_scores"),
        F.min("review_score").alias("min_score"), F.max("review_score").alias("max_score"))
    return per.where(F.col("reviews") > 1).withColumn(
        "scores_differ", F.col("min_score") != F.col("max_score"))


def multi_review_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    return multi_review_orders(read_export(spark, folder, "order_reviews"))


RECONCILIATION_CLASSES = ("no_payment", "no_items", "matches_price", "matches_with_freight",
                          "unexplained")


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's payments against its item prices and freight.

    Both sides are summed per order *before* the full outer join, so the
    join sees one row per order and side, whatever the number of lines.
    """
    money = "decimal(38,2)"
    lines = items.groupBy("order_id").agg(F.sum("price").cast(money).alias("price_total"),
                                          F.sum("freight_value").cast(money)
                                          .alias("freight_total"),
                                          F.lit(True).alias("_items"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast(money).alias("paid"),
                                            F.lit(True).alias("_paid"))
    both = lines.join(paid, "order_id", "full")
    total = F.col("price_total") + F.col("freight_total")
    cls = (F.when(F.col("_paid").isNull(), "no_payment")
           .when(F.col("_items").isNull(), "no_items")
           .when(F.col("paid") == F.col("price_total"), "matches_price")
           .when(F.col("paid") == total, "matches_with_freight")
           .otherwise("unexplained"))
    return both.select("order_id", "price_total", "freight_total", "paid",
                       (F.col("paid") - total).cast(money).alias("diff"), cls.alias("class"))


def payment_reconciliation_from(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reconciliation(read_export(spark, folder, "order_items"),
                                  read_export(spark, folder, "order_payments"))


# (child table, child column, parent table, parent column) between the exports.
RELATIONSHIPS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "shop_products", "product_id"),
    ("order_items", "seller_id", "shop_sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_products", "product_category_name", "category_translation", "product_category_name"),
)


def referential_integrity(tables: dict[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """Rows whose reference finds no parent row, per relationship.

    Each child is pre-aggregated to (value, rows) before it is left-joined
    to the parent's distinct values, so a hot value travels as one row.
    """
    parts = []
    for child, ccol, parent, pcol in relationships:
        values = (tables[child].where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_v"))
                  .agg(F.count(F.lit(1)).alias("_rows")))
        parents = tables[parent].select(F.col(pcol).alias("_v")).distinct() \
            .withColumn("_hit", F.lit(True))
        orphan = F.col("_hit").isNull()
        stats = values.join(parents, "_v", "left").agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint")
            .alias("orphan_rows"),
            F.count_if(orphan).cast("bigint").alias("orphan_values"))
        parts.append(stats.select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relationship"),
                                  "child_rows", "orphan_rows", "orphan_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referential_integrity_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return referential_integrity(read_exports(spark, folder))


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct values and text range of every column.

    Columns are unpivoted to (column, text) pairs; values are grouped per
    column before the final count, so each distinct value crosses the
    shuffle once, partially aggregated map-side.  Casts of int, decimal and
    timestamp to text are one-to-one, so distinct texts are distinct values.
    """
    cols = df.columns
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in cols])).alias("p")).select("p.*")
    values = (pairs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n")))
    per = values.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count("v").alias("distinct_values"), F.min("v").alias("min_text"),
        F.max("v").alias("max_text"))
    # An empty table has columns too, though no pair tells of them.
    named = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return named.join(per, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "nulls", "distinct_values")], "min_text", "max_text")


def column_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the eight exports."""
    out = None
    for name, df in read_exports(spark, folder).items():
        part = column_profile(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def city_name_normalization(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per (state, normal city) with customers, sellers and spellings.

    The Unicode folding runs once per distinct raw spelling, not per row;
    the (state, spelling) counts are aggregated before the fold is joined
    back, so the Python step sees only distinct texts.
    """
    both = (customers.select(F.col("customer_state").alias("state"),
                             F.col("customer_city").alias("raw"),
                             F.lit(1).alias("_c"), F.lit(0).alias("_s"))
            .unionByName(sellers.select(F.col("seller_state").alias("state"),
                                        F.col("seller_city").alias("raw"),
                                        F.lit(0).alias("_c"), F.lit(1).alias("_s"))))
    counted = both.groupBy("state", "raw").agg(F.sum("_c").alias("_c"), F.sum("_s").alias("_s"))
    folded = counted.select("raw").distinct().where(F.col("raw").isNotNull()).withColumn(
        "city", normal_city("raw"))
    joined = counted.join(folded, "raw", "left")
    return (joined.groupBy("state", "city")
            .agg(F.sum("_c").cast("bigint").alias("customers"),
                 F.sum("_s").cast("bigint").alias("sellers"),
                 F.count("raw").alias("spellings")))


def city_name_normalization_from(spark: SparkSession, folder: str) -> DataFrame:
    return city_name_normalization(read_export(spark, folder, "shop_customers"),
                                   read_export(spark, folder, "shop_sellers"))


def dedup_exports(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write each export with exact repeated rows removed; report rows in and out.

    One job per table writes the distinct rows; the counts come from the
    Parquet footers of the source and of the written copy.
    """
    report = []
    for name in EXPORT_TABLES:
        src = read_export(spark, folder, name)
        target = f"{out_folder.rstrip('/')}/{name}"
        src.distinct().write.mode("overwrite").parquet(target)
        rows_in, rows_out = src.count(), spark.read.parquet(target).count()
        report.append((name, rows_in, rows_out, rows_in - rows_out))
    return spark.createDataFrame(
        report, "table_name string, rows_in bigint, rows_out bigint, removed bigint")


def dedup_raw_exports_from(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicate the exports of ``folder`` into a new folder and report."""
    from martlet.session import work_folder

    return dedup_exports(spark, folder, work_folder(spark, "deduplicated"))


# Reference SQL (DuckDB).
MULTI_REVIEW_ORDERS_SQL = """
SELECT order_id, count(*) AS reviews, count(DISTINCT review_id) AS distinct_reviews,
       count(DISTINCT review_score) AS distinct_scores, min(review_score) AS min_score,
       max(review_score) AS max_score, min(review_score) <> max(review_score) AS scores_differ
FROM order_reviews GROUP BY order_id HAVING count(*) > 1"""

PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, CAST(sum(price) AS DECIMAL(38,2)) AS price_total,
                  CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight_total
           FROM order_items GROUP BY 1),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid
      FROM order_payments GROUP BY 1)
SELECT coalesce(i.order_id, p.order_id) AS order_id, price_total, freight_total, paid,
       CAST(paid - (price_total + freight_total) AS DECIMAL(38,2)) AS diff,
       CASE WHEN p.order_id IS NULL THEN 'no_payment' WHEN i.order_id IS NULL THEN 'no_items'
            WHEN paid = price_total THEN 'matches_price'
            WHEN paid = price_total + freight_total THEN 'matches_with_freight'
            ELSE 'unexplained' END AS class
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id"""

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}.{cc}->{p}.{pc}' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS orphan_rows,
       count(DISTINCT {cc}) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS orphan_values
FROM {c} WHERE {cc} IS NOT NULL""" for c, cc, p, pc in RELATIONSHIPS)

CHECK_NOT_NULL_SQL = """
SELECT md5(concat_ws('-', coalesce(p.product_id, '_dbt_utils_surrogate_key_null_'),
       '_dbt_utils_surrogate_key_null_',
       coalesce(CAST(p.product_name_lenght AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
       coalesce(CAST(p.product_description_lenght AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
       coalesce(CAST(p.product_photos_qty AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
       coalesce(CAST(p.product_weight_g AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
       coalesce(CAST(p.product_length_cm AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
       coalesce(CAST(p.product_height_cm AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
       coalesce(CAST(p.product_width_cm AS VARCHAR), '_dbt_utils_surrogate_key_null_')))
         AS product_sk,
       p.product_id
FROM shop_products p LEFT JOIN category_translation t USING (product_category_name)
WHERE p.product_category_name IS NOT NULL AND t.product_category_name IS NULL
  AND p.product_category_name NOT IN ('portateis_cozinha_e_preparadores_de_alimentos', 'pc_gamer')"""

CHECK_UNIQUE_SQL = """
SELECT order_payment_sk, count(*) AS n FROM (
  SELECT md5(concat_ws('-', coalesce(order_id, '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(payment_sequential AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(payment_type, '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(payment_installments AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(payment_value AS VARCHAR), '_dbt_utils_surrogate_key_null_')))
           AS order_payment_sk
  FROM order_payments) GROUP BY 1 HAVING count(*) > 1"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
       i.freight_value, count(*) AS n
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY ALL HAVING count(*) > 1"""

CHECK_NOT_MOSTLY_NULL_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) END
         AS null_fraction,
       coalesce(count(*) FILTER (WHERE {c} IS NULL) / count(*) <= 0.5, true) AS passed
FROM (SELECT *, 'k' AS order_sk FROM shop_orders)""" for c in [
    "order_sk", "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date"])

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) - count({c}) AS nulls, count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values,
       min(CAST({c} AS VARCHAR)) AS min_text, max(CAST({c} AS VARCHAR)) AS max_text
FROM {t}""" for t, cols in {
    "shop_customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                       "customer_city", "customer_state"],
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title",
                      "review_comment_message", "review_creation_date",
                      "review_answer_timestamp"],
    "shop_products": ["product_id", "product_category_name", "product_name_lenght",
                      "product_description_lenght", "product_photos_qty", "product_weight_g",
                      "product_length_cm", "product_height_cm", "product_width_cm"],
    "shop_sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "category_translation": ["product_category_name", "product_category_name_english"],
}.items() for c in cols)
