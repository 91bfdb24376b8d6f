"""Each building block of the warehouse run on its own over whole exports.

These jobs exercise one operator at a time on real tables -- a key, a
projection, an override, a join, a write mode -- so each can be checked,
timed and explained in isolation from the models that combine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import override, project, require
from martlet.functions.keys import surrogate_key
from martlet.operators.joins import enrich, lookup, new_rows
from martlet.plans.materialize import append_new, read_table, refresh
from martlet.plans.models import CATEGORY_OVERRIDES, fact_order_payments
from martlet.session import work_folder
from martlet.sources.exports import read_export
from martlet.sources.landing import write_table


def surrogate_key_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every category translation row with a content key of its two values."""
    t = read_export(spark, folder, "category_translation")
    return t.select(surrogate_key("product_category_name", "product_category_name_english")
                    .alias("row_key"), *t.columns)


def project_rename_from(spark: SparkSession, folder: str) -> DataFrame:
    """Address records renamed in one step: the person becomes customer_id."""
    return project(read_export(spark, folder, "shop_customers"), {
        "customer_id": "customer_unique_id", "customer_address_id": "customer_id"})


def value_override_from(spark: SparkSession, folder: str) -> DataFrame:
    """Products with the fixed category names applied to their stored slug."""
    p = read_export(spark, folder, "shop_products")
    return p.select("product_id", override("product_category_name", CATEGORY_OVERRIDES,
                                           "product_category_name").alias("category"))


def drop_null_rows_from(spark: SparkSession, folder: str) -> DataFrame:
    """Products that have a category slug."""
    return require(read_export(spark, folder, "shop_products"), "product_category_name")


def lookup_join_from(spark: SparkSession, folder: str) -> DataFrame:
    """Products with the English name of their slug (NULL when untranslated)."""
    p = read_export(spark, folder, "shop_products").select("product_id", "product_category_name")
    return lookup(p, read_export(spark, folder, "category_translation"),
                  "product_category_name", ["product_category_name_english"])


def enrich_join_from(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the customer of every stored row of their order."""
    return enrich(read_export(spark, folder, "order_items"),
                  read_export(spark, folder, "shop_orders"), "order_id", ["customer_id"])


def new_rows_anti_join_from(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose order is not (yet) among the stored orders."""
    return new_rows(read_export(spark, folder, "order_payments"),
                    read_export(spark, folder, "shop_orders"), "order_id")


def full_refresh_from(spark: SparkSession, folder: str) -> DataFrame:
    """A table replaced twice: the second write leaves exactly its own rows."""
    path = f"{work_folder(spark, 'refresh')}/shop_sellers"
    sellers = read_export(spark, folder, "shop_sellers")
    refresh(sellers.where(F.col("seller_state") == F.lit("no such state")), path)
    refresh(sellers, path)
    return read_table(spark, path)


def incremental_append_from(spark: SparkSession, folder: str) -> DataFrame:
    """Payments loaded twice into one table: the second load adds nothing."""
    path = f"{work_folder(spark, 'append')}/fact_order_payments"
    facts = fact_order_payments(read_export(spark, folder, "order_payments"))
    append_new(spark, facts, path, "order_payment_sk")
    again = append_new(spark, facts, path, "order_payment_sk")
    if again.rows_added:
        raise RuntimeError("a repeated load appended rows")
    return read_table(spark, path)


def overwrite_sink_from(spark: SparkSession, folder: str, format: str = "orc") -> DataFrame:
    """Sellers written twice to a non-Parquet sink, replacing rows and schema."""
    path = f"{work_folder(spark, 'sink')}/sellers"
    sellers = read_export(spark, folder, "shop_sellers")
    write_table(sellers.select("seller_id"), path, format=format)
    write_table(sellers, path, format=format)
    return read_table(spark, path)


# Reference SQL (DuckDB).
SURROGATE_KEY_SQL = """
SELECT md5(concat_ws('-', coalesce(product_category_name, '_dbt_utils_surrogate_key_null_'),
       coalesce(product_category_name_english, '_dbt_utils_surrogate_key_null_'))) AS row_key, *
FROM category_translation"""
PROJECT_RENAME_SQL = """
SELECT customer_unique_id AS customer_id, customer_id AS customer_address_id FROM shop_customers"""
VALUE_OVERRIDE_SQL = """
SELECT product_id,
       CASE WHEN product_category_name = 'portateis_cozinha_e_preparadores_de_alimentos'
              THEN 'portable kitchen appliances and food preparers'
            WHEN product_category_name = 'pc_gamer' THEN 'pc_gamer'
            ELSE product_category_name END AS category
FROM shop_products"""
DROP_NULL_ROWS_SQL = "SELECT * FROM shop_products WHERE product_category_name IS NOT NULL"
LOOKUP_JOIN_SQL = """
SELECT p.product_category_name, p.product_id, t.product_category_name_english
FROM shop_products p LEFT JOIN category_translation t USING (product_category_name)"""
ENRICH_JOIN_SQL = """
SELECT i.*, o.customer_id FROM order_items i LEFT JOIN shop_orders o USING (order_id)"""
NEW_ROWS_ANTI_JOIN_SQL = """
SELECT * FROM order_payments p
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)"""
FULL_REFRESH_SQL = "SELECT * FROM shop_sellers"
OVERWRITE_SINK_SQL = "SELECT * FROM shop_sellers"
