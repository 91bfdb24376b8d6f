"""The eight marketplace exports and their declared column types.

Declaring the types, instead of inferring them on each load, keeps keys
stable: a column whose inferred type drifted from int to double would change
the text of every key and append the whole table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DecimalType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

S, I, T, M = StringType(), IntegerType(), TimestampNTZType(), DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EXPORT_SCHEMAS: dict[str, StructType] = {
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", T), ("order_approved_at", T),
        ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", T), ("price", M), ("freight_value", M)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", M)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", T),
        ("review_answer_timestamp", T)),
    "shop_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "shop_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
}

EXPORT_TABLES: tuple[str, ...] = tuple(EXPORT_SCHEMAS)


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export stored as ``<folder>/<name>.parquet``.

    Column pruning and filters of the callers reach the Parquet scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All eight exports of a folder, lazily, by table name."""
    return {name: read_export(spark, folder, name) for name in EXPORT_TABLES}
