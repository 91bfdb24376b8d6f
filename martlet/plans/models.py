"""The dimensional model: five dimensions and three facts.

Every model is a pure function from export DataFrames to a DataFrame whose
first column is a content-hash surrogate key over the other output columns
(see ``martlet.functions.keys``).  The four dimensions are rebuilt on each
run; ``dim_orders`` and the three facts accumulate every version of a row.

Facts carry natural keys, not surrogate keys of the dimensions.  Note that
``customer_id`` names the *person* in ``dim_customers`` but the *address
record* everywhere else; join the two on ``customer_address_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.columns import override, project, require
from martlet.functions.keys import surrogate_key
from martlet.operators.joins import enrich, lookup
from martlet.plans.materialize import append_new, read_table, refresh
from martlet.session import work_folder
from martlet.sources.exports import read_export

# Category slugs whose output name is fixed whatever the translation says.
CATEGORY_OVERRIDES = {
    "portateis_cozinha_e_preparadores_de_alimentos": "portable kitchen appliances and food preparers",
    "pc_gamer": "pc_gamer",
}

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "customer_id",
                "shipping_limit_date", "price", "freight_value"]
PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments",
                   "payment_value"]
REVIEW_COLUMNS = ["review_id", "order_id", "review_score", "review_creation_date",
                  "review_answer_timestamp"]
PRODUCT_COLUMNS = ["product_id", "product_category_name", "product_name_length",
                   "product_description_length", "product_photos_qty", "product_weight_g",
                   "product_length_cm", "product_height_cm", "product_width_cm"]


def dim_customers(customers: DataFrame) -> DataFrame:
    """Person-to-address bridge, one row per address record.

    ``customer_id`` is the person (``customer_unique_id``) and
    ``customer_address_id`` the address record (the raw ``customer_id``).
    The key hashes the raw values before the renaming.
    """
    return project(customers, {
        "customer_sk": surrogate_key("customer_unique_id", "customer_id"),
        "customer_id": "customer_unique_id",
        "customer_address_id": "customer_id",
    })


def dim_customer_address(customers: DataFrame) -> DataFrame:
    """Address dimension, one row per address record, text kept as stored."""
    return project(customers, {
        "customer_address_sk": surrogate_key("customer_id", "customer_zip_code_prefix",
                                             "customer_city", "customer_state"),
        "customer_address_id": "customer_id",
        "customer_zip_code_prefix": "customer_zip_code_prefix",
        "customer_city": "customer_city",
        "customer_state": "customer_state",
    })


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Seller dimension, one row per seller row."""
    cols = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    return sellers.select(surrogate_key(*cols).alias("seller_sk"), *cols)


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Product dimension with English category names.

    Products without a category are dropped.  The slug is looked up exactly
    (case and spaces matter); a slug listed twice gives two rows and a miss
    gives a NULL name.  Two slugs have fixed names that win over the
    translation.  The key hashes the looked-up English name, *before* those
    overrides, and the source's misspelt ``_lenght`` columns are renamed.
    """
    named = lookup(require(products, "product_category_name"),
                   translation.withColumnRenamed("product_category_name_english", "_english"),
                   "product_category_name", ["_english"])
    hashed = ["product_id", "_english", "product_name_lenght", "product_description_lenght",
              "product_photos_qty", "product_weight_g", "product_length_cm",
              "product_height_cm", "product_width_cm"]
    return project(named, {
        "product_sk": surrogate_key(*hashed),
        "product_id": "product_id",
        "product_category_name": override("product_category_name", CATEGORY_OVERRIDES,
                                          "_english"),
        "product_name_length": "product_name_lenght",
        "product_description_length": "product_description_lenght",
        "product_photos_qty": "product_photos_qty",
        "product_weight_g": "product_weight_g",
        "product_length_cm": "product_length_cm",
        "product_height_cm": "product_height_cm",
        "product_width_cm": "product_width_cm",
    })


def dim_orders(orders: DataFrame) -> DataFrame:
    """Order dimension: one row per order row, every version kept.

    Columns that the export gained since are carried along, but are not in the key.
    """
    return orders.select(surrogate_key(*ORDER_COLUMNS).alias("order_sk"), *ORDER_COLUMNS,
                         *[name for name in orders.columns if name not in ORDER_COLUMNS])


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order-line fact carrying the buyer (address record) of its order.

    Each line is paired with every order row of its order_id, so an order
    stored in k rows gives k lines and a line without an order keeps a NULL
    customer.  The customer is part of the key.
    """
    joined = enrich(items, orders, "order_id", ["customer_id"])
    return joined.select(surrogate_key(*ITEM_COLUMNS).alias("order_item_sk"), *ITEM_COLUMNS)


def fact_order_payments(payments: DataFrame) -> DataFrame:
    """Payment fact, one row per payment row, kept even when totals disagree."""
    return payments.select(surrogate_key(*PAYMENT_COLUMNS).alias("order_payment_sk"),
                           *PAYMENT_COLUMNS)


def fact_order_reviews(reviews: DataFrame) -> DataFrame:
    """Review fact without the comment text, so text edits change no key."""
    return reviews.select(surrogate_key(*REVIEW_COLUMNS).alias("order_review_sk"),
                          *REVIEW_COLUMNS)


# Model name -> (key column, rebuilt each run?)
MODELS: dict[str, tuple[str, bool]] = {
    "dim_customers": ("customer_sk", True),
    "dim_customer_address": ("customer_address_sk", True),
    "dim_seller": ("seller_sk", True),
    "dim_products": ("product_sk", True),
    "dim_orders": ("order_sk", False),
    "fact_order_items": ("order_item_sk", False),
    "fact_order_payments": ("order_payment_sk", False),
    "fact_order_reviews": ("order_review_sk", False),
}

# Incremental model -> the key timestamp whose month partitions its table.
# Payments carry no timestamp, so their table is not partitioned.
PARTITION_MONTH_OF: dict[str, str] = {
    "dim_orders": "order_purchase_timestamp",
    "fact_order_items": "shipping_limit_date",
    "fact_order_reviews": "review_creation_date",
}


def build_models(exports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight models from the eight exports, lazily."""
    return {
        "dim_customers": dim_customers(exports["shop_customers"]),
        "dim_customer_address": dim_customer_address(exports["shop_customers"]),
        "dim_seller": dim_seller(exports["shop_sellers"]),
        "dim_products": dim_products(exports["shop_products"], exports["category_translation"]),
        "dim_orders": dim_orders(exports["shop_orders"]),
        "fact_order_items": fact_order_items(exports["order_items"], exports["shop_orders"]),
        "fact_order_payments": fact_order_payments(exports["order_payments"]),
        "fact_order_reviews": fact_order_reviews(exports["order_reviews"]),
    }


def materialize_model(spark: SparkSession, name: str, df: DataFrame, warehouse: str,
                      full_refresh: bool = False) -> int:
    """Write one model into ``warehouse`` the way it is kept: rebuilt or appended.

    A full refresh rebuilds an appended model too, dropping its history.
    """
    key, rebuilt = MODELS[name]
    path = f"{warehouse.rstrip('/')}/{name}"
    if rebuilt:
        return refresh(df, path)
    return append_new(spark, df, path, key, full_refresh, PARTITION_MONTH_OF.get(name)).rows_added


def read_model(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored model with its output columns only."""
    return read_table(spark, f"{warehouse.rstrip('/')}/{name}")


def _first_load(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    warehouse = work_folder(spark, "warehouse")
    materialize_model(spark, name, df, warehouse)
    return read_model(spark, warehouse, name)


def dim_customers_from(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild dim_customers from the exports in ``folder`` into a new warehouse."""
    return _first_load(spark, "dim_customers",
                       dim_customers(read_export(spark, folder, "shop_customers")))


def dim_customer_address_from(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild dim_customer_address into a new warehouse and read it back."""
    return _first_load(spark, "dim_customer_address",
                       dim_customer_address(read_export(spark, folder, "shop_customers")))


def dim_seller_from(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild dim_seller into a new warehouse and read it back."""
    return _first_load(spark, "dim_seller", dim_seller(read_export(spark, folder, "shop_sellers")))


def dim_products_from(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild dim_products into a new warehouse and read it back."""
    return _first_load(spark, "dim_products", dim_products(
        read_export(spark, folder, "shop_products"),
        read_export(spark, folder, "category_translation")))


def dim_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    """First load of dim_orders into an empty warehouse, read back."""
    return _first_load(spark, "dim_orders", dim_orders(read_export(spark, folder, "shop_orders")))


def fact_order_items_from(spark: SparkSession, folder: str) -> DataFrame:
    """First load of fact_order_items into an empty warehouse, read back."""
    return _first_load(spark, "fact_order_items", fact_order_items(
        read_export(spark, folder, "order_items"), read_export(spark, folder, "shop_orders")))


def fact_order_payments_from(spark: SparkSession, folder: str) -> DataFrame:
    """First load of fact_order_payments into an empty warehouse, read back."""
    return _first_load(spark, "fact_order_payments",
                       fact_order_payments(read_export(spark, folder, "order_payments")))


def fact_order_reviews_from(spark: SparkSession, folder: str) -> DataFrame:
    """First load of fact_order_reviews into an empty warehouse, read back."""
    return _first_load(spark, "fact_order_reviews",
                       fact_order_reviews(read_export(spark, folder, "order_reviews")))


def _key_sql(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '_dbt_utils_surrogate_key_null_')"
                      for c in cols)
    return f"md5(concat_ws('-', {parts}))"


# Reference SQL (DuckDB) for each model over the export tables.
DIM_CUSTOMERS_SQL = f"""
SELECT {_key_sql('customer_unique_id', 'customer_id')} AS customer_sk,
       customer_unique_id AS customer_id, customer_id AS customer_address_id
FROM shop_customers"""

DIM_CUSTOMER_ADDRESS_SQL = f"""
SELECT {_key_sql('customer_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state')}
         AS customer_address_sk,
       customer_id AS customer_address_id, customer_zip_code_prefix, customer_city, customer_state
FROM shop_customers"""

DIM_SELLER_SQL = f"""
SELECT {_key_sql('seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state')} AS seller_sk,
       seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM shop_sellers"""

DIM_ORDERS_SQL = f"""
SELECT {_key_sql(*ORDER_COLUMNS)} AS order_sk, {', '.join(ORDER_COLUMNS)}
FROM shop_orders"""

FACT_ORDER_PAYMENTS_SQL = f"""
SELECT {_key_sql(*PAYMENT_COLUMNS)} AS order_payment_sk, {', '.join(PAYMENT_COLUMNS)}
FROM order_payments"""

FACT_ORDER_REVIEWS_SQL = f"""
SELECT {_key_sql(*REVIEW_COLUMNS)} AS order_review_sk, {', '.join(REVIEW_COLUMNS)}
FROM order_reviews"""
