import pytest

from martlet.functions.keys import surrogate_key
from martlet.plans import models as m
from tests.oracle import assert_same

MODEL_CASES = [
    ("dim_customers", m.dim_customers_from, m.DIM_CUSTOMERS_SQL),
    ("dim_customer_address", m.dim_customer_address_from, m.DIM_CUSTOMER_ADDRESS_SQL),
    ("dim_seller", m.dim_seller_from, m.DIM_SELLER_SQL),
    ("dim_orders", m.dim_orders_from, m.DIM_ORDERS_SQL),
    ("fact_order_payments", m.fact_order_payments_from, m.FACT_ORDER_PAYMENTS_SQL),
    ("fact_order_reviews", m.fact_order_reviews_from, m.FACT_ORDER_REVIEWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
def test_model_matches_sql(spark, sf_small, name, job, sql):
    assert assert_same(job(spark, sf_small), sf_small, sql) > 0


@pytest.mark.parametrize("name,job,sql", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
def test_model_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


KEY_VECTORS = [
    (("u1", "c1"), "4e286ee08362be9af7d98fdbb76b6194"),
    (("s1", 1037, "city_1", "S1"), "9efb61b51cc0fa9ddc57b70df6de6b6d"),
    (("a", None, 1), "0231a9babeb31ebb7a3db195a5062749"),
    (("a", "", 1), "77847c93ea2e3606ce0ad4cccd3d8437"),
    (("a-b", "c"), "7b193b3d33184464106f41ddf733783b"),
    (("a", "b-c"), "7b193b3d33184464106f41ddf733783b"),
]


@pytest.mark.parametrize("values,digest", KEY_VECTORS)
def test_key_vectors(spark, values, digest):
    from pyspark.sql import functions as F
    cols = [F.lit(v) if v is not None else F.lit(None).cast("string") for v in values]
    assert spark.range(1).select(surrogate_key(*cols)).first()[0] == digest


def test_decimal_key(spark):
    row = spark.sql("SELECT 'o1' a, 1 b, 'voucher' c, 1 d, CAST(58.90 AS DECIMAL(18,2)) e")
    assert row.select(surrogate_key("a", "b", "c", "d", "e")).first()[0] == \
        "d712e0f689febb300036a51caaa38260"


def test_dim_products_rules(spark):
    # Made-up products and translations for the test.
    products = spark.createDataFrame(
        [("p1", "pc_gamer", 1, 2, 3, 4, 5, 6, 7), ("p2", "pc_gamer", 1, 2, 3, 4, 5, 6, 7),
         ("p3", None, 1, 1, 1, 1, 1, 1, 1), ("p4", "unknown_slug", 1, 1, 1, 1, 1, 1, 1),
         ("p5", "twice", 1, 1, 1, 1, 1, 1, 1)],
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int")
    translation = spark.createDataFrame([("twice", "x"), ("twice", "y")],
                                        "product_category_name string, "
                                        "product_category_name_english string")
    rows = {(r.product_id, r.product_category_name) for r in
            m.dim_products(products, translation).collect()}
    assert rows == {("p1", "pc_gamer"), ("p2", "pc_gamer"), ("p4", None), ("p5", "x"),
                    ("p5", "y")}


def test_dim_customers_swaps_names(spark):
    # Made-up address records of one person for the test.
    customers = spark.createDataFrame([("c1", "u1", 1, "a", "S"), ("c2", "u1", 1, "a", "S")],
                                      "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix int, customer_city string, "
                                      "customer_state string")
    got = sorted((tuple(r) for r in m.dim_customers(customers).collect()), key=lambda r: r[2])
    assert [(r[1], r[2]) for r in got] == [("u1", "c1"), ("u1", "c2")]
    assert got[0][0] == "4e286ee08362be9af7d98fdbb76b6194"


def test_order_items_take_the_customer_of_every_stored_order_row(spark):
    # Made-up lines and orders for the test: order o1 is stored twice, o2 is unknown.
    items = spark.sql("""SELECT order_id, 1 AS order_item_id, 'p' AS product_id, 's' AS seller_id,
                         TIMESTAMP_NTZ '2018-01-02 00:00:00' AS shipping_limit_date,
                         CAST(5 AS DECIMAL(18,2)) AS price, CAST(1 AS DECIMAL(18,2)) AS freight_value
                         FROM VALUES ('o1'), ('o2') AS t(order_id)""")
    orders = spark.createDataFrame([("o1", "c1"), ("o1", "c1")], "order_id string, customer_id string")
    rows = m.fact_order_items(items, orders).collect()
    assert sorted((r.order_id, r.customer_id) for r in rows if r.customer_id) == [("o1", "c1")] * 2
    assert [r.order_id for r in rows if r.customer_id is None] == ["o2"]
    assert len({r.order_item_sk for r in rows}) == 2


def test_category_scores_count_each_order_once_per_category(spark):
    # Made-up reviews, lines and products for the test.
    from martlet.plans.sales import category_review_scores
    reviews = spark.sql("""SELECT * FROM VALUES ('r1', 'o1', 5), ('r1', 'o1', 5), ('r2', 'o2', 1)
                           AS t(review_id, order_id, review_score)""")
    items = spark.createDataFrame([("o1", "p1"), ("o1", "p1"), ("o2", "p1"), ("o2", "gone")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame(
        [("p1", "slug", 1, 2, 3, 4, 5, 6, 7)],
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int")
    names = spark.createDataFrame([("slug", "toys")], "product_category_name string, "
                                                      "product_category_name_english string")
    found = {r.category: (r.reviews, r.avg_score)
             for r in category_review_scores(reviews, items, products, names).collect()}
    assert found == {"toys": (2, 3.0), "unknown": (1, 1.0)}


def test_fingerprints_differ_by_a_microsecond(spark):
    from martlet.functions.keys import row_fingerprint
    rows = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ '2018-01-01 00:00:00.000001'), "
                     "(TIMESTAMP_NTZ '2018-01-01 00:00:00.000002') AS t(at)")
    assert rows.select(row_fingerprint("at")).distinct().count() == 2
