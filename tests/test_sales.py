import pytest

from martlet.plans import orders as o
from martlet.plans import sales as s
from tests.oracle import assert_same

CASES = [
    ("order_latest_version", o.order_latest_version_from, o.ORDER_LATEST_VERSION_SQL),
    ("daily_sales", s.daily_sales_from, s.DAILY_SALES_SQL),
    ("monthly_category_sales", s.monthly_category_sales_from, s.MONTHLY_CATEGORY_SALES_SQL),
    ("seller_scorecard", s.seller_scorecard_from, s.SELLER_SCORECARD_SQL),
    ("delivery_performance_by_state", s.delivery_performance_by_state_from,
     s.DELIVERY_PERFORMANCE_BY_STATE_SQL),
    ("freight_ratio_by_route", s.freight_ratio_by_route_from, s.FREIGHT_RATIO_BY_ROUTE_SQL),
    ("payment_mix_monthly", s.payment_mix_monthly_from, s.PAYMENT_MIX_MONTHLY_SQL),
    ("installment_profile", s.installment_profile_from, s.INSTALLMENT_PROFILE_SQL),
    ("review_response_time", s.review_response_time_from, s.REVIEW_RESPONSE_TIME_SQL),
    ("top_products_per_category", s.top_products_per_category_from,
     s.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("customer_rfm", s.customer_rfm_from, s.CUSTOMER_RFM_SQL),
    ("cohort_retention", s.cohort_retention_from, s.COHORT_RETENTION_SQL),
    ("late_delivery_review_impact", s.late_delivery_review_impact_from,
     s.LATE_DELIVERY_REVIEW_IMPACT_SQL),
    ("price_outliers_by_category", s.price_outliers_by_category_from,
     s.PRICE_OUTLIERS_BY_CATEGORY_SQL),
    ("seller_concentration_monthly", s.seller_concentration_monthly_from,
     s.SELLER_CONCENTRATION_MONTHLY_SQL),
    ("repeat_buyer_orders", s.repeat_buyer_orders_from, s.REPEAT_BUYER_ORDERS_SQL),
    ("order_status_funnel", s.order_status_funnel_from, s.ORDER_STATUS_FUNNEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_small, name, job, sql):
    assert assert_same(job(spark, sf_small), sf_small, sql) >= 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_repeat_buyers_with_one_person_across_many_tasks(spark):
    import datetime

    from pyspark.sql import functions as F

    # Made-up orders: one person with 300 orders, a few others, one unlinked order.
    base = datetime.datetime(2017, 1, 1)
    rows = [(f"o{i:04d}", "c_hot", "delivered", base + datetime.timedelta(hours=7 * i))
            for i in range(300)]
    rows += [(f"x{i}", f"c{i % 4}", "delivered", base + datetime.timedelta(days=i))
             for i in range(12)]
    rows += [("lost", "c_none", "created", base), ("tie", "c_hot", "created",
                                                    base + datetime.timedelta(hours=7))]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, "
                                   "order_status string, order_purchase_timestamp timestamp_ntz")
    for c in ["order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date"]:
        orders = orders.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    customers = spark.createDataFrame(
        [("c_hot", "hot"), ("c0", "p0"), ("c1", "p1"), ("c2", "p0"), ("c3", "p3")],
        "customer_id string, customer_unique_id string")
    got = sorted(tuple(r) for r in s.repeat_buyer_orders(orders, customers, 7).collect())
    linked = [(("hot" if c == "c_hot" else {"c0": "p0", "c1": "p1", "c2": "p0",
                                             "c3": "p3"}[c]), o, t)
              for o, c, _, t in rows if c != "c_none"]
    expected = []
    for person in {p for p, _, _ in linked}:
        mine = sorted((t, o) for p, o, t in linked if p == person)
        for i in range(1, len(mine)):
            gap = (mine[i][0] - mine[i - 1][0]).total_seconds() / 86400.0
            expected.append((person, mine[i][1], i + 1, gap))
    assert got == sorted(expected)
