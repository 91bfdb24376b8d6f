import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlet.plans import approx as a
from martlet.plans import baskets as b
from tests.oracle import assert_same, duck

FOLDERS = ["sf_small", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(duck(path).execute("""
        SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE),
               count(DISTINCT c.customer_unique_id)
        FROM shop_orders o JOIN shop_customers c USING (customer_id) GROUP BY 1""").fetchall())
    got = {r.month: r.persons for r in a.approx_distinct_buyers_monthly_from(spark, path).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_sellers_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    total = con.execute("SELECT count(*) FROM order_items").fetchone()[0]
    exact = {s: n / total for s, n in con.execute(
        "SELECT seller_id, count(*) FROM order_items GROUP BY 1").fetchall()}
    got = {r.seller_id: r.share for r in a.approx_heavy_sellers_from(spark, path).collect()}
    assert {s for s, v in exact.items() if v >= 0.01} <= set(got)
    assert all(exact[s] >= 0.005 and abs(v - exact[s]) <= 0.001 for s, v in got.items())


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return v in values and below + 1 - (0.01 * n + 1) <= target <= at_most + (0.01 * n + 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = duck(path).execute("""
        SELECT p.product_category_name, i.price FROM (SELECT DISTINCT * FROM order_items) i
        JOIN shop_products p USING (product_id) WHERE p.product_category_name IS NOT NULL
    """).fetchall()
    lists: dict = {}
    for c, v in rows:
        lists.setdefault(c, []).append(v)
    got = a.approx_price_quantiles_by_category_from(spark, path).collect()
    assert {r.category for r in got} == set(lists)
    for r in got:
        vals = lists[r.category]
        assert r.lines == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, len(vals))


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_delivery_rank_error(spark, request, folder):
    from martlet.plans.orders import CURRENT_ORDERS_CTE
    path = request.getfixturevalue(folder)
    rows = duck(path).execute(f"""
        WITH {CURRENT_ORDERS_CTE}
        SELECT s.customer_state, (epoch(order_delivered_customer_date)
               - epoch(order_purchase_timestamp)) / 86400.0
        FROM cur LEFT JOIN shop_customers s USING (customer_id)
        WHERE order_delivered_customer_date IS NOT NULL""").fetchall()
    lists: dict = {}
    for st, d in rows:
        lists.setdefault(st, []).append(d)
    got = a.approx_median_delivery_days_by_state_from(spark, path).collect()
    assert {r.state for r in got} == set(lists)
    for r in got:
        vals = lists[r.state]
        assert r.delivered == len(vals)
        assert any(abs(r.median_days - x) < 1e-9 for x in vals)
        close = min(vals, key=lambda x: abs(x - r.median_days))
        assert _rank_ok(vals, close, 0.5, len(vals))


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_words_against_exact(spark, request, folder):
    path = request.getfixturevalue(folder)
    msgs = duck(path).execute(
        "SELECT review_comment_message FROM (SELECT DISTINCT * FROM order_reviews)").fetchall()
    exact = Counter()
    for (m,) in msgs:
        if m is None:
            continue
        for w in re.split(r"[^\w]|[\d_]", m.lower()):
            if len(w) >= 3:
                exact[w] += 1
    got = {r.word: r.occurrences for r in a.approx_review_top_words_from(spark, path).collect()}
    assert len(got) == 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert {w for w, n in exact.items() if n > 1.05 * twentieth} <= set(got)
    assert all(abs(v - exact[w]) <= 0.01 * exact[w] for w, v in got.items())


def test_sample_is_reproducible_and_stratified(spark, sf_small):
    first = a.stratified_order_sample_from(spark, sf_small)
    rows = [tuple(r) for r in first.collect()]
    again = [tuple(r) for r in a.stratified_order_sample_from(spark, sf_small).collect()]
    assert sorted(rows, key=str) == sorted(again, key=str)
    assert len({r[0] for r in rows}) == len(rows)
    total = duck(sf_small).execute(
        "SELECT count(DISTINCT order_id) FROM shop_orders").fetchone()[0]
    assert 0.07 * total <= len(rows) <= 0.13 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(b.basket_product_pairs_from(spark, path), path, b.BASKET_PRODUCT_PAIRS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_copurchase_components(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(b.product_copurchase_components_from(spark, path), path,
                b.PRODUCT_COPURCHASE_COMPONENTS_SQL)


def test_components_on_made_up_chain(spark):
    # Orders o1..o3 chain products a-b, b-c, c-d; e is bought alone.
    items = spark.createDataFrame(
        [("o1", "a"), ("o1", "b"), ("o2", "b"), ("o2", "c"), ("o3", "d"), ("o3", "c"),
         ("o4", "e"), ("o4", "e")], "order_id string, product_id string")
    got = {r.product_id: (r.component, r.size)
           for r in b.copurchase_components(spark, items).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def test_components_on_long_made_up_chain(spark):
    # Made-up baskets: a 60-product chain, a separate triangle and a loner.
    rows = [(f"o{i}", f"p{i:03d}") for i in range(60)] + \
        [(f"o{i}", f"p{i + 1:03d}") for i in range(59)] + \
        [("t1", "q1"), ("t1", "q2"), ("t2", "q2"), ("t2", "q3"), ("t3", "q3"), ("t3", "q1"),
         ("solo", "z9")]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_order: dict = {}
    for o, p in rows:
        by_order.setdefault(o, []).append(p)
    for ps in by_order.values():
        for p in ps[1:]:
            ra, rb = find(ps[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for p in {p for _, p in rows}:
        members.setdefault(find(p), []).append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.product_id: (r.component, r.size)
           for r in b.copurchase_components(spark, items).collect()}
    assert got == expected


def test_joins_on_a_hot_product_are_split(spark, monkeypatch):
    # Made-up lines: every order holds the hot product and one of 997 others.
    items = (spark.range(0, 100_000, 1, 8)
             .select(F.sha2(F.col("id").cast("string"), 256).alias("order_id"),
                     F.explode(F.array(F.lit("hot"), (F.col("id") % 997).cast("string")))
                     .alias("product_id")))
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    plans = []
    checkpoint = type(items).checkpoint

    def noted(frame, *args, **options):
        made = checkpoint(frame, *args, **options)
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return made

    monkeypatch.setattr(type(items), "checkpoint", noted)
    before = {name: spark.conf.get(name, None) for name in low}
    try:
        for name, value in low.items():
            spark.conf.set(name, value)
        assert b.basket_product_pairs(items).count() == 997
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert any("SortMergeJoin(skew=true) [product_id" in plan for plan in plans)
