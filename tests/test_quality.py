import unicodedata
from collections import Counter

import pytest
from martlet.plans import quality as q
from tests.oracle import assert_same, duck

CASES = [
    ("check_not_null", q.check_not_null_from, q.CHECK_NOT_NULL_SQL),
    ("check_unique", q.check_unique_from, q.CHECK_UNIQUE_SQL),
    ("check_unique_combination", q.check_unique_combination_from,
     q.CHECK_UNIQUE_COMBINATION_SQL),
    ("check_not_mostly_null", q.check_not_mostly_null_from, q.CHECK_NOT_MOSTLY_NULL_SQL),
    ("multi_review_orders", q.multi_review_orders_from, q.MULTI_REVIEW_ORDERS_SQL),
    ("payment_reconciliation", q.payment_reconciliation_from, q.PAYMENT_RECONCILIATION_SQL),
    ("referential_integrity_report", q.referential_integrity_report_from,
     q.REFERENTIAL_INTEGRITY_REPORT_SQL),
    ("column_profile", q.column_profile_from, q.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_check_suite_has_36_checks_and_sees_planted_faults(spark, sf_small):
    out = {(r.model, r.check, r.columns): r for r in q.check_suite_from(spark, sf_small).collect()}
    assert len(out) == 36
    assert not out[("dim_products", "not_null", "product_category_name")].passed
    assert out[("dim_seller", "unique", "seller_id")].passed


def _fold(t):
    if t is None:
        return None
    s = "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c))
    return " ".join(s.lower().split()) or None


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_city_normalization_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    cust = con.execute("SELECT customer_state, customer_city FROM shop_customers").fetchall()
    sell = con.execute("SELECT seller_state, seller_city FROM shop_sellers").fetchall()
    expected: dict = {}
    for kind, rows in (("c", cust), ("s", sell)):
        for state, city in rows:
            e = expected.setdefault((state, _fold(city)), [0, 0, set()])
            e[0 if kind == "c" else 1] += 1
            if city is not None:
                e[2].add(city)
    exp = Counter((k[0], k[1], v[0], v[1], len(v[2])) for k, v in expected.items())
    got = Counter(tuple(r) for r in q.city_name_normalization_from(spark, path).collect())
    assert got == exp


def test_city_fold_laws(spark):
    # Made-up spellings of one city for the test.
    df = spark.createDataFrame([("SP", "São  Paulo "), ("SP", "sao paulo"), ("SP", "   ")],
                               "customer_state string, customer_city string")
    sellers = spark.createDataFrame([], "seller_state string, seller_city string")
    rows = {(r.city, r.customers, r.spellings) for r in
            q.city_name_normalization(df, sellers).collect()}
    assert rows == {("sao paulo", 2, 2), (None, 1, 1)}


def test_dedup_exports_round_trip(spark, odd, tmp_path):
    report = {r.table_name: r for r in q.dedup_exports(spark, odd, str(tmp_path)).collect()}
    con = duck(odd)
    for name, r in report.items():
        n_in = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        n_out = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()[0]
        assert (r.rows_in, r.rows_out, r.removed) == (n_in, n_out, n_in - n_out)
        written = spark.read.parquet(str(tmp_path / name))
        assert written.count() == n_out and written.distinct().count() == n_out


def test_profile_of_an_empty_table_names_its_columns(spark):
    rows = q.column_profile("t", spark.createDataFrame([], "a int, b string")).collect()
    assert sorted(tuple(r) for r in rows) == [("t", "a", 0, 0, 0, None, None),
                                              ("t", "b", 0, 0, 0, None, None)]
