"""The anonymised share and the comparison of the change feed with the export."""

from datetime import datetime

import pytest

from martlet.plans import feeds, sharing
from martlet.sources.exports import read_export
from martlet.sources.storage import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_feed_reconciliation(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(feeds.feed_reconciliation_from(spark, path), path, feeds.FEED_RECONCILIATION_SQL)


def test_each_kind_of_difference(spark):
    day = [datetime(2018, 4, n) for n in range(1, 30)]
    feed = spark.createDataFrame(
        [("same", day[3], "sent", day[20]), ("status", day[2], "sent", day[20]),
         ("status", day[4], "lost", day[20]), ("date", day[3], "sent", day[21]),
         ("two", day[3], "lost", day[21]), ("gone", day[3], "sent", day[20])],
        "order_id string, exported_at timestamp_ntz, order_status string, "
        "order_estimated_delivery_date timestamp_ntz")
    placed = dict.fromkeys(["same", "status", "date", "two", "missed"], day[1]) | {
        "late": day[4], "early": datetime(2018, 3, 31)}
    orders = spark.createDataFrame(
        [(key, "c", "sent", at, None, None, None, day[20]) for key, at in placed.items()],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp "
        "timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    found = {r.order_id: r.difference for r in feeds.feed_reconciliation(feed, orders).collect()}
    assert found == {"status": "status", "date": "promised_date", "two": "both",
                     "gone": "not_in_export", "missed": "not_in_feed"}


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_share_gives_the_same_figures_without_ids(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    tables = {name: read_export(spark, path, name) for name in sharing.SHARED_TABLES}
    sharing.share_anonymised(tables, str(tmp_path), "a secret made up for this test")
    share = {name: read_table(spark, f"{tmp_path}/{name}") for name in tables}
    spent = sharing.spending_by_address(share)
    columns = "postal_region, customer_state, orders, paid"
    assert_same(spent.selectExpr(*columns.split(", ")), path,
                f"SELECT {columns} FROM ({sharing.ANONYMISED_SHARE_SQL})")
    for name, table in tables.items():
        assert share[name].count() == table.count()
        assert not set(share[name].columns) & set(sharing.LEFT_OUT)
        for column in set(table.columns) & set(sharing.PERSONAL_IDS):
            assert (share[name].select(column).distinct().count()
                    == table.select(column).distinct().count())
            assert share[name].join(table, column, "left_semi").isEmpty()


def test_small_groups_lose_their_place(spark):
    people = spark.createDataFrame(
        [(f"a{i}", f"p{i % 4}", 12345, "city", "SP") for i in range(9)]
        + [(f"b{i}", f"q{i}", 98765, "city", "RS") for i in range(5)] + [("c", "r", None, "city", None)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string")
    found = sharing.coarse_places(people).groupBy("postal_region", "customer_state").count()
    assert {tuple(r) for r in found.collect()} == {(None, None, 10), (9, "RS", 5)}
