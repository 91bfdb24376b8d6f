import pytest
from pyspark.sql import functions as F

from martlet.plans import dashboard as d
from martlet.sources.exports import read_exports
from tests.oracle import assert_same

CASES = [
    ("sales_dashboard_table", d.sales_dashboard_table_from, d.SALES_DASHBOARD_TABLE_SQL),
    ("sales_dashboard_cube", d.sales_dashboard_cube_from, d.SALES_DASHBOARD_CUBE_SQL),
    ("open_orders_daily", d.open_orders_daily_from, d.OPEN_ORDERS_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_dashboard_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), path, sql) > 0


def test_a_seller_with_most_lines_is_split(spark, sf_small):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in settings}
    exports = read_exports(spark, sf_small)
    seller = exports["shop_sellers"].first()["seller_id"]
    exports["order_items"] = exports["order_items"].withColumn(
        "seller_id", F.when(F.crc32("order_id") % 10 < 8, seller).otherwise(F.col("seller_id")))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        table = d.sales_dashboard_table(exports)
        assert len(table.collect()) == exports["order_items"].distinct().count()
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
