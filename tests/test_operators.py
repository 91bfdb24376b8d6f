"""Operators on small rows built here, odd rows included."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from martlet.functions.keys import row_fingerprint, surrogate_key
from martlet.operators.joins import lookup, new_rows
from martlet.operators.versions import current_orders, distinct_rows
from martlet.plans.materialize import append_new, merge_by_key, read_table
from martlet.plans.models import dim_orders, fact_order_items
from martlet.sources.landing import read_csv, read_text_csv, source_manifest

ORDER_SCHEMA = ("order_id string, customer_id string, order_status string, "
                "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                "order_delivered_carrier_date timestamp_ntz, "
                "order_delivered_customer_date timestamp_ntz, "
                "order_estimated_delivery_date timestamp_ntz")


def orders(spark, rows):
    # Made-up order snapshots for the test.
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def ts(text):
    import datetime
    return None if text is None else datetime.datetime.fromisoformat(text)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_current_row_prefers_progress_then_status_then_nulls_lowest(spark):
    a = ("o1", "c1", "shipped", ts("2017-01-01 10:00:00"), ts("2017-01-01 11:00:00"),
         ts("2017-01-02 10:00:00"), None, ts("2017-01-15 00:00:00"))
    b = ("o1", "c1", "delivered", ts("2017-01-01 10:00:00"), ts("2017-01-01 11:00:00"),
         ts("2017-01-02 10:00:00"), ts("2017-01-09 10:00:00"), ts("2017-01-15 00:00:00"))
    c = ("o2", "c2", "created", ts("2017-02-01 10:00:00"), None, None, None,
         ts("2017-02-15 00:00:00"))
    d = ("o2", "c2", "canceled", ts("2017-02-01 10:00:00"), None, None, None,
         ts("2017-02-15 00:00:00"))
    e = ("o3", "c3", "approved", ts("2017-03-01 10:00:00"), ts("2017-03-01 12:00:00"), None,
         None, ts("2017-03-15 00:00:00"))
    f = ("o3", "c3", "approved", ts("2017-03-01 10:00:00"), None, ts("2017-03-02 12:00:00"),
         None, ts("2017-03-15 00:00:00"))
    got = {r.order_id: r for r in current_orders(orders(spark, [a, b, b, c, d, e, f]),
                                                 with_versions=True).collect()}
    assert got["o1"].order_status == "delivered" and got["o1"].versions == 2
    assert got["o2"].order_status == "created" and got["o2"].versions == 2
    # Equal progress and status: the later approval wins over a NULL approval.
    assert got["o3"].order_approved_at is not None


def test_versions_accumulate_and_reruns_add_nothing(spark, tmp_path):
    base = ("o1", "c1", "{}", ts("2017-01-01 10:00:00"), None, None, None,
            ts("2017-01-15 00:00:00"))
    path = str(tmp_path / "dim_orders")
    sizes = []
    for status in ("created", "approved", "created"):
        row = tuple(status if v == "{}" else v for v in base)
        append_new(spark, dim_orders(orders(spark, [row])), path, "order_sk",
                   month_of="order_purchase_timestamp")
        sizes.append(read_table(spark, path).count())
    assert sizes == [1, 2, 2]


def test_repeated_new_rows_are_all_appended(spark, tmp_path):
    row = ("o1", "c1", "created", ts("2017-01-01 10:00:00"), None, None, None, None)
    path = str(tmp_path / "t")
    append_new(spark, dim_orders(orders(spark, [row])), path, "order_sk")
    other = ("o2",) + row[1:]
    result = append_new(spark, dim_orders(orders(spark, [other, other, row])), path, "order_sk")
    assert result.rows_added == 2 and read_table(spark, path).count() == 3


def test_changed_types_are_rejected(spark, tmp_path):
    row = ("o1", "c1", "created", ts("2017-01-01 10:00:00"), None, None, None, None)
    path = str(tmp_path / "t")
    append_new(spark, dim_orders(orders(spark, [row])), path, "order_sk")
    drifted = dim_orders(orders(spark, [row])).withColumn("order_status", F.lit(1))
    with pytest.raises(ValueError):
        append_new(spark, drifted, path, "order_sk")
    assert read_table(spark, path).count() == 1


def test_merge_replaces_keeps_and_inserts(spark, tmp_path):
    path, schema = str(tmp_path / "current"), "order_id string, status string"
    merge_by_key(spark, spark.createDataFrame([("o1", "a"), ("o2", "a")], schema), path,
                 "order_id")
    update = spark.createDataFrame([("o2", "b"), ("o3", "a")], schema)
    merge_by_key(spark, update, path, "order_id")
    merge_by_key(spark, update, path, "order_id")
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [
        ("o1", "a"), ("o2", "b"), ("o3", "a")]


def test_new_rows_is_a_plain_anti_join(spark):
    source = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    target = spark.createDataFrame([("a",), (None,)], "k string")
    out = new_rows(source, target, "k")
    assert sorted(r.k or "" for r in out.collect()) == ["", "b", "b"]
    assert "BroadcastNestedLoopJoin" not in plan_text(out)


def test_lookup_falls_back_to_shuffle_join_beyond_bound(spark):
    df = spark.createDataFrame([("x",), ("y",), ("z",)], "k string")
    table = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "k string, v int")
    for bound in (1, 100):
        rows = sorted((r.k, r.v) for r in lookup(df, table, "k", ["v"], max_rows=bound).collect())
        assert rows == [("x", 1), ("x", 2), ("y", 3), ("z", None)]


def test_keys_do_not_depend_on_time_zone_or_partitioning(spark, odd):
    from martlet.sources.exports import read_export

    items = read_export(spark, odd, "order_items")
    shop_orders = read_export(spark, odd, "shop_orders")
    before = sorted(r[0] for r in fact_order_items(items, shop_orders).select(
        "order_item_sk").collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        after = sorted(r[0] for r in fact_order_items(items.repartition(7), shop_orders)
                       .select("order_item_sk").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_item_fact_reads_two_order_columns(spark, sf_small):
    from martlet.sources.exports import read_export

    plan = plan_text(fact_order_items(read_export(spark, sf_small, "order_items"),
                                      read_export(spark, sf_small, "shop_orders")))
    assert "ReadSchema: struct<order_id:string,customer_id:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fingerprint_separates_what_keys_confuse(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "c"), ("", "c")],
                               "x string, y string")
    keys = {r[0] for r in df.select(surrogate_key("x", "y")).collect()}
    prints = {r[0] for r in df.select(row_fingerprint("x", "y")).collect()}
    assert len(keys) == 3 and len(prints) == 4
    wide = spark.createDataFrame([("a", "long text"), ("a", "long text"), ("a", "other")],
                                 "k string, text string")
    assert distinct_rows(wide, ["k"]).count() == 2


def test_csv_edge_cases(spark, tmp_path):
    # Made-up export with awkward fields.
    path = tmp_path / "odd.csv"
    path.write_bytes("﻿a,b,c\n".encode() + b'"x, ""y""\r\nz",back\\,\n1,,"01037"\n2\n')
    rows = read_text_csv(spark, str(path)).collect()
    assert rows[0].a == 'x, "y"\r\nz' and rows[0].b == "back\\" and rows[0].c is None
    assert rows[1].b is None and rows[1].c == "01037" and rows[2].b is None
    typed = read_csv(spark, str(path), schema=None).schema
    assert [f.name for f in typed.fields] == ["a", "b", "c"]
    header_only = tmp_path / "empty.csv"
    header_only.write_text("a,b\n")
    assert read_text_csv(spark, str(header_only)).count() == 0


def test_manifest_reads_table_folders_as_one_table(spark, tmp_path):
    folder = tmp_path / "land"
    (folder / "orders.csv").mkdir(parents=True)
    (folder / "orders.csv" / "part-0.csv").write_text("a\n1\n")
    (folder / "orders.csv" / "part-1.csv").write_text("a\n2\n")
    (folder / "items.csv").write_text("a\n3\n")
    (folder / "old").mkdir()
    (folder / "old" / "items.csv").write_text("a\n4\n")
    (folder / "notes.txt").write_text("not an export")
    rows = source_manifest(spark, str(folder)).collect()
    assert sorted((r.table_name, r.file_name) for r in rows) == [
        ("ITEMS", "items.csv"), ("ORDERS", "part-0.csv"), ("ORDERS", "part-1.csv")]
    assert all(r.size_bytes == os.path.getsize(r.path.replace("file:", "")) for r in rows)


def test_elapsed_times_ignore_daylight_saving(spark, sf_small):
    from martlet.plans import sales
    from tests.oracle import assert_same

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert_same(sales.review_response_time_from(spark, sf_small), sf_small,
                    sales.REVIEW_RESPONSE_TIME_SQL)
        assert_same(sales.delivery_performance_by_state_from(spark, sf_small), sf_small,
                    sales.DELIVERY_PERFORMANCE_BY_STATE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_translation_lookup_is_broadcast_and_filters_reach_the_scan(spark, sf_small):
    from martlet.plans.models import dim_products
    from martlet.sources.exports import read_export

    plan = plan_text(dim_products(read_export(spark, sf_small, "shop_products"),
                                  read_export(spark, sf_small, "category_translation")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters: [IsNotNull(product_category_name)]" in plan


def test_incremental_load_reads_only_the_months_it_brings(spark, sf_small, tmp_path):
    from martlet.sources.storage import PARTITION_COLUMN, read_stored
    from martlet.sources.exports import read_export

    orders = read_export(spark, sf_small, "shop_orders")
    path = str(tmp_path / "dim_orders")
    append_new(spark, dim_orders(orders), path, "order_sk", month_of="order_purchase_timestamp")
    months = read_stored(spark, path).select(PARTITION_COLUMN).distinct().count()
    late = orders.where(F.col("order_purchase_timestamp") >= "2018-08-01")
    batch_months = late.select(F.trunc("order_purchase_timestamp", "month")).distinct().count()
    assert 0 < batch_months < months
    result = append_new(spark, dim_orders(late), path, "order_sk",
                        month_of="order_purchase_timestamp")
    assert result.rows_added == 0


def test_a_large_one_line_export_splits_and_reads_back(spark, sf_small, tmp_path):
    from martlet.sources.exports import EXPORT_SCHEMAS, read_export
    from martlet.sources.landing import read_csv
    items = read_export(spark, sf_small, "order_items")
    path = str(tmp_path / "order_items.csv")
    items.coalesce(1).write.option("header", True).option("escape", '"') \
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = read_csv(spark, path, EXPORT_SCHEMAS["order_items"], multi_line=False)
        assert back.rdd.getNumPartitions() > 1
        assert back.exceptAll(items).count() == items.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stored_tables_are_compressed_well(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    append_new(spark, spark.range(9).select(F.sha1(F.col("id").cast("string")).alias("k")),
               str(tmp_path / "t"), "k")
    files = glob.glob(f"{tmp_path}/t/part_load=*/*.parquet")
    assert files and all(pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
                         for file in files)
