"""Listing and loading exports: odd files, broken rows and connectors."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from martlet.sources.connector import replace_through_connector
from martlet.sources.landing import (land_snapshot, load_raw, read_text_csv, source_manifest)
from martlet.sources.quarantine import load_with_quarantine
from martlet.sources.storage import read_table

NUMBERS = StructType().add("n", "integer").add("note", "string").add("day", "timestamp_ntz")


def test_exports_without_a_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in (("empty", ""), ("unknown", ""), ("numbers", "n,note,day\n1,a,\n")):
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    manifest = source_manifest(spark, str(tmp_path / "in"))
    lake, raw = str(tmp_path / "lake"), str(tmp_path / "raw")
    assert {tuple(r) for r in land_snapshot(spark, manifest, lake).collect()} == {
        ("EMPTY", 0, 0), ("UNKNOWN", 0, 0), ("NUMBERS", 1, 3)}
    for lake_root in (lake, None):
        report = load_raw(spark, manifest, raw, {"empty": NUMBERS, "numbers": NUMBERS}, lake_root)
        assert {tuple(r) for r in report.collect()} == {("EMPTY", 0), ("UNKNOWN", 0), ("NUMBERS", 1)}
        assert read_table(spark, f"{raw}/EMPTY").schema == NUMBERS


def test_underscored_exports_are_refused_by_name(spark, tmp_path):
    (tmp_path / "_items.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="_items.csv"):
        land_snapshot(spark, source_manifest(spark, str(tmp_path)), str(tmp_path / "lake"))


def test_parts_are_listed_at_any_depth(spark, tmp_path):
    (tmp_path / "a" / "orders.csv").mkdir(parents=True)
    (tmp_path / "a" / "orders.csv" / "part-1.csv").write_text("n\n1\n")
    (tmp_path / "a" / "orders.csv" / "_SUCCESS").write_text("")
    (tmp_path / "items.csv").write_text("n\n1\n")
    flat = source_manifest(spark, str(tmp_path / "a")).collect()
    assert [(r.file_name, r.size_bytes, r.table_name) for r in flat] == [("part-1.csv", 4, "ORDERS")]
    deep = source_manifest(spark, str(tmp_path), recursive=True).collect()
    assert {r.table_name for r in deep} == {"ITEMS", "PART-1"}


def test_large_exports_without_line_breaks_are_read_in_several_tasks(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text("n\n" + "1\n" * 200_000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        path = str(tmp_path / "order_items.csv")
        assert read_text_csv(spark, path).rdd.getNumPartitions() == 1
        assert read_text_csv(spark, path, multi_line=False).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


# Deliberately broken rows, made up for the test, with what is wrong with them.
BROKEN = {"x,b,2018-01-01 00:00:00": "bad_value", "5,b,yesterday": "bad_value", "6,b": "too_few_fields",
          '7,"a, ""b"",",,': "too_many_fields", '"8,"': "too_few_fields"}


def test_broken_rows_are_set_aside_with_their_text(spark, tmp_path):
    (tmp_path / "in").mkdir()
    good = ["1,a,2018-01-01 00:00:00", '2,"a, ""b""\n c",', ",,"]
    (tmp_path / "in" / "numbers.csv").write_text("\n".join(["n,note,day", *good, *BROKEN, good[0]]) + "\n")
    (tmp_path / "in" / "empty.csv").write_text("")
    raw, aside = str(tmp_path / "raw"), str(tmp_path / "aside")
    for _ in range(2):  # a second load replaces both tables
        report = load_with_quarantine(spark, source_manifest(spark, str(tmp_path / "in")), raw, aside,
                                      {"numbers": NUMBERS, "empty": NUMBERS})
        assert {tuple(r) for r in report.collect()} == {("NUMBERS", 9, 4, 2, 2, 1),
                                                        ("EMPTY", 0, 0, 0, 0, 0)}
    assert {r.text: r.reason for r in read_table(spark, f"{aside}/NUMBERS").collect()} == BROKEN
    assert {r.file for r in read_table(spark, f"{aside}/NUMBERS").collect()} == {"numbers.csv"}
    loaded = read_table(spark, f"{raw}/NUMBERS")
    assert loaded.schema == NUMBERS
    assert sorted((r.n or 0, r.note) for r in loaded.collect()) \
        == [(0, None), (1, "a"), (1, "a"), (2, 'a, "b"\n c')]


def test_a_connector_is_not_called_with_broken_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_through_connector(spark.range(3), "orc", path=path)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).alias("n"))
    with pytest.raises(PySparkException):
        replace_through_connector(broken, "orc", path=path)
    assert spark.read.orc(path).count() == 3
    replace_through_connector(spark.range(2).selectExpr("id AS n", "'a' AS b"), "orc", path=path)
    assert spark.read.orc(path).columns == ["n", "b"] and spark.read.orc(path).count() == 2
