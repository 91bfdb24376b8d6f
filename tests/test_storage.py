"""Stopped writes, reruns and replaced versions of stored tables."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martlet.plans.materialize import append_new, merge_by_key, refresh
from martlet.sources import storage
from martlet.sources.landing import source_manifest, write_table
from martlet.sources.storage import data_files, erase_rows, merge_files, read_table, unused_loads


def facts(spark, first, last):
    """Two equal rows for each key; every fifth key has no time."""
    return spark.range(first, last, 1, 4).select(
        F.md5(F.col("id").cast("string")).alias("k"), "id",
        F.when(F.col("id") % 5 > 0, F.expr("timestamp_ntz'2018-01-15 00:00:00'")
               + F.make_interval(months=(F.col("id") % 3).cast("int"))).alias("at"),
        F.explode(F.array(F.lit(1), F.lit(1))).alias("n"))


def broken(df):
    """The same rows, but the task that reaches id 15 fails after others have written."""
    return df.withColumn("id", F.when(F.col("id") == 15, F.raise_error(F.lit("stopped"))
                                      .cast("bigint")).otherwise(F.col("id")))


def ids(spark, path):
    return sorted(r.id for r in read_table(spark, path).select("id").collect())


WRITES = {
    "refresh": lambda spark, df, path: refresh(df, path),
    "append": lambda spark, df, path: append_new(spark, df, path, "k"),
    "append by month": lambda spark, df, path: append_new(spark, df, path, "k", month_of="at"),
    "merge": lambda spark, df, path: merge_by_key(spark, df, path, "k"),
    "sink": lambda spark, df, path: write_table(df, path),
}


@pytest.mark.parametrize("name", WRITES)
def test_stopped_write_keeps_the_table_and_a_rerun_completes_it(spark, tmp_path, monkeypatch, name):
    path, write = str(tmp_path / "table"), WRITES[name]
    write(spark, facts(spark, 0, 10), path)
    before = ids(spark, path)
    with pytest.raises(PySparkException):
        write(spark, broken(facts(spark, 0, 20)), path)
    assert ids(spark, path) == before

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # all files are written, none is published
        patch.setattr(storage, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            write(spark, facts(spark, 0, 20), path)
    assert ids(spark, path) == before
    for _ in range(2):
        write(spark, facts(spark, 0, 20), path)
        assert ids(spark, path) == sorted([*range(20)] * 2)


def test_unused_loads_are_listed_and_strange_folders_refused(spark, tmp_path):
    path = str(tmp_path / "table")
    for last in (1, 2, 3):
        refresh(facts(spark, 0, last), path)
    assert len(unused_loads(spark, path)) == 2
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError):
        refresh(facts(spark, 0, 1), str(tmp_path / "plain"))


def test_no_folder_is_renamed_and_a_cut_record_is_passed_over(spark, tmp_path):
    path = tmp_path / "table"
    refresh(facts(spark, 0, 5), str(path))
    reader = read_table(spark, str(path))
    folders = {p: os.stat(p).st_ino for p in path.iterdir()}
    append_new(spark, facts(spark, 0, 9), str(path), "k")
    assert folders.items() <= {p: os.stat(p).st_ino for p in path.iterdir()}.items()
    newest = max((path / "_records").glob("*.json"))
    text = newest.read_text()
    (path / "_records" / "00000009.json").write_text(text[:len(text) // 2])
    assert ids(spark, str(path)) == sorted([*range(9)] * 2)
    refresh(facts(spark, 20, 22), str(path))
    assert ids(spark, str(path)) == [20, 20, 21, 21]
    assert reader.count() == 10  # one who began on the old rows finishes on them


@pytest.mark.parametrize("month_of", [None, "at"])
def test_new_columns_are_added_and_old_types_kept(spark, tmp_path, month_of):
    path = str(tmp_path / "table")

    def load(df):
        return append_new(spark, df, path, "k", month_of=month_of).rows_added

    old, new = facts(spark, 0, 3), facts(spark, 2, 5).withColumn("channel", F.lit("web"))
    assert [load(df) for df in (old, new, new, old, facts(spark, 5, 6))] == [6, 4, 0, 0, 2]
    table = read_table(spark, path)
    assert table.columns == ["k", "id", "at", "n", "channel"]
    assert {(r.id, r.channel) for r in table.collect()} == {
        (0, None), (1, None), (2, None), (3, "web"), (4, "web"), (5, None)}
    for wrong in (facts(spark, 7, 8).withColumn("n", F.lit("1")), facts(spark, 7, 8).drop("n"),
                  new.withColumn("channel", F.lit(1))):
        with pytest.raises(ValueError):
            load(wrong)
    assert read_table(spark, path).count() == 12


def test_erasing_rewrites_only_the_loads_that_hold_the_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    for first in (0, 10, 20):
        append_new(spark, facts(spark, first, first + 10), path, "k", month_of="at")
    before = set(storage.current_record(spark, path).loads)
    keys = spark.createDataFrame([(11,), (12,), (99,)], "id long")
    assert [erase_rows(spark, path, keys) for _ in range(2)] == [4, 0]
    assert len(before & set(storage.current_record(spark, path).loads)) == 2
    assert erase_rows(spark, path, F.col("id") >= 13) == 34
    assert ids(spark, path) == sorted([*range(11)] * 2)
    assert erase_rows(spark, path, F.lit(True)) == 22
    assert ids(spark, path) == [] and read_table(spark, path).columns == ["k", "id", "at", "n"]
    assert append_new(spark, facts(spark, 0, 2), path, "k", month_of="at").rows_added == 4


@pytest.mark.parametrize("month_of", [None, "at"])
def test_merged_files_hold_the_same_rows_and_take_further_loads(spark, tmp_path, month_of):
    path = str(tmp_path / "table")

    def load(first, last, **columns):
        df = facts(spark, first, last).withColumns(columns)
        return append_new(spark, df, path, "k", month_of=month_of).rows_added

    for first in (0, 10, 20):
        load(first, first + 10)
    load(30, 32, channel=F.lit("web"))
    before = sorted(map(repr, read_table(spark, path).collect()))
    assert data_files(spark, path).count() >= 4
    assert [merge_files(spark, path) for _ in range(2)] == [True, False]
    assert data_files(spark, path).count() == 1
    assert sorted(map(repr, read_table(spark, path).collect())) == before
    assert [load(0, 32), load(25, 40)] == [0, 16]
    view = spark.sql(storage.table_query(spark, path))
    assert sorted(r.id for r in view.collect()) == ids(spark, path) == sorted([*range(40)] * 2)
    assert erase_rows(spark, path, F.col("id") < 35) == 70
    assert merge_files(spark, path) or data_files(spark, path).count() == 1
    assert ids(spark, path) == sorted([*range(35, 40)] * 2)


def test_large_files_are_left_alone_and_too_large_ones_divided(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    refresh(spark.range(0, 40000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("k")), path)
    size = data_files(spark, path).first()["bytes"]
    monkeypatch.setattr(storage, "SMALL_FILE_BYTES", size // 8)
    monkeypatch.setattr(storage, "MERGED_FILE_BYTES", size // 4 + 1)
    assert not merge_files(spark, path)
    monkeypatch.setattr(storage, "LARGEST_FILE_BYTES", size // 2)
    assert [merge_files(spark, path) for _ in range(2)] == [True, False]
    assert data_files(spark, path).count() == 4 and read_table(spark, path).distinct().count() == 40000
    large = set(storage.current_record(spark, path).loads)
    for n in (1, 2):
        storage.add_to_table(spark.range(n).select(F.col("id").cast("string").alias("k")), path)
    assert merge_files(spark, path)
    assert large < set(storage.current_record(spark, path).loads)


def test_merged_files_are_little_larger_than_small_ones():
    """The task that writes a merged file holds several times its size."""
    assert storage.SMALL_FILE_BYTES < storage.MERGED_FILE_BYTES < 1.5 * storage.SMALL_FILE_BYTES


def test_full_refresh_drops_gathered_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    append_new(spark, facts(spark, 0, 5), path, "k", month_of="at")
    append_new(spark, facts(spark, 3, 8), path, "k", full_refresh=True, month_of="at")
    assert ids(spark, path) == sorted([*range(3, 8)] * 2)


def test_manifest_lists_empty_and_underscored_exports(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "_items.csv").write_text("a\n1\n")
    assert sorted((r.table_name, r.size_bytes) for r in
                  source_manifest(spark, str(tmp_path)).collect()) == [("EMPTY", 0), ("_ITEMS", 4)]
