"""Large CSV files with line breaks in fields, read by many tasks."""

import random

import pytest
from pyspark.sql.types import StructType

from martlet.sources import landing
from martlet.sources.landing import (CSV_OPTIONS, land_snapshot, load_raw, read_csv, read_text_csv,
                                     source_manifest)
from martlet.sources.split_csv import csv_rows, read_split_csv
from martlet.sources.storage import read_table

SCHEMA = StructType().add("a", "string").add("b", "string").add("n", "integer")
FIELDS = ["", "x", '"a ""q"" b"', '"l1\nl2"', '"\n\n"', '" s "', " t ", '"ü,é"', '"""\n"""',
          '"' + "a long field\n" * 300 + '"']


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 2,000 bytes, so the longest fields span several blocks."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "2000")
    yield
    spark.conf.set(name, before)


def write(path, rows, seed=1, end="\n"):
    draw = random.Random(seed)
    lines = [f"{draw.choice(FIELDS)},{draw.choice(FIELDS)},{i}" for i in range(rows)]
    path.write_text(end.join(["a,b,n", *lines]), newline="")
    return str(path)


def same(found, wanted):
    return sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))


def test_rows_equal_those_of_the_plain_reader(spark, tmp_path, small_blocks):
    paths = [write(tmp_path / "1.csv", 400), write(tmp_path / "2.csv", 150, seed=2),
             write(tmp_path / "3.csv", 0)]
    found = read_split_csv(spark, paths, SCHEMA, CSV_OPTIONS)
    assert found.rdd.getNumPartitions() > 20
    assert same(found, read_csv(spark, paths, SCHEMA))
    assert same(read_split_csv(spark, paths, None, CSV_OPTIONS), read_text_csv(spark, paths))


def test_line_ends_of_two_characters(spark, tmp_path, small_blocks):
    path = tmp_path / "a.csv"
    path.write_text('a,b,n\r\n"one\r\ntwo",,1\r\n\r\nx,"y",2\r\n', newline="")
    found = read_split_csv(spark, [str(path)], SCHEMA, CSV_OPTIONS)
    assert sorted((r.n, r.a, r.b) for r in found.collect()) == [(1, "one\r\ntwo", None), (2, "x", "y")]


def test_headers_must_agree(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("a,c\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        csv_rows(spark, [str(tmp_path / "1.csv"), str(tmp_path / "2.csv")])
    with pytest.raises(ValueError, match="differ from the declared"):
        read_split_csv(spark, [str(tmp_path / "1.csv")], SCHEMA, CSV_OPTIONS)


def test_large_exports_load_in_several_tasks(spark, tmp_path, small_blocks, monkeypatch):
    (tmp_path / "in").mkdir()
    path = write(tmp_path / "in" / "notes.csv", 300)
    wanted = read_csv(spark, path, SCHEMA)
    monkeypatch.setattr(landing, "SPLIT_ABOVE_BYTES", 1000)
    manifest, lake = source_manifest(spark, str(tmp_path / "in")), str(tmp_path / "lake")
    land_snapshot(spark, manifest, lake)
    for number, source in enumerate((None, lake)):
        raw = str(tmp_path / f"raw{number}")
        report = load_raw(spark, manifest, raw, {"notes": SCHEMA}, lake_root=source)
        assert [tuple(r) for r in report.collect()] == [("NOTES", 300)]
        assert same(read_table(spark, f"{raw}/NOTES"), wanted)


def test_types_of_a_large_file_are_inferred_in_several_tasks(spark, tmp_path, small_blocks,
                                                              monkeypatch):
    # Made-up rows for the test.
    path = tmp_path / "a.csv"
    path.write_text("text,number,price,day,none\n" + "".join(
        f'"line {n}\nline, too",{n},{n}.5,2018-01-02 03:04:{n % 60:02d},\n' for n in range(400)))
    wanted = read_csv(spark, str(path))
    monkeypatch.setattr(landing, "SPLIT_ABOVE_BYTES", 1000)
    found = read_csv(spark, str(path))
    assert found.dtypes == wanted.dtypes and same(found, wanted)
    assert wanted.rdd.getNumPartitions() == 1 and found.rdd.getNumPartitions() > 5
