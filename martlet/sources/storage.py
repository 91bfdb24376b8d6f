"""Stored tables that readers always find whole, on object stores too.

A table is a folder of loads (``part_load=...``), each written once and never moved.
Small record files in ``_records`` say which loads make up the table, with its
columns.  The newest complete record counts: writing it is the one step that
publishes a write, be it a new table, an added load or a rewritten one.  A job that
stops before it changes nothing, and a record that was cut short is passed over.

No folder is renamed, so the file system only has to show a small file whole once it
is closed.  A table takes one writer at a time.  Loads that no record names any more
stay for readers that are still at work; ``unused_loads`` lists them for removal.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martlet.sources.files import create_text, delete_folder, entries, is_hidden, read_text

# Partition columns that only serve storage; ``read_table`` leaves them out.
LOAD_COLUMN = "part_load"
# The month of a timestamp that is part of the surrogate key.  Two rows with one
# key share that timestamp, so a load only has to compare keys within its months.
PARTITION_COLUMN = "part_month"

#: No two files of a merged table are together smaller than this.
SMALL_FILE_BYTES = 128 * 1024 * 1024
#: What a merged file is to hold.  The task that writes it gets its rows from a shuffle,
#: where they take several times the room, so it is only a little above the lower bound.
MERGED_FILE_BYTES = 160 * 1024 * 1024
LARGEST_FILE_BYTES = 1024 * 1024 * 1024
#: Ids and keys are random text, which Spark's usual Parquet codec hardly makes smaller.
PARQUET_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class Record:
    """What makes up a stored table.

    ``schema`` includes the partition columns, ``added`` names the columns that later
    loads brought, and ``source`` tells what a replaced table was made from.  The files
    of ``merged`` loads are not divided by the partition columns but hold them.
    """

    schema: StructType
    loads: tuple[str, ...] = ()
    added: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    source: str | None = None
    merged: tuple[str, ...] = ()

    def without(self, loads: Collection[str]) -> Record:
        return replace(self, loads=tuple(load for load in self.loads if load not in loads),
                       merged=tuple(load for load in self.merged if load not in loads))

    def to_text(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_text(cls, text: str) -> Record:
        made = json.loads(text)
        return cls(**{name: tuple(value) if isinstance(value, list) else value
                      for name, value in made.items()}
                   | {"schema": StructType.fromJson(made["schema"])})


def _load_path(path: str, load: str) -> str:
    return f"{path.rstrip('/')}/{LOAD_COLUMN}={load}"


def _record_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of all record files, newest first."""
    return sorted((entry.path for entry in entries(spark, f"{path.rstrip('/')}/_records")
                   if entry.name.endswith(".json")), reverse=True)


def current_record(spark: SparkSession, path: str) -> Record | None:
    """The table's newest complete record, or None if nothing was published."""
    for file in _record_files(spark, path):
        try:
            return Record.from_text(read_text(spark, file))
        except ValueError:
            continue  # its writer stopped midway
    return None


def publish(spark: SparkSession, path: str, record: Record) -> None:
    """Make ``record`` the table's current one."""
    files = _record_files(spark, path)
    number = int(files[0].rsplit("/", 1)[1].removesuffix(".json")) + 1 if files else 1
    create_text(spark, f"{path.rstrip('/')}/_records/{number:08d}.json", record.to_text())


def unused_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders that no new reader uses: replaced, erased or never published loads."""
    record = current_record(spark, path)
    used = {f"{LOAD_COLUMN}={load}" for load in record.loads} if record else set()
    return sorted(entry.path for entry in entries(spark, path)
                  if entry.is_folder and not is_hidden(entry.name) and entry.name not in used)


def _write(df: DataFrame, path: str, record: Record, merged: bool = False) -> int:
    """Write ``df`` as a new load and publish ``record`` with it; returns its rows.

    Rows are counted in the written files, so ``df`` is evaluated once.  A load that
    fails or has no rows is removed again, and one without rows is not recorded.
    """
    spark, load = df.sparkSession, f"load-{uuid.uuid4().hex}"
    folder, rows = _load_path(path, load), 0
    try:
        options = (PARQUET_OPTIONS if record.format == "parquet" else {}) | record.options
        (df.write.format(record.format).partitionBy(*(() if merged else record.partition_by))
         .options(**options).save(folder))
        rows = (spark.read.format(record.format).schema(df.schema).options(**record.options)
                .load(folder).count())
    finally:
        if not rows:
            delete_folder(spark, folder)
    if rows:
        record = replace(record, loads=(*record.loads, load),
                         merged=(*record.merged, load) if merged else record.merged)
    publish(spark, path, record)
    return rows


def replace_table(df: DataFrame, path: str, format: str = "parquet",
                  partition_by: Sequence[str] = (), source: str | None = None,
                  **options: str) -> int:
    """Replace rows and columns of the table at ``path``; returns the rows written.

    ``df`` may read the table that it replaces.  ``source`` is kept in the record.
    """
    spark = df.sparkSession
    if current_record(spark, path) is None:
        for entry in entries(spark, path):
            if not is_hidden(entry.name) and not entry.name.startswith(f"{LOAD_COLUMN}="):
                raise ValueError(f"{entry.path} does not belong to a stored table")
    return _write(df, path, Record(df.schema, partition_by=tuple(partition_by), format=format,
                                   options=options, source=source))


def add_to_table(df: DataFrame, path: str) -> int:
    """Add all rows of ``df`` to the table at ``path``, or none if it fails.

    New columns are added to the table, NULL in the rows that it holds.  Columns that
    were added before may be absent.  Raises ``ValueError`` if others are, or if a
    column has another type.
    """
    record = _needed_record(df.sparkSession, path)
    stored = {f.name: f.dataType for f in record.schema.fields}
    new = {f.name: f.dataType for f in df.schema.fields}
    wrong = sorted(name for name in stored if name not in record.added and name not in new) + sorted(
        name for name in new if name in stored and stored[name] != new[name])
    if wrong:
        raise ValueError(f"columns {wrong} of the load are absent or differ in type from the "
                         f"table {path}; nothing added")
    added = [f for f in df.schema.fields if f.name not in stored]
    data = [f for f in record.schema.fields if f.name not in record.partition_by]
    last = [f for f in record.schema.fields if f.name in record.partition_by]
    return _write(df, path, replace(record, schema=StructType(data + added + last),
                                    added=(*record.added, *(f.name for f in added))))


def erase_rows(spark: SparkSession, path: str, erased: Column | DataFrame) -> int:
    """Erase rows from the table at ``path``; returns how many.

    ``erased`` is a condition, or a table of keys whose columns the rows are matched
    by.  Only loads that hold such rows are written anew.  Their old files are
    ``unused_loads`` from then on, to be removed by you once readers are done.
    """
    record = _needed_record(spark, path)
    stored = read_stored(spark, path)
    if isinstance(erased, DataFrame):
        hits = stored.join(erased, erased.columns, "left_semi")
    else:
        hits = stored.where(erased)
    found = {row[LOAD_COLUMN]: row["count"] for row in hits.groupBy(LOAD_COLUMN).count().collect()}
    if not found:
        return 0
    rest = stored.where(F.col(LOAD_COLUMN).isin(list(found)))
    if isinstance(erased, DataFrame):
        rest = rest.join(erased, erased.columns, "left_anti")
    else:
        rest = rest.where(~F.coalesce(erased, F.lit(False)))
    _write(rest.select(record.schema.names), path, record.without(found))
    return sum(found.values())


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that a reader of the table needs: their load, path and size in bytes."""
    record = _needed_record(spark, path)
    if not record.loads:
        return spark.createDataFrame([], f"{LOAD_COLUMN} string, path string, bytes bigint")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .load([_load_path(path, load) for load in record.loads])
            .select(F.regexp_extract("path", f"{LOAD_COLUMN}=([^/]+)", 1).alias(LOAD_COLUMN),
                    "path", F.col("length").alias("bytes")))


def merge_files(spark: SparkSession, path: str) -> bool:
    """Merge the table's small files into few large ones; returns whether there were any.

    Afterwards no two files are together smaller than ``SMALL_FILE_BYTES`` and none is
    larger than ``LARGEST_FILE_BYTES``.  Only loads that hold files outside these bounds
    are written anew, in one step, and no row changes.  Merged files are no longer
    divided by the partition columns but sorted by them, so that readers can still skip
    most of a file.
    """
    files = data_files(spark, path)
    smallest = [row["bytes"] for row in files.orderBy("bytes").select("bytes").take(2)]
    unfit = (F.col("bytes") < SMALL_FILE_BYTES) | (F.col("bytes") > LARGEST_FILE_BYTES)
    too_large = files.where(F.col("bytes") > LARGEST_FILE_BYTES).take(1)
    if not too_large and (len(smallest) < 2 or sum(smallest) >= SMALL_FILE_BYTES):
        return False
    loads = {row[LOAD_COLUMN]: row["total"] for row in
             files.groupBy(LOAD_COLUMN).agg(F.sum("bytes").alias("total"), F.max(unfit).alias("unfit"))
             .where("unfit").collect()}
    record = _needed_record(spark, path)
    rows = (read_stored(spark, path).where(F.col(LOAD_COLUMN).isin(list(loads)))
            .select(record.schema.names))
    n_files = -(-sum(loads.values()) // MERGED_FILE_BYTES)
    if record.partition_by:
        # The hash divides a month that fills more than one file.
        rows = (rows.repartitionByRange(n_files, *record.partition_by, F.xxhash64(*rows.columns))
                .sortWithinPartitions(*record.partition_by))
    else:
        rows = rows.repartition(n_files)
    _write(rows, path, record.without(loads), merged=bool(record.partition_by))
    return True


def _needed_record(spark: SparkSession, path: str) -> Record:
    record = current_record(spark, path)
    if record is None:
        raise FileNotFoundError(f"no table at {path}")
    return record


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its storage columns."""
    record = _needed_record(spark, path)
    if not record.loads:
        return spark.createDataFrame(
            [], StructType([*record.schema.fields, StructField(LOAD_COLUMN, StringType())]))

    def read(loads: Collection[str]) -> DataFrame:
        return (spark.read.format(record.format).schema(record.schema)
                .options(**record.options).option("basePath", path)
                .load([_load_path(path, load) for load in loads]))

    divided = record.without(record.merged).loads
    parts = [read(loads) for loads in (divided, record.merged) if loads]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as it was written."""
    return read_stored(spark, path).drop(LOAD_COLUMN, PARTITION_COLUMN)


def table_query(spark: SparkSession, path: str) -> str:
    """SQL that reads the Parquet table as it is now, for views in a catalog."""
    record = _needed_record(spark, path)
    fields = [f for f in record.schema.fields if f.name != PARTITION_COLUMN]

    def select(present: Sequence[str], source: str) -> str:
        return "SELECT " + ", ".join(
            f"`{f.name}`" if f.name in present
            else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields) + source

    if not record.loads:
        return select([], " WHERE false")
    names, parts = record.schema.names, []
    for load in record.loads:
        folder = _load_path(path, load)
        present = spark.read.parquet(folder).columns if record.added else names
        parts.append(select(present, f" FROM parquet.`{folder}`"))
    return " UNION ALL ".join(parts)
