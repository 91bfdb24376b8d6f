"""Landing folders of CSV exports: listing, lake snapshots, raw loads.

A landing folder holds one export per table: ``<table>.csv`` directly in the
folder, or a folder named ``<table>.csv`` holding part files (how Spark and
most exporters write large tables).  The table name is the file name without
``.csv``, upper-cased.  Listing reads only file names and sizes; no row reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.sources.files import entries, is_hidden
from martlet.sources.split_csv import read_split_csv
from martlet.sources.storage import read_table, replace_table

# Reader options for the exports: header line, RFC 4180 quoting (fields may
# hold commas, line breaks and doubled quotes), backslash taken literally.
CSV_OPTIONS = {
    "header": "true",
    "pathGlobFilter": "*.csv",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Exports without free text hold no line breaks within fields, so Spark's reader
# splits large files of theirs into several tasks.
ONE_LINE_PER_ROW = frozenset({
    "shop_customers", "shop_orders", "order_items", "order_payments", "shop_products",
    "shop_sellers", "category_translation",
})


#: Files above this size are read by several tasks, whatever their fields hold.
SPLIT_ABOVE_BYTES = 256 * 1024 * 1024


def _table_name(file_name: str) -> str:
    return file_name.removesuffix(".csv").upper()


def source_manifest(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """One row per CSV file waiting under ``root``, empty files included.

    Columns: ``file_name``, ``path``, ``size_bytes``, ``table_name``.  The
    flat listing (default) takes ``*.csv`` files directly in ``root`` and the
    part files of folders named ``*.csv`` there; other subfolders are not
    searched.  ``recursive=True`` searches every level and names each file's
    table by its base name.  Raises ``FileNotFoundError`` when there is no
    CSV file, and ``ValueError`` when two exports map to one table name.

    The driver lists one level only.  Spark lists the part files below it.
    """
    found = [entry for entry in entries(spark, root) if entry.name.endswith(".csv") or recursive]
    single = [(entry.name, entry.path, entry.size, _table_name(entry.name), entry.path)
              for entry in found if not entry.is_folder and entry.name.endswith(".csv")]
    manifest = spark.createDataFrame(single, "file_name string, path string, size_bytes bigint, "
                                             "table_name string, export string")
    folders = [entry.path for entry in found if entry.is_folder and not is_hidden(entry.name)]
    if folders:
        parts = (spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
                 .option("pathGlobFilter", "*.csv" if recursive else "*").load(folders))
        export = F.col("path") if recursive else F.regexp_replace("path", "/[^/]*$", "")
        name = F.element_at(F.split(export, "/"), -1)
        manifest = manifest.unionByName(parts.select(
            F.element_at(F.split("path", "/"), -1).alias("file_name"), "path",
            F.col("length").alias("size_bytes"),
            F.upper(F.regexp_replace(name, r"\.csv$", "")).alias("table_name"),
            export.alias("export")))
    exports = (manifest.groupBy("table_name").agg(F.count_distinct("export").alias("n"))
               .orderBy("table_name").collect())
    if not exports:
        raise FileNotFoundError(f"no CSV export under {root}")
    clashes = [row["table_name"] for row in exports if row["n"] > 1]
    if clashes:
        raise ValueError(f"several exports map to one table: {clashes}")
    return manifest.drop("export")


def export_locations(manifest: DataFrame) -> dict[str, list[str]]:
    """Table name -> locations to read: a table folder as one path, else its files.

    Parts of a folder named ``<table>.csv`` collapse to the folder, so the
    driver handles one path per export, not one per part file.  Exports without
    a single byte have no location.  Raises ``ValueError`` for files that Spark's
    readers would pass over because of their names.
    """
    parent = F.regexp_replace(F.col("path"), r"/[^/]*$", "")
    parent_name = F.element_at(F.split(parent, "/"), -1)
    in_table_folder = parent_name.endswith(".csv") & (
        F.upper(F.regexp_replace(parent_name, r"\.csv$", "")) == F.col("table_name"))
    where = F.when(in_table_folder, parent).otherwise(F.col("path"))
    out: dict[str, list[str]] = {}
    for row in (manifest.groupBy("table_name", where.alias("location"))
                .agg(F.sum("size_bytes").alias("size")).orderBy("table_name", "location").collect()):
        if is_hidden(row.location.rsplit("/", 1)[1]):
            raise ValueError(f"Spark does not read {row.location}: rename it, so that it does not "
                             "begin with an underscore or a dot")
        out.setdefault(row.table_name, []).extend([row.location] if row["size"] else [])
    return out


def read_csv(spark: SparkSession, paths: str | list[str], schema: StructType | None = None,
             mode: str = "FAILFAST", multi_line: bool = True,
             broken_column: str | None = None) -> DataFrame:
    """Read CSV exports with a header.

    With ``schema`` the header must name the declared columns in order and
    values are parsed to the declared types; a malformed value fails the
    read (``mode='FAILFAST'``).  Without it every column is inferred, and a large
    file is read by several tasks whatever its fields hold.
    Empty fields read as NULL.  Without ``multi_line`` fields must not hold
    line breaks, and one large file is read by several tasks.  In the mode
    ``PERMISSIVE`` the schema's ``broken_column`` gets the text of broken rows.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if broken_column:
        reader = reader.option("columnNameOfCorruptRecord", broken_column)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false").option("mode", mode)
    elif multi_line and has_large_file(spark, paths):
        return read_split_csv(spark, [paths] if isinstance(paths, str) else paths, None,
                              CSV_OPTIONS, infer=True)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths)


def read_text_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read CSV exports keeping every field as text, exactly as written."""
    return (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
            .option("multiLine", multi_line).csv(paths))


def has_line_breaks(table_name: str) -> bool:
    """Whether fields of an export may hold line breaks, which keeps a file in one task."""
    return table_name.lower() not in ONE_LINE_PER_ROW


def has_large_file(spark: SparkSession, paths: str | list[str]) -> bool:
    """Whether a file is too large for one task."""
    return bool(spark.read.format("binaryFile").load(paths)
                .where(F.col("length") > SPLIT_ABOVE_BYTES).select("path").take(1))


def needs_splitting(spark: SparkSession, table_name: str, paths: list[str]) -> bool:
    """Whether an export has a file that is too large for one task but may hold line breaks."""
    return has_line_breaks(table_name) and has_large_file(spark, paths)


def read_declared(spark: SparkSession, name: str, paths: list[str],
                  schema: StructType | None) -> DataFrame | None:
    """An export by its declared types, if it has any.

    One without a single byte is an empty table, or None if its columns are unknown.
    """
    if paths and schema is not None and needs_splitting(spark, name, paths):
        return read_split_csv(spark, paths, schema, CSV_OPTIONS)
    if paths:
        return read_csv(spark, paths, schema, multi_line=has_line_breaks(name))
    return None if schema is None else spark.createDataFrame([], schema)


def write_table(df: DataFrame, target: str, format: str = "parquet", table: bool = False,
                **options: str) -> int:
    """Replace the stored table at a path (or a catalog table); returns its rows.

    Rows and schema are replaced.  The input is evaluated once; the count is
    read back from the written table.  A failed write to a path leaves the old
    table; one to a catalog table may not, as the catalog drops it first.
    """
    if table:
        df.write.format(format).mode("overwrite").options(**options).saveAsTable(target)
        return df.sparkSession.table(target).count()
    return replace_table(df, target, format, **options)


def land_snapshot(spark: SparkSession, manifest: DataFrame, lake_root: str,
                  parallelism: int = 4) -> DataFrame:
    """Copy each export, all fields as text, to ``<lake_root>/<TABLE>``.

    The copy replaces the previous one (never appends), so a later load can
    be replayed from the lake.  Fields are kept as parsed text: quotes are
    resolved, line breaks, tabs and surrounding spaces kept; empty is NULL.
    Returns ``(table_name, rows, columns)``; an export without a single byte has
    neither, and leaves an earlier copy as it is.
    """
    def copy(item: tuple[str, list[str]]) -> tuple[str, int, int]:
        name, paths = item
        if not paths:
            return name, 0, 0
        if needs_splitting(spark, name, paths):
            text = read_split_csv(spark, paths, None, CSV_OPTIONS)
        else:
            text = read_text_csv(spark, paths, has_line_breaks(name))
        return name, write_table(text, f"{lake_root.rstrip('/')}/{name}"), len(text.columns)

    # Tables are independent: submit their copy jobs side by side so small
    # exports do not leave the cluster idle.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        report = list(pool.map(copy, export_locations(manifest).items()))
    return spark.createDataFrame(report, "table_name string, rows bigint, columns int")


def _cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    names = [f.name for f in schema.fields]
    if df.columns != names:
        raise ValueError(f"columns {df.columns} differ from the declared {names}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_raw(spark: SparkSession, manifest: DataFrame, raw_root: str,
             schemas: Mapping[str, StructType], lake_root: str | None = None,
             parallelism: int = 1) -> DataFrame:
    """Load each export into its raw table ``<raw_root>/<TABLE>``, replacing it.

    Exports are read with their declared types (looked up by lower-case
    table name).  By default files load one after another and the first
    failure stops the load, leaving the tables already written in place;
    ``parallelism`` above one loads that many tables side by side, and a
    failure then stops the load once the tables in flight are done.  With
    ``lake_root`` the text snapshot is read and cast instead of parsing the
    CSV again.  An export without a single byte gives an empty table, or none if
    its columns are not declared.  Returns ``(table_name, rows)``.
    """
    def load(item: tuple[str, list[str]]) -> tuple[str, int]:
        name, paths = item
        schema = schemas.get(name.lower())
        if paths and lake_root is not None:
            text = read_table(spark, f"{lake_root.rstrip('/')}/{name}")
            df = _cast_to(text, schema) if schema is not None else text
        else:
            df = read_declared(spark, name, paths, schema)
        return name, 0 if df is None else write_table(df, f"{raw_root.rstrip('/')}/{name}")

    exports = list(export_locations(manifest).items())
    if parallelism <= 1:
        report = [load(item) for item in exports]
    else:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            report = list(pool.map(load, exports))
    return spark.createDataFrame(report, "table_name string, rows bigint")


def raw_sources(spark: SparkSession, raw_root: str, names) -> dict[str, DataFrame]:
    """The raw tables under ``raw_root`` by lower-case name, read lazily."""
    return {n.lower(): read_table(spark, f"{raw_root.rstrip('/')}/{n.upper()}") for n in names}


def ingestion_summary(manifest: DataFrame) -> DataFrame:
    """Files and bytes per table, plus a total row whose table_name is NULL."""
    return (manifest.rollup("table_name")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("size_bytes").cast("bigint").alias("size_bytes")))

