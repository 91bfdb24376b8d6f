"""Loading exports that hold broken rows: good rows load, broken ones are set aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martlet.sources.landing import export_locations, has_line_breaks, read_csv
from martlet.sources.storage import replace_table

#: The column in which Spark's reader keeps the text of a row that it cannot read.
BROKEN = "_broken_row"
REASONS = ("bad_value", "too_few_fields", "too_many_fields")


def field_count(row: Column) -> Column:
    """Fields of a CSV row: one more than its commas outside quotes."""
    return F.length(F.regexp_replace(F.regexp_replace(row, '"[^"]*"', ""), "[^,]", "")) + 1


def split_rows(rows: DataFrame, fields: int) -> tuple[DataFrame, DataFrame]:
    """Good rows, and (file, text, reason) of the broken ones."""
    count = field_count(F.col(BROKEN))
    reason = (F.when(count < fields, "too_few_fields").when(count > fields, "too_many_fields")
              .otherwise("bad_value"))
    return (rows.where(F.col(BROKEN).isNull()).drop(BROKEN, "_file"),
            rows.where(F.col(BROKEN).isNotNull())
            .select(F.col("_file").alias("file"), F.col(BROKEN).alias("text"),
                    reason.alias("reason")))


def load_with_quarantine(spark: SparkSession, manifest: DataFrame, raw_root: str,
                         quarantine_root: str, schemas: Mapping[str, StructType]) -> DataFrame:
    """Load each export's good rows into its raw table and set the broken ones aside.

    A row is good if it has as many fields as the header and each is empty or
    readable as its column's declared type.  Good rows replace ``<raw_root>/<TABLE>``;
    broken ones replace ``<quarantine_root>/<TABLE>`` (file, text as in the file,
    reason).  Each export is parsed once.  Returns one row per export: table_name,
    rows, loaded, and how many rows are broken for each reason.
    """
    report = []
    for name, paths in export_locations(manifest).items():
        schema = schemas[name.lower()]
        if not paths:
            report.append((name, *[0] * (2 + len(REASONS))))
            continue
        rows = (read_csv(spark, paths, StructType([*schema.fields, StructField(BROKEN, StringType())]),
                         mode="PERMISSIVE", multi_line=has_line_breaks(name), broken_column=BROKEN)
                .withColumn("_file", F.col("_metadata.file_name")).persist(StorageLevel.DISK_ONLY))
        try:
            good, broken = split_rows(rows, len(schema.fields))
            replace_table(broken, f"{quarantine_root.rstrip('/')}/{name}")
            counts = {row["reason"]: row["count"]
                      for row in broken.groupBy("reason").count().collect()}
            loaded = replace_table(good, f"{raw_root.rstrip('/')}/{name}")
        finally:
            rows.unpersist()
        broken_rows = [counts.get(reason, 0) for reason in REASONS]
        report.append((name, loaded + sum(broken_rows), loaded, *broken_rows))
    return spark.createDataFrame(report, "table_name string, rows bigint, loaded bigint, "
                                 + ", ".join(f"{reason} bigint" for reason in REASONS))
