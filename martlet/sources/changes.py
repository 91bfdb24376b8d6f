"""Loading only the exports that are new or changed since they were last loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.sources.files import entries
from martlet.sources.landing import export_locations, read_declared
from martlet.sources.storage import current_record, read_table, replace_table

#: Files up to this size are hashed as a whole; larger ones in several tasks.
WHOLE_FILE_BYTES = 128 * 1024 * 1024


def fingerprints(spark: SparkSession, manifest: DataFrame) -> dict[str, str]:
    """A fingerprint of the bytes of each export, by table name.

    File times do not matter.  A large file is hashed line by line with the start of
    the block that the line is in, so it counts as unchanged if lines only changed
    places within a block.
    """
    locations = export_locations(manifest)
    found = {name: [] for name in locations}
    for name, paths in locations.items():
        if not paths:
            continue
        files = spark.read.format("binaryFile").load(paths)
        small = (files.where(F.col("length") <= WHOLE_FILE_BYTES)
                 .select(F.xxhash64(F.element_at(F.split("path", "/"), -1), F.sha2("content", 256))
                         .alias("hash")))
        large = [row["path"] for row in
                 files.where(F.col("length") > WHOLE_FILE_BYTES).select("path").collect()]
        if large:
            small = small.unionByName(spark.read.text(large).select(
                F.xxhash64("_metadata.file_name", "_metadata.file_block_start", "value").alias("hash")))
        found[name] = small.agg(F.count("hash"), F.bit_xor("hash"),
                                F.sum(F.col("hash").cast("decimal(38,0)"))).first()
    return {name: " ".join(map(str, parts)) for name, parts in found.items()}


def load_changed(spark: SparkSession, manifest: DataFrame, raw_root: str,
                 schemas: Mapping[str, StructType]) -> DataFrame:
    """Load the exports whose bytes differ from those last loaded into ``raw_root``.

    The fingerprint of an export is published together with its rows, so one whose
    load failed is loaded by the next run.  All other tables stay as they are.
    Returns one row per raw table: table_name, status (new, changed, unchanged, or
    removed if its export is gone) and the rows that it holds now.
    """
    root, report = raw_root.rstrip("/"), []
    prints, locations = fingerprints(spark, manifest), export_locations(manifest)
    for name, print_ in prints.items():
        record = current_record(spark, f"{root}/{name}")
        status = ("new" if record is None else
                  "unchanged" if record.source == print_ else "changed")
        if status == "unchanged":
            rows = read_table(spark, f"{root}/{name}").count()
        else:
            export = read_declared(spark, name, locations[name], schemas.get(name.lower()))
            if export is None:
                continue
            rows = replace_table(export, f"{root}/{name}", source=print_)
        report.append((name, status, rows))
    for entry in entries(spark, root):
        if entry.name not in prints and current_record(spark, entry.path) is not None:
            report.append((entry.name, "removed", read_table(spark, entry.path).count()))
    return spark.createDataFrame(report, "table_name string, status string, rows bigint")
