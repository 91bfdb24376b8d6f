"""Reading one large CSV file in many tasks, though its fields may hold line breaks.

Spark's reader keeps such a file in one task, as a line break may lie within quotes.
Whether it does depends on the number of quotes before it.  So the quotes of each
block are counted first, which tells for every block whether it starts inside a
field.  Then each task joins the lines of its rows, and only rows that cross from
one block into the next are shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martlet.session import checkpoint_root


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines with their file, block, order within the block and whether they turn quoting.

    They are checkpointed, as a second scan might cut the files into other blocks.
    """
    checkpoint_root(spark)
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("line"), "value",
                    (F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).alias("turns"))
            .checkpoint())


def block_states(lines: DataFrame) -> DataFrame:
    """One row per block: how it starts and ends, and the lines where that changes.

    ``opened_in`` is the block in which the row began that is still open at the start.
    """
    turn = F.when(F.col("turns"), F.col("line"))
    filled = F.when(~F.col("value").isin("", "\r"), F.col("line"))
    before = (Window.partitionBy("file").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    turns_before = F.coalesce(F.sum("n_turns").over(before), F.lit(0))
    ends_open = (turns_before + F.col("n_turns")) % 2 == 1
    return (lines.groupBy("file", "block")
            .agg(F.count(turn).alias("n_turns"), F.min(turn).alias("first_turn"),
                 F.max(turn).alias("last_turn"), F.min(filled).alias("first_line"))
            .select("*", (turns_before % 2 == 1).alias("starts_open"), ends_open.alias("ends_open"),
                    (F.count("first_line").over(before) == 0).alias("has_header"))
            .withColumn("opened_in", F.last(F.when(F.col("ends_open") & (F.col("n_turns") > 0),
                                                   F.col("block")), ignorenulls=True).over(before)))


def join_lines(lines: DataFrame) -> DataFrame:
    """Rows made of (line, whether it turns quoting); each task starts outside quotes."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row: list[str] = []
        for batch in batches:
            rows = []
            for line, turns in zip(*(column.to_pylist() for column in batch.columns)):
                if not open_row and not turns:
                    rows.append(line)
                    continue
                closes = bool(open_row) and turns
                open_row.append(line)
                if closes:
                    rows.append("\n".join(open_row))
                    open_row = []
            yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.string())})

    return lines.mapInArrow(join, "row string")


def csv_rows(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, list[str]]:
    """The text of each row in one column ``row``, and the column names of the header.

    Raises ``ValueError`` if the files have different headers.
    """
    lines = numbered_lines(spark, paths)
    # One short row for each block of text, so small enough to send to all tasks.
    # Sending it keeps the lines in order, which a shuffle would not.
    placed = lines.join(F.broadcast(block_states(lines)), ["file", "block"])
    is_header = F.col("has_header") & (F.col("line") == F.col("first_line"))
    headers = placed.where(is_header).select(F.rtrim("value", F.lit("\r"))).distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"{paths} have no header, or different ones")

    no_turn = F.col("n_turns") == 0
    goes_on = F.col("starts_open") & (no_turn | (F.col("line") <= F.col("first_turn")))
    begins = F.col("ends_open") & ~no_turn & (F.col("line") >= F.col("last_turn"))
    body = placed.where(~is_header)
    inner = join_lines(body.where(~goes_on & ~begins).select("value", "turns"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    crossing = (body.where(goes_on | begins)
                .groupBy("file", F.when(goes_on, F.col("opened_in")).otherwise(F.col("block")))
                .agg(F.array_join(parts["value"], "\n").alias("row")).select("row"))
    rows = inner.unionByName(crossing).select(F.regexp_replace("row", "\r$", "").alias("row"))
    return rows.where("row <> ''"), next(csv.reader([headers[0][0]]))


def inferred_schema(rows: DataFrame, names: list[str], options: Mapping[str, str]) -> StructType:
    """The types that Spark's reader finds in all rows, under the names of the header."""
    found = (rows.sparkSession.read.options(**options).option("header", False)
             .option("inferSchema", True).csv(rows.rdd.map(lambda row: row["row"])).schema)
    kinds = [field.dataType for field in found] or [StringType()] * len(names)
    return StructType([StructField(name, kind) for name, kind in zip(names, kinds, strict=True)])


def read_split_csv(spark: SparkSession, paths: list[str], schema: StructType | None,
                   options: Mapping[str, str], infer: bool = False) -> DataFrame:
    """Read CSV files with a header, each in as many tasks as it has blocks.

    Gives the rows of Spark's own multi-line reader under the same ``options``, in
    another order, with the line breaks in fields as they are in the file.  Without
    ``schema`` every column is text, or has the type that ``infer`` finds.  A header that differs from the schema raises
    ``ValueError``, a malformed row fails the read.  A quote that is never closed makes
    one row of the rest of its file.
    """
    rows, names = csv_rows(spark, paths)
    if schema is None and infer:
        schema = inferred_schema(rows, names, options)
    elif schema is None:
        schema = StructType([StructField(name, StringType()) for name in names])
    elif schema.names != names:
        raise ValueError(f"columns {names} differ from the declared {schema.names}")
    parsed = F.from_csv("row", schema.toDDL(), {**options, "mode": "FAILFAST"})
    return rows.select(parsed.alias("fields")).select("fields.*")
