"""Shared helpers: reading the corpus tables and mapping Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martlet.session import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_columns(frame: DataFrame, columns: list[str], function: Callable[..., dict],
                schema: str) -> DataFrame:
    """Apply ``function`` to batches of the named columns, given as lists.

    It returns a dict of equally long lists, one for each field of ``schema``.
    Only the named columns leave the scan, so extra columns never clash.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_pydict(made, schema=fields)

    return frame.select(*columns).mapInArrow(mapped, schema)


def filter_rows(frame: DataFrame, column: str, keep: Callable[[list], list[bool]]) -> DataFrame:
    """Keep whole rows for which ``keep`` says so from one column's values."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(column)).to_pylist()
            yield batch.filter(pa.array(keep(values), pa.bool_()))

    return frame.mapInArrow(kept, frame.schema)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, and rows
    keep their order if a task runs again.
    """
    path = work_folder(frame.sparkSession, purpose) + "/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
