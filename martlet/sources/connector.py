"""Loading exports into an outside store through a Spark data source connector."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlet.session import work_folder
from martlet.sources.landing import export_locations, read_declared
from martlet.sources.storage import read_table, replace_table


def replace_through_connector(df: DataFrame, format: str, **options: str) -> None:
    """Replace the rows and columns of a table that only a connector can reach.

    The rows are first written to the shared work folder, so whatever is wrong with
    them comes to light before the connector is called.  From there on the table is
    as safe as the connector makes it: use one that publishes an overwrite as a whole
    (for a warehouse, by its own staging table).
    """
    spark = df.sparkSession
    staged = f"{work_folder(spark, 'connector')}/rows"
    replace_table(df, staged)
    read_table(spark, staged).write.format(format).options(**options).mode("overwrite").save()


def load_through_connector(spark: SparkSession, manifest: DataFrame, format: str,
                           options: Mapping[str, str], schemas: Mapping[str, StructType],
                           table_option: str = "dbtable") -> list[str]:
    """Load each export into the table of its name, replacing rows and columns.

    ``format`` and ``options`` name the connector and say how to reach the store;
    ``table_option`` is the option that names the table (``dbtable`` for JDBC and
    most warehouses).  Exports load one after another.  The first failure stops the
    load: its table stays as it was, and tables loaded before keep their new rows.
    Returns the names of the tables.
    """
    names = []
    for name, paths in export_locations(manifest).items():
        rows = read_declared(spark, name, paths, schemas.get(name.lower()))
        if rows is None:
            continue
        replace_through_connector(rows, format, **{**options, table_option: name})
        names.append(name)
    return names
