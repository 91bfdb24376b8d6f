"""Exactly-once sinks for streaming results.

Row streams (ingest, de-duplication, enrichment, alerts) go to Spark's
Parquet file sink, which commits each micro-batch once through its
``_spark_metadata`` log: a restart from the checkpoint neither loses nor
repeats rows.

Aggregates run in ``update`` mode and each micro-batch writes the groups it
changed into its own folder ``batch_id=<n>`` of a changelog table.  A replay
of a batch after a failure overwrites that folder with the same rows, so the
sink is idempotent.  The current result is the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.operators.versions import latest_version


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def append_rows(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a row stream to a Parquet table with exactly-once commits."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def update_changelog(stream: DataFrame, changelog: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a per-batch changelog."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog.rstrip('/')}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def current_result(spark: SparkSession, changelog: str, key: Sequence[str]) -> DataFrame:
    """Newest row of each key in a changelog: the aggregate's current result."""
    log = spark.read.parquet(changelog)
    cols = [c for c in log.columns if c != "batch_id"]
    packed = log.withColumn("_key", F.struct(*[F.col(k) for k in key]))
    newest = latest_version(packed.select("_key", "batch_id", *cols), "_key",
                            ["batch_id"], versions_col=None)
    return newest.select(*cols)
