"""Streaming jobs over arriving export files.

Every job reads a folder of Parquet export files as a stream (files are
picked up as they arrive, in any order), keeps its state in a checkpoint,
and writes through an exactly-once sink (see ``changelog``).  Stopping a job
and starting it again on the same checkpoint neither loses nor repeats rows.
State without a watermark is kept for the whole history, so rows count
however late they arrive; pass ``max_files_per_trigger`` to bound the size of
each micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.functions.keys import row_fingerprint
from martlet.functions.text import has_text
from martlet.sources.exports import EXPORT_SCHEMAS
from martlet.streaming.changelog import append_rows, current_result, update_changelog


def export_stream(spark: SparkSession, folder: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The export files arriving in ``folder`` as a stream, with declared types."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def row_key(df: DataFrame) -> F.Column:
    """Fingerprint of a whole row: equal rows (NULL equal to NULL) share it."""
    return row_fingerprint(*df.columns)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and checkpoints."""

    output: str
    checkpoint: str

    def part(self, name: str) -> "StreamPaths":
        return StreamPaths(f"{self.output.rstrip('/')}/{name}",
                           f"{self.checkpoint.rstrip('/')}/{name}")


def _wait(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def order_ingest(spark: SparkSession, arrivals: str, paths: StreamPaths,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append arriving order rows to a table, each distinct row once.

    The de-duplication state holds one fingerprint per distinct row seen;
    different snapshots of an order are different rows.
    """
    orders = export_stream(spark, arrivals, "shop_orders", max_files_per_trigger)
    fresh = orders.withColumn("_row", row_key(orders)).dropDuplicates(["_row"]).drop("_row")
    return [append_rows(fresh, paths.output, paths.checkpoint, available_now)]


def review_dedup(spark: SparkSession, arrivals: str, paths: StreamPaths,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append arriving reviews, one row per (review_id, order_id)."""
    reviews = export_stream(spark, arrivals, "order_reviews", max_files_per_trigger)
    return [append_rows(reviews.dropDuplicates(["review_id", "order_id"]), paths.output,
                        paths.checkpoint, available_now)]


def low_score_alerts(spark: SparkSession, arrivals: str, paths: StreamPaths,
                     available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """One alert per (review_id, order_id) whose score is 1 or 2."""
    reviews = export_stream(spark, arrivals, "order_reviews", max_files_per_trigger)
    has_message = has_text("review_comment_message")
    alerts = (reviews.where(F.col("review_score").isin(1, 2))
              .dropDuplicates(["review_id", "order_id"])
              .select("review_id", "order_id", "review_score", "review_creation_date",
                      has_message.alias("has_message")))
    return [append_rows(alerts, paths.output, paths.checkpoint, available_now)]


def items_enriched(spark: SparkSession, arrivals: str, current: DataFrame,
                   paths: StreamPaths, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Arriving order lines with the buyer and purchase time of their order.

    A stream-static left join against ``current``, a stored table holding one
    current row per order (for instance the table ``merge_by_key`` keeps up
    to date, or ``current_orders`` of the stored orders written once), so
    every line is emitted once and no micro-batch recomputes the versions.
    """
    items = export_stream(spark, arrivals, "order_items", max_files_per_trigger)
    cur = current.select("order_id", "customer_id", "order_purchase_timestamp")
    return [append_rows(items.join(cur, "order_id", "left"), paths.output, paths.checkpoint,
                        available_now)]


def hourly_orders(spark: SparkSession, arrivals: str, paths: StreamPaths,
                  available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Rows and distinct orders per purchase hour, as two stateful queries.

    Streaming aggregates cannot count distinct values, so one query counts
    rows per hour and the other first de-duplicates (hour, order_id) pairs.
    """
    orders = export_stream(spark, arrivals, "shop_orders", max_files_per_trigger)
    hour = F.window("order_purchase_timestamp", "1 hour").start.alias("window_start")
    rows = orders.groupBy(hour).agg(F.count(F.lit(1)).alias("rows"))
    distinct = (orders.select(hour, "order_id").dropDuplicates(["window_start", "order_id"])
                .groupBy("window_start").agg(F.count(F.lit(1)).alias("orders")))
    return [update_changelog(rows, paths.part("rows").output, paths.part("rows").checkpoint,
                             available_now),
            update_changelog(distinct, paths.part("orders").output,
                             paths.part("orders").checkpoint, available_now)]


def hourly_orders_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rows = current_result(spark, paths.part("rows").output, ["window_start"])
    orders = current_result(spark, paths.part("orders").output, ["window_start"])
    return orders.join(rows, "window_start").select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "orders", "rows")


def payment_type_totals(spark: SparkSession, arrivals: str, paths: StreamPaths,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Running payments, value and distinct orders per payment type."""
    payments = export_stream(spark, arrivals, "order_payments", max_files_per_trigger)
    totals = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(38,2)").alias("value_total"))
    orders = (payments.select("payment_type", "order_id")
              .dropDuplicates(["payment_type", "order_id"])
              .groupBy("payment_type").agg(F.count(F.lit(1)).alias("orders")))
    return [update_changelog(totals, paths.part("totals").output,
                             paths.part("totals").checkpoint, available_now),
            update_changelog(orders, paths.part("orders").output,
                             paths.part("orders").checkpoint, available_now)]


def payment_type_totals_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    totals = current_result(spark, paths.part("totals").output, ["payment_type"])
    orders = current_result(spark, paths.part("orders").output, ["payment_type"])
    return totals.join(orders, "payment_type").select("payment_type", "payments",
                                                      "value_total", "orders")


def order_version_counts(spark: SparkSession, arrivals: str, paths: StreamPaths,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Distinct versions, distinct statuses and first purchase per order."""
    orders = export_stream(spark, arrivals, "shop_orders", max_files_per_trigger)
    versions = (orders.withColumn("_row", row_key(orders)).dropDuplicates(["_row"])
                .groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"),
                                         F.min("order_purchase_timestamp")
                                         .alias("first_purchase")))
    statuses = (orders.select("order_id", "order_status")
                .dropDuplicates(["order_id", "order_status"])
                .groupBy("order_id").agg(F.count("order_status").alias("statuses")))
    return [update_changelog(versions, paths.part("versions").output,
                             paths.part("versions").checkpoint, available_now),
            update_changelog(statuses, paths.part("statuses").output,
                             paths.part("statuses").checkpoint, available_now)]


def order_version_counts_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    versions = current_result(spark, paths.part("versions").output, ["order_id"])
    statuses = current_result(spark, paths.part("statuses").output, ["order_id"])
    return versions.join(statuses, "order_id", "left").select(
        "order_id", "versions", F.coalesce("statuses", F.lit(0)).alias("statuses"),
        "first_purchase")


def seller_daily_sales(spark: SparkSession, arrivals: str, paths: StreamPaths,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Lines, sales and freight per seller and shipping-deadline day.

    Exact repeated rows count once however far apart they arrive: the
    de-duplication state keeps one content hash per distinct line.
    """
    items = export_stream(spark, arrivals, "order_items", max_files_per_trigger)
    distinct = items.withColumn("_row", row_key(items)).dropDuplicates(["_row"])
    day = F.window("shipping_limit_date", "1 day").start
    sales = distinct.groupBy("seller_id", F.to_date(day).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast("decimal(38,2)").alias("gmv"),
        F.sum("freight_value").cast("decimal(38,2)").alias("freight"))
    return [update_changelog(sales, paths.output, paths.checkpoint, available_now)]


def seller_daily_sales_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return current_result(spark, paths.output, ["seller_id", "day"])


def run_until_idle(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to process every arrived file."""
    _wait(queries)


__all__ = [
    "export_stream", "StreamPaths", "order_ingest", "review_dedup", "low_score_alerts",
    "items_enriched", "hourly_orders", "hourly_orders_result", "payment_type_totals",
    "payment_type_totals_result", "order_version_counts", "order_version_counts_result",
    "seller_daily_sales", "seller_daily_sales_result", "run_until_idle",
]
