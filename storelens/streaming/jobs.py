"""Structured Streaming jobs.

Sinks are crash-safe and exactly-once:

* Each micro-batch commits its rows to result logs (``EpochLog``) as a whole.
  One that is run again after a stop finds itself committed.
* Readers combine what the micro-batches wrote: the newest value per key, or
  the sum of partial sums.  The logs merge their parts in the same way, so
  their number stays small however many micro-batches there are.

Every job runs until its source is consumed and returns the result, or, with
``available_now=False``, returns a ``LiveTable`` that keeps itself current.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.expressions import utc_date
from storelens.operators.dedup import latest_version
from storelens.plans.purchases import (PARTIAL_SCHEMA, feed_display, feed_projection, merge_partials,
                                       purchase_partials, summarise_partials)
from storelens.sources.epochs import EpochLog, newest_rows
from storelens.sources.schemas import schema_of
from storelens.sources.store import is_directory


def _source(spark: SparkSession, dataset: str, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(dataset))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if not is_directory(spark, path):
        # A dataset stored as one file: watch its folder for that file name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


@dataclass
class LiveTable:
    """A running stream and the table that it keeps current."""

    query: StreamingQuery
    read: Callable[[], DataFrame]   # the committed micro-batches so far

    def stop(self) -> None:
        """Stop after the micro-batch at hand; the same call resumes it later."""
        self.query.stop()


def _run(rows: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_path: str, read: Callable[[], DataFrame],
         available_now: bool) -> DataFrame | LiveTable:
    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    if not available_now:
        return LiveTable(writer.trigger(processingTime="1 second").start(), read)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read()


# ---------------------------------------------------------------- purchase feed

def _feed_log(spark: SparkSession, sink_path: str) -> EpochLog:
    feed = feed_display(feed_projection(spark.createDataFrame([], schema_of("purchase_items"))))
    return EpochLog(spark, f"{sink_path}/feed", feed.schema, levels=3)


def _summary_log(spark: SparkSession, sink_path: str) -> EpochLog:
    return EpochLog(spark, f"{sink_path}/summary", PARTIAL_SCHEMA, merge_partials)


def stream_purchases(spark: SparkSession, source_path: str, sink_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame | LiveTable:
    """Keep the purchased-items feed and its summary current: every input row,
    projected as the recent-purchases feed (no limit), and partial sums for
    ``feed_summary``.  Returns the feed."""
    feed, summary = _feed_log(spark, sink_path), _summary_log(spark, sink_path)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        feed.append(batch, epoch_id)
        summary.append(purchase_partials(batch), epoch_id)

    rows = feed_display(feed_projection(_source(spark, "purchase_items", source_path, max_files_per_trigger)))
    return _run(rows, apply, checkpoint_path, feed.read, available_now)


def feed_summary(spark: SparkSession, sink_path: str) -> DataFrame:
    """The purchases summary of all rows in the feed, from partial sums."""
    return summarise_partials(_summary_log(spark, sink_path).read())


# ---------------------------------------------------------------- daily revenue

VERSION_SCHEMA = ("transaction_id string, tenant string, created_at timestamp, updated_at timestamp, value double, "
                  "order_date date")
DAY_KEY = ["tenant", "order_date"]


def stream_daily_revenue(spark: SparkSession, source_path: str, work_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame | LiveTable:
    """Running gross revenue per store and order day from order versions.

    Each transaction counts once, with the value of its version with the
    greatest updated_at.  Every micro-batch adds its latest versions to a log
    sorted by order day, recomputes the days it touched from that log, and
    writes their totals.  Assumes an order's created_at does not change between
    versions."""
    versions = EpochLog(spark, f"{work_path}/versions", VERSION_SCHEMA,
                        lambda rows: latest_version(rows, "transaction_id", "updated_at"), order=("order_date",))
    totals = EpochLog(spark, f"{work_path}/daily", "tenant string, order_date date, orders bigint, revenue double, epoch bigint",
                      lambda rows: newest_rows(rows, DAY_KEY))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        versions.append(latest_version(batch, "transaction_id", "updated_at"), epoch_id)
        days = [r.order_date for r in batch.select("order_date").distinct().collect()]
        current = latest_version(versions.read().where(F.col("order_date").isin(days)), "transaction_id", "updated_at")
        totals.append(current.groupBy(*DAY_KEY).agg(
            F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("value", F.lit(0.0))).alias("revenue"),
            F.lit(epoch_id).cast("bigint").alias("epoch")), epoch_id)

    rows = (_source(spark, "order_touches", source_path, max_files_per_trigger).where(F.col("transaction_id").isNotNull())
            .select("transaction_id", "tenant", "created_at", "updated_at", "value", utc_date("created_at").alias("order_date")))
    return _run(rows, apply, f"{work_path}/checkpoint", lambda: newest_rows(totals.read(), DAY_KEY).drop("epoch"), available_now)


# ---------------------------------------------------------------- hourly category sales

HOURLY_KEY = ["tenant", "item_category", "window_start"]


def _hourly_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*HOURLY_KEY).agg(*[F.sum(c).alias(c) for c in ("items", "quantity", "revenue")])


def stream_hourly_category_sales(spark: SparkSession, source_path: str, work_path: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> DataFrame | LiveTable:
    """Live items, quantity and revenue per store, product category (NULL as
    '') and UTC clock hour.

    Each micro-batch adds the sums of its own rows per (store, category, hour);
    the live table is the sum over all of them.  A purchase arriving any number
    of days late is therefore still counted, and no streaming state has to be
    kept."""
    sums = EpochLog(spark, f"{work_path}/hourly", "tenant string, item_category string, window_start timestamp, items bigint, "
                    "quantity bigint, revenue double", _hourly_sums)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        sums.append(_hourly_sums(batch), epoch_id)

    rows = _source(spark, "purchase_items", source_path, max_files_per_trigger).select(
        "tenant", F.coalesce("item_category", F.lit("")).alias("item_category"),
        F.timestamp_seconds(F.floor(F.unix_seconds("event_timestamp") / 3600) * 3600).alias("window_start"), F.lit(1).alias("items"), "quantity",
        F.coalesce("item_revenue", F.lit(0.0)).alias("revenue"))
    return _run(rows, apply, f"{work_path}/checkpoint", lambda: _hourly_sums(sums.read()), available_now)


# ---------------------------------------------------------------- cart recovery

VISIT_KEY = ["tenant", "user_pseudo_id", "ga_session_id"]
VISIT_SCHEMA = "tenant string, user_pseudo_id string, ga_session_id bigint"


def _visit_rows(rows: DataFrame, kind: str, *columns: str) -> DataFrame:
    known = F.col("tenant").isNotNull() & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    # Session ids are start times in seconds; by their day, a batch reads only
    # the days of the visits it touches.
    day = F.floor(F.col("ga_session_id") / 86400)
    return rows.where(known).select(*VISIT_KEY, "event_timestamp", F.lit(kind).alias("kind"), *columns,
                                    day.alias("visit_day"))


def abandoned_visits(rows: DataFrame, wait_seconds: int) -> DataFrame:
    """Visits whose cart was not bought within ``wait_seconds`` of its last
    line, from their cart lines and purchases.  Repeated lines count once."""
    lines = rows.where(F.col("kind") == "cart").select(
        *VISIT_KEY, "event_id", "line_no", "event_timestamp", "item_id", "quantity", "item_price").distinct()
    carts = lines.groupBy(*VISIT_KEY).agg(
        F.max("event_timestamp").alias("last_added_at"), F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum(F.col("quantity") * F.col("item_price")), F.lit(0.0)).alias("cart_value"))
    buys = rows.where(F.col("kind") == "purchase").select(*VISIT_KEY, "event_timestamp").alias("buys")
    after = F.unix_micros("buys.event_timestamp") - F.unix_micros("last_added_at")
    same = [F.col(f"carts.{c}") == F.col(f"buys.{c}") for c in VISIT_KEY]
    return carts.alias("carts").join(buys, [*same, after.between(0, int(wait_seconds) * 1_000_000)], "left_anti")


def stream_cart_recovery(spark: SparkSession, cart_path: str, purchase_path: str, work_path: str,
                         wait_seconds: int = 86_400, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> DataFrame | LiveTable:
    """Live list of visits that left items in the cart without buying.

    Cart lines and purchases arrive as one stream.  Each micro-batch stores its
    rows, works out the visits it touches anew from all their rows, and adds
    them to the list, which takes each visit's newest entry.  Rows may therefore
    come in any order and any number of days late."""
    cart = ("event_id", "line_no", "item_id", "quantity", "item_price")
    lines = _visit_rows(_source(spark, "cart_items", cart_path, max_files_per_trigger), "cart", *cart)
    buys = _visit_rows(_source(spark, "purchase_items", purchase_path, max_files_per_trigger), "purchase")
    rows = lines.unionByName(buys, allowMissingColumns=True)
    stored = EpochLog(spark, f"{work_path}/rows", rows.schema, lambda r: r.distinct(), order=("visit_day",))
    visits = EpochLog(spark, f"{work_path}/visits", f"{VISIT_SCHEMA}, last_added_at timestamp, item_ids array<string>, "
                      "quantity bigint, cart_value double, epoch bigint", lambda r: newest_rows(r, VISIT_KEY))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        stored.append(batch, epoch_id)
        touched = batch.select("visit_day", *VISIT_KEY).distinct()
        days = [r.visit_day for r in touched.select("visit_day").distinct().collect()]
        own = stored.read().where(F.col("visit_day").isin(days)).join(touched, ["visit_day", *VISIT_KEY], "left_semi")
        # A touched visit that is not abandoned (any more) is listed without a
        # cart, which withdraws what earlier batches said about it.
        current = touched.drop("visit_day").join(abandoned_visits(own, wait_seconds), VISIT_KEY, "left")
        visits.append(current.withColumn("epoch", F.lit(epoch_id).cast("bigint")), epoch_id)

    return _run(rows, apply, f"{work_path}/checkpoint",
                lambda: newest_rows(visits.read(), VISIT_KEY).where(F.col("last_added_at").isNotNull()).drop("epoch"), available_now)
