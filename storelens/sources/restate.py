"""Daily results that stay right when events arrive late.

Two logs are kept: the facts a daily result needs of each event, and the results
of the store-days that each load touched.  A load first commits its facts and
then the results that follow from them; if it stops in between, the next load
makes up for the results before it begins.  The newest results of a store-day
count, and both logs merge their parts as they grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import nan_to_zero, net_revenue
from storelens.sources.epochs import EpochLog, newest_rows

DAY = ["tenant", "event_date"]
FACTS = ("event_id BIGINT, tenant STRING, is_session BOOLEAN, is_purchase BOOLEAN, transaction_id STRING, "
         "net DOUBLE, event_date DATE, epoch BIGINT")
CHANGES = ("tenant STRING, event_date DATE, new_events BIGINT, sessions_before BIGINT, sessions_after BIGINT, "
           "orders_before BIGINT, orders_after BIGINT, revenue_before DOUBLE, revenue_after DOUBLE, epoch BIGINT")


def _logs(spark: SparkSession, table_path: str) -> tuple[EpochLog, EpochLog]:
    root = table_path.rstrip("/")
    return (EpochLog(spark, f"{root}/facts", FACTS, order=("event_date", "tenant"), levels=3),
            EpochLog(spark, f"{root}/results", CHANGES, lambda rows: newest_rows(rows, DAY)))


def _on_days_of(rows: DataFrame, some: DataFrame) -> DataFrame:
    """``rows`` of the store-days in ``some``; the range of days prunes the scan."""
    first, last = some.agg(F.min("event_date"), F.max("event_date")).first()
    days = F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return rows.where(days).join(some.select(*DAY).distinct(), DAY, "left_semi")


def _bring_up_to_date(facts: EpochLog, results: EpochLog) -> None:
    """Count the store-days anew that the newest facts touch, unless that is done."""
    load = facts.epoch
    if results.epoch < load:
        rows = facts.read()
        own = _on_days_of(rows, rows.where(F.col("epoch") == load))
        results.append(_changes(own.withColumn("fresh", F.col("epoch") == load)).withColumn("epoch", F.lit(load).cast("bigint")), load)


def restate_days(events: DataFrame, table_path: str) -> DataFrame:
    """Load ``events`` and bring the stored daily results of the store-days they
    touch up to date.

    Returns one row per store-day with an event not loaded before: their number
    and the sessions, orders and net revenue before and after.  Events already
    loaded are skipped, and each touched day is counted anew from its facts, so
    loads may repeat, overlap or come in any order."""
    facts, results = _logs(events.sparkSession, table_path)
    _bring_up_to_date(facts, results)
    load = facts.epoch + 1
    buy = F.col("event_name") == "purchase"
    batch = events.select(
        "event_id", "tenant", (F.col("event_name") == "session").alias("is_session"), buy.alias("is_purchase"),
        F.when(buy, F.col("transaction_id")).alias("transaction_id"), F.when(buy, net_revenue()).alias("net"),
        "event_date").distinct().withColumn("epoch", F.lit(load).cast("bigint"))
    if load:
        batch = batch.join(_on_days_of(facts.read(), batch), [*DAY, "event_id"], "left_anti")
    facts.append(batch, load)
    _bring_up_to_date(facts, results)
    return results.read().where(F.col("epoch") == load).drop("epoch")


def _changes(facts: DataFrame) -> DataFrame:
    """Each store-day's results without and with its fresh events.  Grouping by
    order first makes the distinct order counts plain counts."""
    old, known = ~F.col("fresh"), F.col("transaction_id").isNotNull()
    orders = facts.groupBy(*DAY, "transaction_id").agg(
        F.count_if("fresh").alias("new_events"),
        F.count_if(F.col("is_session") & old).alias("s0"), F.count_if("is_session").alias("s1"),
        F.max(F.col("is_purchase") & old).alias("before"),
        F.sum(F.when(old, F.col("net"))).alias("r0"), F.sum("net").alias("r1"))
    days = orders.groupBy(*DAY).agg(
        F.sum("new_events").alias("new_events"),
        F.sum("s0").alias("sessions_before"), F.sum("s1").alias("sessions_after"),
        F.count_if(known & F.col("before")).cast("bigint").alias("orders_before"),
        F.count_if(known).cast("bigint").alias("orders_after"),
        nan_to_zero(F.sum("r0")).alias("revenue_before"), nan_to_zero(F.sum("r1")).alias("revenue_after"))
    return days.where(F.col("new_events") > 0)


def daily_results(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored daily results, each store-day in its current version."""
    current = newest_rows(_logs(spark, table_path)[1].read(), DAY)
    return current.select(*DAY, *[F.col(f"{c}_after").alias(c) for c in ("sessions", "orders", "revenue")])
