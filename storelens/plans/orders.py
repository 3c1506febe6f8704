"""Order reports: the current version of each order, attributed orders with
their three touch families, the orders summary, today's revenue and orders
by sales channel."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    PAID_STATUSES, blank_to, guarded_ratio, instant_on_dates, utc_date, utc_midnight)
from storelens.operators.dedup import latest_version
from storelens.operators.paging import clamp_page, page_per_group
from storelens.session import new_work_dir
from storelens.sources.schemas import schema_of
from storelens.sources.store import write_snapshot
from storelens.sources.tables import read_dataset

TOUCH_FIELDS = ["traffic_category", "source", "medium", "campaign", "content", "page_location",
                "page_params"]
REPORT_COLUMNS = (["created_at", "transaction_id", "first_name", "status", "value", "source_name"]
                  + TOUCH_FIELDS + [f"fs_{c}" for c in TOUCH_FIELDS]
                  + [f"fsm_{c}" for c in TOUCH_FIELDS])

BUSINESS_ZONE = "America/Sao_Paulo"


def current_orders(order_touches: DataFrame) -> DataFrame:
    """One row per transaction_id: its version with the greatest updated_at.

    Re-sent versions collapse in a ``max_by`` aggregate with a map-side
    partial step.  Rows without a transaction id are dropped.  Idempotent."""
    return latest_version(order_touches, "transaction_id", "updated_at")


def _filtered(current: DataFrame, start=None, end=None, category=None, first_click_category=None,
              first_lead_category=None) -> DataFrame:
    out = current.where(instant_on_dates("created_at", start, end))
    for column, wanted in (("traffic_category", category),
                           ("fs_traffic_category", first_click_category),
                           ("fsm_traffic_category", first_lead_category)):
        if wanted not in (None, ""):
            out = out.where(F.col(column) == F.lit(wanted))
    return out


def attributed_orders(current: DataFrame, start=None, end=None, category=None,
                      first_click_category=None, first_lead_category=None,
                      limit: int | None = 1000, offset: int = 0) -> DataFrame:
    """A page per tenant of orders (newest first) with last-click,
    first-click and first-lead touches.  Category filters test the raw
    columns; in the output NULL text reads '' and NULL value reads 0.
    ``limit=None`` returns every matching order after ``offset``."""
    if limit is None:
        lim, off = None, max(int(offset or 0), 0)
    else:
        lim, off = clamp_page(limit, offset, 1000)
    rows = _filtered(current, start, end, category, first_click_category, first_lead_category)
    rows = rows.select("tenant", *REPORT_COLUMNS)
    page = page_per_group(rows, ["tenant"], [F.col("created_at").desc(),
                                             F.col("transaction_id").asc()], lim, off)
    text = [c for c in REPORT_COLUMNS if c not in ("created_at", "value")]
    return page.select(
        "tenant", "created_at",
        *[F.coalesce(c, F.lit("")).alias(c) if c in text
          else F.coalesce(c, F.lit(0.0)).alias(c) if c == "value" else F.col(c)
          for c in REPORT_COLUMNS[1:]],
        "total_rows", "has_more")


def orders_summary(current: DataFrame, start=None, end=None, category=None,
                   first_click_category=None, first_lead_category=None) -> DataFrame:
    """Order count, gross revenue and average order value per tenant over
    every order matching the attributed-orders filters (all statuses)."""
    rows = _filtered(current, start, end, category, first_click_category, first_lead_category)
    t = rows.groupBy("tenant").agg(F.count(F.lit(1)).alias("orders"),
                                   F.sum(F.coalesce("value", F.lit(0.0))).alias("revenue"))
    return t.select("tenant", "orders", "revenue",
                    guarded_ratio("revenue", "orders").alias("average_order_value"))


def business_today(as_of: dt.datetime, zone: str = BUSINESS_ZONE) -> dt.date:
    """Calendar date of instant ``as_of`` in ``zone``."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(ZoneInfo(zone)).date()


def revenue_today(current: DataFrame, as_of: dt.datetime, zone: str = BUSINESS_ZONE,
                  convert_rows: bool = False) -> DataFrame:
    """Gross revenue of the business day containing ``as_of`` per tenant.

    "Today" is taken in ``zone``.  Order timestamps are compared by their
    stored (UTC) calendar date unless ``convert_rows`` is set, in which case
    each order is first converted to ``zone``.  Every tenant in the input gets
    a row, 0 when it sold nothing today."""
    today = business_today(as_of, zone)
    if convert_rows:
        # Shift each instant to the zone's wall clock, then take that date.
        day = utc_date(F.from_utc_timestamp(F.col("created_at"), zone))
    else:
        day = utc_date("created_at")
    sold = F.when(day == F.lit(today), F.coalesce("value", F.lit(0.0))).otherwise(F.lit(0.0))
    return current.groupBy("tenant").agg(F.sum(sold).alias("revenue")).select(
        "tenant", F.lit(today).alias("business_date"), "revenue")


def orders_by_sales_channel(current: DataFrame, start=None, end=None) -> DataFrame:
    """Orders, paid orders, gross revenue and average order value per
    tenant, UTC order day, sales channel and last-click category."""
    rows = current.where(instant_on_dates("created_at", start, end)).select(
        "tenant", utc_date("created_at").alias("order_date"),
        blank_to("source_name", "").alias("source_name"),
        blank_to("traffic_category", "").alias("traffic_category"), "status", "value")
    t = rows.groupBy("tenant", "order_date", "source_name", "traffic_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status").isin(*PAID_STATUSES)).alias("paid_orders"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("revenue"))
    return t.select("tenant", "order_date", "source_name", "traffic_category", "orders",
                    F.col("paid_orders").cast("bigint").alias("paid_orders"), "revenue",
                    guarded_ratio("revenue", "orders").alias("average_order_value"))


# Order statuses that undo a sale.
REVERSED_STATUSES = ("refunded", "cancelled", "voided")


def refund_rate_by_channel(current: DataFrame, start=None, end=None) -> DataFrame:
    """Share of each store's orders, per last-click traffic category (NULL
    or '' read ''), whose current status is refunded, cancelled or voided,
    with the gross revenue they carried."""
    rows = current.where(instant_on_dates("created_at", start, end))
    reversed_ = F.col("status").isin(*REVERSED_STATUSES)
    t = rows.groupBy("tenant", blank_to("traffic_category", "").alias("traffic_category")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(reversed_).cast("bigint").alias("reversed_orders"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("revenue"),
        F.coalesce(F.sum(F.when(reversed_, F.coalesce("value", F.lit(0.0)))), F.lit(0.0)).alias("reversed_revenue"))
    return t.select("tenant", "traffic_category", "orders", "reversed_orders",
                    guarded_ratio("reversed_orders", "orders", 100.0).alias("reversal_rate"),
                    "revenue", "reversed_revenue")


TOUCHES = [("last_click", "traffic_category"), ("first_click", "fs_traffic_category"),
           ("first_lead", "fsm_traffic_category")]


def touch_category_performance(current: DataFrame, start=None, end=None) -> DataFrame:
    """Orders, paid orders and gross revenue per store, UTC order day, touch
    (last click, first click, first lead) and that touch's traffic category
    (NULL or '' read '').  Each order contributes one row per touch through a
    single ``explode`` of three structs, so the three views cost one scan and
    one aggregation."""
    rows = current.where(instant_on_dates("created_at", start, end))
    touches = F.array(*[F.struct(F.lit(name).alias("touch"), blank_to(col, "").alias("traffic_category"))
                        for name, col in TOUCHES])
    exploded = rows.select("tenant", utc_date("created_at").alias("order_date"), "status", "value",
                           F.explode(touches).alias("t"))
    g = exploded.groupBy("tenant", "order_date", F.col("t.touch").alias("touch"),
                         F.col("t.traffic_category").alias("traffic_category")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status").isin(*PAID_STATUSES)).cast("bigint").alias("paid_orders"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("revenue"))
    return g.select("tenant", "order_date", "touch", "traffic_category", "orders", "paid_orders", "revenue",
                    guarded_ratio("revenue", "orders").alias("average_order_value"))


# ---------------------------------------------------------------- jobs

DEFAULT_AS_OF = dt.datetime(2025, 11, 30, 15, 0, tzinfo=dt.timezone.utc)


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_orders(read_dataset(spark, base_dir, "order_touches"))


def orders_current_job(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the current-orders table as a new snapshot (replacing the
    previous one for readers) and return it."""
    root = table_root or new_work_dir(spark, "orders_current")
    path = write_snapshot(_current(spark, base_dir), root)
    return spark.read.schema(schema_of("order_touches")).parquet(path)


def attributed_orders_job(spark: SparkSession, base_dir: str, start=None, end=None, category=None,
                          first_click_category=None, first_lead_category=None,
                          limit: int = 1000, offset: int = 0) -> DataFrame:
    return attributed_orders(_current(spark, base_dir), start, end, category,
                             first_click_category, first_lead_category, limit, offset)


def orders_summary_job(spark: SparkSession, base_dir: str, start=None, end=None, category=None,
                       first_click_category=None, first_lead_category=None) -> DataFrame:
    return orders_summary(_current(spark, base_dir), start, end, category, first_click_category,
                          first_lead_category)


def revenue_today_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      zone: str = BUSINESS_ZONE) -> DataFrame:
    return revenue_today(_current(spark, base_dir), as_of, zone)


def refund_rate_by_channel_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return refund_rate_by_channel(_current(spark, base_dir), start, end)


def touch_category_performance_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return touch_category_performance(_current(spark, base_dir), start, end)


def orders_by_sales_channel_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return orders_by_sales_channel(_current(spark, base_dir), start, end)


# ---------------------------------------------------------------- reference SQL

_CURRENT_SQL = """(SELECT DISTINCT ON (transaction_id) * FROM order_touches
  WHERE transaction_id IS NOT NULL ORDER BY transaction_id, updated_at DESC)"""

ORDERS_CURRENT_SQL = f"SELECT * FROM {_CURRENT_SQL}"

_TEXT = [c for c in REPORT_COLUMNS if c not in ("created_at", "value")]

ATTRIBUTED_ORDERS_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY created_at DESC, transaction_id ASC) AS pos,
    count(*) OVER (PARTITION BY tenant) AS total_rows
  FROM {_CURRENT_SQL}
)
SELECT tenant, created_at, {", ".join(
    f"coalesce({c}, '') AS {c}" if c in _TEXT else f"coalesce({c}, 0) AS {c}"
    for c in REPORT_COLUMNS[1:])},
  CAST(total_rows AS BIGINT) AS total_rows, total_rows > 1000 AS has_more
FROM c WHERE pos <= 1000
"""

ORDERS_SUMMARY_SQL = f"""
SELECT tenant, count(*) AS orders, sum(coalesce(value, 0)) AS revenue,
  sum(coalesce(value, 0)) / count(*) AS average_order_value
FROM {_CURRENT_SQL} GROUP BY tenant
"""

REVENUE_TODAY_SQL = f"""
SELECT tenant, DATE '2025-11-30' AS business_date,
  coalesce(sum(coalesce(value, 0)) FILTER (WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2025-11-30'), 0) AS revenue
FROM {_CURRENT_SQL} GROUP BY tenant
"""

ORDERS_BY_SALES_CHANNEL_SQL = f"""
SELECT tenant, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
  coalesce(source_name, '') AS source_name, coalesce(traffic_category, '') AS traffic_category,
  count(*) AS orders, CAST(count(*) FILTER (WHERE status IN ('paid', 'authorized')) AS BIGINT) AS paid_orders,
  sum(coalesce(value, 0)) AS revenue, sum(coalesce(value, 0)) / count(*) AS average_order_value
FROM {_CURRENT_SQL} GROUP BY ALL
"""

TOUCH_CATEGORY_PERFORMANCE_SQL = " UNION ALL ".join(f"""
SELECT tenant, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date, '{name}' AS touch,
  coalesce({col}, '') AS traffic_category, count(*) AS orders,
  CAST(count(*) FILTER (WHERE status IN ('paid', 'authorized')) AS BIGINT) AS paid_orders,
  sum(coalesce(value, 0)) AS revenue, sum(coalesce(value, 0)) / count(*) AS average_order_value
FROM {_CURRENT_SQL} GROUP BY tenant, order_date, coalesce({col}, '')""" for name, col in TOUCHES)

REFUND_RATE_BY_CHANNEL_SQL = f"""
SELECT tenant, coalesce(traffic_category, '') AS traffic_category, count(*) AS orders,
  CAST(count(*) FILTER (WHERE status IN ('refunded', 'cancelled', 'voided')) AS BIGINT) AS reversed_orders,
  count(*) FILTER (WHERE status IN ('refunded', 'cancelled', 'voided')) / count(*) * 100 AS reversal_rate,
  sum(coalesce(value, 0)) AS revenue,
  coalesce(sum(coalesce(value, 0)) FILTER (WHERE status IN ('refunded', 'cancelled', 'voided')), 0) AS reversed_revenue
FROM {_CURRENT_SQL} GROUP BY tenant, coalesce(traffic_category, '')
"""
