"""Jobs that run the streaming reports over a dataset folder until all of
its rows are consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans.purchases import RECENT_PURCHASES_SQL
from storelens.session import new_work_dir
from storelens.sources.tables import dataset_path
from storelens.streaming import jobs


def stream_purchases_job(spark: SparkSession, base_dir: str, work_path: str | None = None) -> DataFrame:
    work = work_path or new_work_dir(spark, "stream_purchases")
    return jobs.stream_purchases(spark, dataset_path(base_dir, "purchase_items"), f"{work}/feed",
                                 f"{work}/checkpoint")


def stream_daily_revenue_job(spark: SparkSession, base_dir: str, work_path: str | None = None) -> DataFrame:
    work = work_path or new_work_dir(spark, "stream_daily_revenue")
    return jobs.stream_daily_revenue(spark, dataset_path(base_dir, "order_touches"), work)


def stream_hourly_category_sales_job(spark: SparkSession, base_dir: str,
                                     work_path: str | None = None) -> DataFrame:
    work = work_path or new_work_dir(spark, "stream_hourly_category_sales")
    return jobs.stream_hourly_category_sales(spark, dataset_path(base_dir, "purchase_items"), work)


def stream_cart_recovery_job(spark: SparkSession, base_dir: str, work_path: str | None = None,
                             wait_seconds: int = 86_400) -> DataFrame:
    work = work_path or new_work_dir(spark, "stream_cart_recovery")
    return jobs.stream_cart_recovery(spark, dataset_path(base_dir, "cart_items"),
                                     dataset_path(base_dir, "purchase_items"), work, wait_seconds)


# ---------------------------------------------------------------- reference SQL

STREAM_CART_RECOVERY_SQL = """
WITH carts AS (
  SELECT tenant, user_pseudo_id, ga_session_id, max(event_timestamp) AS last_added_at,
    list_sort(list(DISTINCT item_id)) AS item_ids, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
    coalesce(sum(quantity * item_price), 0) AS cart_value
  FROM (SELECT DISTINCT ON (event_id, line_no) * FROM cart_items)
  WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL)
SELECT * FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM purchase_items p WHERE p.tenant = c.tenant AND p.user_pseudo_id = c.user_pseudo_id
    AND p.ga_session_id = c.ga_session_id
    AND p.event_timestamp BETWEEN last_added_at AND last_added_at + INTERVAL 24 HOUR)
"""

STREAM_DAILY_REVENUE_SQL = """
SELECT tenant, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date, count(*) AS orders,
  sum(coalesce(value, 0)) AS revenue
FROM (SELECT DISTINCT ON (transaction_id) * FROM order_touches WHERE transaction_id IS NOT NULL
      ORDER BY transaction_id, updated_at DESC)
GROUP BY ALL
"""

STREAM_HOURLY_CATEGORY_SALES_SQL = """
SELECT tenant, coalesce(item_category, '') AS item_category,
  date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AS window_start,
  count(*) AS items, CAST(sum(quantity) AS BIGINT) AS quantity, sum(coalesce(item_revenue, 0)) AS revenue
FROM purchase_items GROUP BY ALL
"""

# The feed keeps every row; its reference statement is the unlimited feed.
STREAM_PURCHASES_SQL = RECENT_PURCHASES_SQL
