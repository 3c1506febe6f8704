"""Jobs that load, append, export and count tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import new_work_dir
from storelens.sources import loads, restate
from storelens.sources.tables import dataset_path, read_dataset


def ingest_site_events_job(spark: SparkSession, base_dir: str, table_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    work = new_work_dir(spark, "ingest_site_events")
    return loads.ingest_site_events(spark, dataset_path(base_dir, "site_events"),
                                    table_path or f"{work}/events", quarantine_path or f"{work}/quarantine")


def purchase_items_append_job(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    target = table_path or f"{new_work_dir(spark, 'sales')}/sales"
    return loads.append_purchase_items(spark, read_dataset(spark, base_dir, "purchase_items"), target)


def late_event_restatement_job(spark: SparkSession, base_dir: str, table_path: str | None = None,
                               since=dt.datetime(2025, 11, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load the events that arrived before ``since``, then the later ones, and
    report the store-days that the second load changed."""
    target = table_path or new_work_dir(spark, "daily_results")
    events = read_dataset(spark, base_dir, "site_events")
    restate.restate_days(events.where(F.col("loaded_at") < F.lit(since)), target)
    return restate.restate_days(events.where(F.col("loaded_at") >= F.lit(since)), target)


def tenant_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return loads.export_by_tenant(spark, base_dir, out_dir or new_work_dir(spark, "tenant_export"))


def table_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.table_row_counts(spark, base_dir)


# ---------------------------------------------------------------- reference SQL

_EVENT_COLUMNS = ", ".join(loads.EVENT_COLUMNS)

INGEST_SITE_EVENTS_SQL = f"""
SELECT {_EVENT_COLUMNS} FROM (
  SELECT DISTINCT ON (event_id) * FROM site_events
  WHERE event_id IS NOT NULL AND tenant IS NOT NULL AND created_at IS NOT NULL AND event_name IS NOT NULL
    AND event_date = CAST(created_at AT TIME ZONE 'UTC' AS DATE)
)
"""

PURCHASE_ITEMS_APPEND_SQL = """
SELECT DISTINCT *, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date FROM purchase_items
"""

TENANT_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, tenant, count(*) AS row_count FROM {t} GROUP BY tenant"
    for t in loads.GROWING)

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in loads.GROWING + loads.CONFIG)

LATE_EVENT_RESTATEMENT_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) *, loaded_at >= TIMESTAMPTZ '2025-11-30 00:00:00+00' AS fresh,
    value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0) AS net FROM site_events),
days AS (
  SELECT tenant, event_date, count(*) FILTER (WHERE fresh) AS new_events,
    count(*) FILTER (WHERE event_name = 'session' AND NOT fresh) AS sessions_before,
    count(*) FILTER (WHERE event_name = 'session') AS sessions_after,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase' AND NOT fresh) AS orders_before,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS orders_after,
    coalesce(sum(net) FILTER (WHERE event_name = 'purchase' AND NOT fresh), 0) AS revenue_before,
    coalesce(sum(net) FILTER (WHERE event_name = 'purchase'), 0) AS revenue_after
  FROM ev GROUP BY ALL)
SELECT * REPLACE (CASE WHEN isnan(revenue_before) THEN 0 ELSE revenue_before END AS revenue_before,
                  CASE WHEN isnan(revenue_after) THEN 0 ELSE revenue_after END AS revenue_after)
FROM days WHERE new_events > 0
"""
