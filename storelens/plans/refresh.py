"""Stored and scheduled reports: serving traffic detail pages from a stored
full report, and the scheduled refresh that recomputes every report for all
stores and writes each to its folder."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import admin, ads, catalog, channel, leads, orders, purchases, traffic
from storelens.functions.expressions import as_date, date_between, instant_on_dates
from storelens.operators.dedup import distinct_events
from storelens.session import new_work_dir
from storelens.sources.daily import DailyReport
from storelens.sources.schemas import column_names, schema_of
from storelens.sources.materialize import ReportStore, materialize_report
from storelens.sources.store import stored_once
from storelens.sources.tables import read_dataset

def _hours(n: float) -> dt.timedelta:
    return dt.timedelta(hours=n)


# How long each stored report stays fresh, and how it is built in full from
# (spark, base_dir, start, end).
STORED_REPORTS = {
    "channel_performance": (_hours(1), channel.channel_performance_job),
    "daily_funnel": (_hours(1), traffic.daily_funnel_job),
    "attributed_orders": (_hours(6), lambda spark, base_dir, start, end: orders.attributed_orders(
        orders.current_orders(read_dataset(spark, base_dir, "order_touches")), start, end, limit=None)),
    "traffic_detail": (_hours(4), lambda spark, base_dir, start, end: traffic.traffic_groups(
        read_dataset(spark, base_dir, "site_events"), start, end)),
    "item_weekly_trend": (_hours(2), lambda spark, base_dir, start, end: purchases.item_weekly_trend(
        read_dataset(spark, base_dir, "purchase_items"), as_date(end) if end else purchases.DEFAULT_AS_OF)),
    "campaign_results": (_hours(168), lambda spark, base_dir, start, end: ads.campaign_results(
        ads.current_ad_results(read_dataset(spark, base_dir, "ad_daily")), start, end)),
    "recent_purchases": (_hours(0.25), lambda spark, base_dir, start, end: purchases.recent_purchases(
        read_dataset(spark, base_dir, "purchase_items").where(instant_on_dates("event_timestamp", start, end)))),
    "lead_orders_report": (_hours(168), lambda spark, base_dir, start, end: leads.lead_orders_report(
        read_dataset(spark, base_dir, "lead_orders"), start, end)),
    "shipping_quotes": (_hours(24), catalog.shipping_quotes_job),
}


# Those of the stored reports that are built from events.
EVENT_REPORTS = {"channel_performance": channel.channel_performance, "daily_funnel": traffic.daily_funnel,
                 "traffic_detail": traffic.traffic_groups}


def stored_report(store: ReportStore, base_dir: str, name: str, start=None, end=None, force: bool = False,
                  now: dt.datetime | None = None, events: DataFrame | None = None) -> DataFrame:
    """Any report of ``STORED_REPORTS`` over [start, end], from the store while
    it is fresh.

    Name the ``unique_events`` of ``base_dir`` as ``events`` when several reports
    are due, so that copies are removed once and not for each report."""
    max_age, build = STORED_REPORTS[name]
    params = {"input": base_dir.rstrip("/"), "start": start, "end": end}

    def rows() -> DataFrame:
        if events is not None and name in EVENT_REPORTS:
            return EVENT_REPORTS[name](events, start, end, already_unique=True)
        return build(store.spark, base_dir, start=start, end=end)

    return store.serve(name, params, rows, max_age, force, now)


def stored_traffic_groups(spark: SparkSession, base_dir: str, store_root: str, start=None, end=None,
                          model: str = "last_click", force: bool = False,
                          now: dt.datetime | None = None) -> tuple[DataFrame, bool]:
    """The full (unpaged) traffic-detail groups, stored per parameters."""
    def build():
        return traffic.traffic_groups(read_dataset(spark, base_dir, "site_events"), start, end, model)
    return materialize_report(spark, "traffic_detail", {"input": base_dir.rstrip("/"), "start": start, "end": end, "model": model},
                              build, store_root, STORED_REPORTS["traffic_detail"][0], force, now)


def report_materialize_job(spark: SparkSession, base_dir: str, store_root: str | None = None,
                           start=None, end=None, model: str = "last_click", sort: str = "orders",
                           limit: int = 10_000, offset: int = 0, force: bool = False) -> DataFrame:
    """Serve a traffic-detail page from the stored full report, building it
    first when missing or stale.  Its summary is ``traffic.groups_summary``
    over the same stored table."""
    groups, _ = stored_traffic_groups(spark, base_dir, store_root or new_work_dir(spark, "reports"),
                                      start, end, model, force)
    return traffic.detail_page(groups, sort, limit, offset)


# Reports whose results for a day depend on that day's events only.
DAILY_REPORTS = {"channel_performance": channel.channel_performance, "daily_funnel": traffic.daily_funnel}


def current_daily_report(spark: SparkSession, events: DataFrame, name: str, store_root: str) -> tuple[DataFrame, list[str]]:
    """A report of ``DAILY_REPORTS`` over all ``events``, of which only days with
    new or changed events are computed again; also returns those days."""
    return DailyReport(spark, f"{store_root.rstrip('/')}/{name}", DAILY_REPORTS[name]).refresh(events)


def channel_performance_current_job(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Channel performance from its stored days, brought up to date first.
    Name a lasting ``store_root`` to keep the days between runs."""
    events = read_dataset(spark, base_dir, "site_events")
    return current_daily_report(spark, events, "channel_performance", store_root or new_work_dir(spark, "daily-reports"))[0]


def unique_events(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """All stores' events over [start, end] without copies, stored once for the
    reports that read them with ``already_unique=True``.  Columns that only
    tell visitors and loads apart are left out, because no such report reads them."""
    columns = [c for c in column_names("site_events") if c not in ("user_pseudo_id", "ga_session_id", "loaded_at")]
    events = read_dataset(spark, base_dir, "site_events").where(date_between("event_date", start, end))
    return stored_once(distinct_events(events, columns), "unique-events")


def _reports(spark: SparkSession, base_dir: str, start, end, events_table: str | None = None
             ) -> dict[str, DataFrame]:
    """Every report over the same inputs, but for those in ``SUMMARIES``.  Events are de-duplicated once:
    either ``events_table`` names the clean table written by the ingest job,
    or the raw events are de-duplicated and stored here, and every
    report then reads them with ``already_unique=True``."""
    if events_table is not None:
        events = spark.read.schema(schema_of("site_events")).parquet(events_table)
    else:
        events = unique_events(spark, base_dir, start, end)
    ads_now = ads.current_ad_results(read_dataset(spark, base_dir, "ad_daily"))
    orders_now = orders.current_orders(read_dataset(spark, base_dir, "order_touches"))
    items = read_dataset(spark, base_dir, "purchase_items")
    quotes = read_dataset(spark, base_dir, "freight_quotes")
    scores = read_dataset(spark, base_dir, "item_scores").where(date_between("event_date", start, end))
    tests = read_dataset(spark, base_dir, "experiment_impressions")
    pairs = read_dataset(spark, base_dir, "lead_orders")
    perf = channel.channel_performance(events, start, end, already_unique=True)
    funnel = traffic.daily_funnel(events, start, end, already_unique=True)
    feed = purchases.recent_purchases(items.where(instant_on_dates("event_timestamp", start, end)))
    as_of = as_date(end) if end is not None else purchases.DEFAULT_AS_OF
    business_now = orders.DEFAULT_AS_OF if end is None else dt.datetime.combine(as_of, dt.time(15), dt.timezone.utc)
    trend = purchases.item_weekly_trend(items, as_of)
    trend_page = purchases.product_trend(trend)
    stores = admin.stores_of(read_dataset(spark, base_dir, "site_events"))
    return {
        "channel_performance": perf,
        "traffic_detail": traffic._display(traffic.traffic_groups(events, start, end, already_unique=True)),
        "daily_funnel": funnel,
        **ads.ad_reports(ads_now, start, end),
        "attributed_orders": orders.attributed_orders(orders_now, start, end, limit=None),
        "orders_summary": orders.orders_summary(orders_now, start, end),
        "recent_purchases": feed,
        "daily_revenue": purchases.daily_revenue(items, as_of),
        "top_products": purchases.top_products(items, as_of),
        "item_weekly_trend": trend,
        "product_trend": trend_page,
        "shipping_quotes": catalog.shipping_quotes(quotes, start, end),
        "item_scores_report": catalog.item_scores_report(scores),
        "lead_orders_report": leads.lead_orders_report(pairs, start, end),
        "shipping_summary": catalog.shipping_summary(quotes, start, end),
        "item_score_summary": catalog.item_score_summary(scores),
        "experiment_results": catalog.experiment_results(tests, start, end),
        "lead_summary": leads.lead_summary(pairs, start, end),
        "goals_with_defaults": admin.goals_with_defaults(stores, read_dataset(spark, base_dir, "goal_docs")),
        "category_list": admin.category_list(read_dataset(spark, base_dir, "traffic_rules")),
        "traffic_detail_stacked": traffic.traffic_detail_stacked(events, start, end, already_unique=True),
        "top_landing_pages": traffic.top_landing_pages(events, start, end, already_unique=True),
        "attribution_model_comparison": channel.attribution_model_comparison(events, start, end, already_unique=True),
        "coupon_performance": channel.coupon_performance(events, start, end, already_unique=True),
        "campaign_attribution_gap": ads.campaign_attribution_gap(ads_now, events, start, end, already_unique=True),
        "spend_reconciliation": ads.spend_reconciliation(ads_now.where(date_between("date", start, end)), events, already_unique=True),
        "top_creatives_by_roas": ads.top_creatives_by_roas(ads_now, start, end),
        "orders_by_sales_channel": orders.orders_by_sales_channel(orders_now, start, end),
        "revenue_today": orders.revenue_today(orders_now, business_now),
        "experiment_variant_totals": catalog.experiment_variant_totals(tests, start, end),
    }


# Summaries are taken from the written report that they sum up.
SUMMARIES = {
    "channel_summary": ("channel_performance", channel.channel_summary),
    "traffic_summary": ("traffic_detail", traffic.groups_summary),
    "funnel_summary": ("daily_funnel", traffic.funnel_summary),
    "recent_purchases_summary": ("recent_purchases", purchases.purchases_summary),
    "product_trend_summary": ("product_trend", purchases.product_trend_summary),
}


def _write_report(spark: SparkSession, name: str, df: DataFrame, out_root: str) -> tuple[str, str, int]:
    path = f"{out_root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if "tenant" in df.columns:
        writer = writer.partitionBy("tenant")
    writer.parquet(path)
    return name, path, spark.read.parquet(path).count()


def daily_report_refresh(spark: SparkSession, base_dir: str, out_root: str, start=None,
                         end=None, events_table: str | None = None, parallel_reports: int = 4) -> DataFrame:
    """Recompute every report for all stores over [start, end] and write
    each to ``<out_root>/<report>`` partitioned by tenant.  Returns one row
    per report with its folder and the rows written (read back).

    Reports are independent Spark jobs; ``parallel_reports`` of them are
    submitted at once so a small report's stages fill the slots a large one
    leaves idle (use ``spark.scheduler.mode=FAIR`` to share them evenly)."""
    reports = _reports(spark, base_dir, start, end, events_table)
    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        rows = list(pool.map(lambda item: _write_report(spark, item[0], item[1], out_root), reports.items()))
        written = {name: spark.read.schema(reports[name].schema).parquet(path) for name, path, _ in rows}
        rows += pool.map(lambda item: _write_report(spark, item[0], item[1][1](written[item[1][0]]), out_root), SUMMARIES.items())
    return spark.createDataFrame(rows, "report string, path string, row_count bigint") \
        .withColumn("refreshed_at", F.current_timestamp())


def daily_report_refresh_job(spark: SparkSession, base_dir: str, out_root: str | None = None,
                             start=None, end=None) -> DataFrame:
    return daily_report_refresh(spark, base_dir, out_root or new_work_dir(spark, "refresh"), start, end)


REPORT_MATERIALIZE_SQL = traffic.TRAFFIC_DETAIL_SQL
