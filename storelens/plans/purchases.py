"""Purchased-item reports: the live sales feed and its summary, trailing
daily revenue, top products, the four-week item trend and the ranked
product-trend page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    as_date, guarded_ratio, session_key, utc_date, utc_midnight, week_index)
from storelens.operators.paging import choose_sort, clamp_page, page_per_group, top_k_per_group
from storelens.session import new_work_dir
from storelens.sources.tables import optional_columns, read_dataset

FEED_TEXT = ["session_id", "transaction_id", "item_category", "item_name", "source", "medium",
             "campaign", "content", "term", "page_location", "traffic_category"]
FEED_COLUMNS = ["tenant", "event_timestamp", "session_id", "transaction_id", "item_category",
                "item_name", "quantity", "item_revenue", "source", "medium", "campaign", "content",
                "term", "page_location", "traffic_category"]

DEFAULT_AS_OF = dt.date(2025, 11, 30)


def feed_projection(items: DataFrame) -> DataFrame:
    """Raw feed columns; ``session_id`` is ga_session_id's decimal text
    followed by user_pseudo_id (NULL if either is NULL)."""
    return items.select(
        "tenant", "event_timestamp",
        session_key("ga_session_id", "user_pseudo_id").alias("session_id"),
        "transaction_id", "item_category", "item_name", "quantity", "item_revenue", "source",
        "medium", "campaign", "content", "term", "page_location", "traffic_category")


def feed_display(feed: DataFrame) -> DataFrame:
    """NULL text reads '' and NULL numbers read 0."""
    return feed.select(*[
        F.coalesce(c, F.lit("")).alias(c) if c in FEED_TEXT
        else F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c == "quantity"
        else F.coalesce(c, F.lit(0.0)).alias(c) if c == "item_revenue"
        else F.col(c) for c in FEED_COLUMNS])


def recent_purchases(items: DataFrame, limit: int | None = None) -> DataFrame:
    """Latest purchased items per tenant.  ``limit`` None or 0 keeps every
    row; otherwise the newest ``limit`` rows per tenant (ties broken by the
    other columns ascending)."""
    feed = feed_projection(items)
    if limit:
        order = [F.col("event_timestamp").desc()] + [F.col(c).asc() for c in FEED_COLUMNS[2:]]
        feed = top_k_per_group(feed, ["tenant"], order, int(limit), "__rank").drop("__rank")
    return feed_display(feed)


PARTIAL_SCHEMA = ("tenant string, transaction_id string, session_id string, items bigint, revenue double, "
                  "quantity bigint")


def purchase_partials(feed: DataFrame) -> DataFrame:
    """Partial sums of displayed feed rows (``PARTIAL_SCHEMA``), from which the
    summary follows.  Those of separate sets of rows may be put together."""
    return feed.groupBy("tenant", "transaction_id", "session_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("item_revenue").alias("revenue"), F.sum("quantity").alias("quantity"))


def merge_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("tenant", "transaction_id", "session_id").agg(
        *[F.sum(c).alias(c) for c in ("items", "revenue", "quantity")])


def summarise_partials(partials: DataFrame) -> DataFrame:
    """Items, revenue, quantity, distinct orders and sessions (blanks
    skipped) and per-item means per tenant."""
    txn = F.when(F.col("transaction_id") != "", F.col("transaction_id"))
    sess = F.when(F.col("session_id") != "", F.col("session_id"))
    t = partials.groupBy("tenant").agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
        F.count_distinct(txn).alias("orders"), F.count_distinct(sess).alias("sessions"))
    return t.select("tenant", "items", "revenue", F.col("quantity").cast("bigint").alias("quantity"),
                    "orders", "sessions", guarded_ratio("revenue", "items").alias("revenue_per_item"),
                    guarded_ratio("quantity", "items").alias("quantity_per_item"))


def purchases_summary(feed: DataFrame) -> DataFrame:
    """The summary of displayed feed rows, per tenant."""
    return summarise_partials(purchase_partials(feed))


def _trailing(items: DataFrame, as_of, days: int) -> DataFrame:
    first = as_date(as_of) - dt.timedelta(days=int(days))
    return items.where(F.col("event_timestamp") >= F.lit(utc_midnight(first)))


def daily_revenue(items: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Item revenue per tenant and UTC sale date from ``as_of - days`` on
    (no upper bound)."""
    rows = _trailing(items, as_of, days)
    return (rows.groupBy("tenant", utc_date("event_timestamp").alias("sale_date"))
            .agg(F.sum(F.coalesce("item_revenue", F.lit(0.0))).alias("revenue")))


def top_products(items: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 5) -> DataFrame:
    """The ``k`` item names with most revenue per tenant in the trailing
    window, with quantity."""
    rows = _trailing(items, as_of, days)
    per = rows.groupBy("tenant", "item_name").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.coalesce("item_revenue", F.lit(0.0))).alias("revenue"))
    ranked = top_k_per_group(per, ["tenant"], [F.col("revenue").desc(), F.col("item_name").asc()], k)
    return ranked.select("tenant", F.col("rank").cast("int").alias("rank"), "item_name", "quantity",
                         "revenue")


def _pct(later: str, earlier: str):
    return F.when(F.col(earlier) != 0, (F.col(later) - F.col(earlier)) / F.col(earlier) * 100.0)


def trend_labels(df: DataFrame) -> DataFrame:
    """Text labels from the weekly counts and changes.

    trend_status compares week 4 with week 3: 'new' (nothing in week 3),
    'stopped' (nothing in week 4), 'rising' (+10% or more), 'falling' (-10% or
    less), else 'stable'.  trend_consistency reads all three changes:
    'consistent_growth', 'consistent_decline', 'insufficient_history' when a
    change is undefined, else 'mixed'.
    """
    w3, w4 = F.col("purchases_week_3"), F.col("purchases_week_4")
    c34 = F.col("percent_change_w3_w4")
    status = (F.when((w3 == 0) & (w4 > 0), "new").when((w3 > 0) & (w4 == 0), "stopped")
              .when(c34 >= 10, "rising").when(c34 <= -10, "falling").otherwise("stable"))
    changes = [F.col("percent_change_w1_w2"), F.col("percent_change_w2_w3"), c34]
    any_null = changes[0].isNull() | changes[1].isNull() | changes[2].isNull()
    consistency = (F.when(any_null, "insufficient_history")
                   .when((changes[0] > 0) & (changes[1] > 0) & (changes[2] > 0), "consistent_growth")
                   .when((changes[0] < 0) & (changes[1] < 0) & (changes[2] < 0), "consistent_decline")
                   .otherwise("mixed"))
    return df.withColumn("trend_status", status).withColumn("trend_consistency", consistency)


def item_weekly_trend(items: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct orders containing each item in each of the four weeks ending
    at ``as_of``, week-over-week changes and trend labels.

    Two aggregation stages (item, week, transaction; then item) replace four
    distinct counts, and the item's latest name rides along as the minimum
    of (-timestamp, name).
    """
    day = as_date(as_of)
    first = day - dt.timedelta(days=27)
    rows = items.where((F.col("event_timestamp") >= F.lit(utc_midnight(first)))
                       & (F.col("event_timestamp") < F.lit(utc_midnight(day + dt.timedelta(days=1)))))
    rows = rows.select("tenant", "item_id", "transaction_id", "item_name", "event_timestamp",
                       week_index(utc_date("event_timestamp"), day).alias("week"))
    latest_name = F.struct((-F.unix_micros("event_timestamp")).alias("t"), F.col("item_name").alias("n"))
    stage1 = rows.groupBy("tenant", "item_id", "week", "transaction_id").agg(
        F.min(latest_name).alias("best"))
    has = F.col("transaction_id").isNotNull()
    stage2 = stage1.groupBy("tenant", "item_id").agg(
        *[F.count_if(has & (F.col("week") == w)).cast("bigint").alias(f"purchases_week_{w}")
          for w in (1, 2, 3, 4)],
        F.min("best").alias("best"))
    out = stage2.select(
        "tenant", "item_id", F.col("best.n").alias("item_name"),
        *[f"purchases_week_{w}" for w in (1, 2, 3, 4)],
        _pct("purchases_week_2", "purchases_week_1").alias("percent_change_w1_w2"),
        _pct("purchases_week_3", "purchases_week_2").alias("percent_change_w2_w3"),
        _pct("purchases_week_4", "purchases_week_3").alias("percent_change_w3_w4"))
    return trend_labels(out)


TREND_OPTIONAL = {
    **{f"benchmark_week_{w}": "double" for w in (1, 2, 3, 4)},
    **{f"clicks_week_{w}": "bigint" for w in (1, 2, 3, 4)},
    **{f"size_score_week_{w}": "double" for w in (1, 2, 3, 4)},
    "size_score_trend_status": "string",
}
TREND_REQUIRED = ["item_id", "item_name", "purchases_week_1", "purchases_week_2",
                  "purchases_week_3", "purchases_week_4", "percent_change_w1_w2",
                  "percent_change_w2_w3", "percent_change_w3_w4", "trend_status",
                  "trend_consistency"]


def product_trend(trend: DataFrame, sort: str | None = "purchases_week_4", limit: int | None = 100,
                  offset: int = 0) -> DataFrame:
    """A ranked page per tenant of the item trend.  Optional benchmark,
    click and size-score columns are typed NULL when the trend table lacks
    them.  ``sort`` may name any output column but item_id and
    trend_consistency."""
    lim, off = clamp_page(limit, offset, 100, 1000)
    allowed = [c for c in TREND_REQUIRED + list(TREND_OPTIONAL)
               if c not in ("item_id", "trend_consistency")]
    key = choose_sort(sort, allowed, "purchases_week_4")
    rows = optional_columns(trend.select("tenant", *TREND_REQUIRED,
                                         *[c for c in TREND_OPTIONAL if c in trend.columns]),
                            TREND_OPTIONAL)
    page = page_per_group(rows, ["tenant"], [F.col(key).desc(), F.col("item_id").asc()], lim, off)
    text = ("item_id", "item_name", "trend_status", "trend_consistency")
    shown = [F.coalesce(c, F.lit("")).alias(c) if c in text
             else F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c.startswith("purchases")
             else F.coalesce(c, F.lit(0.0)).alias(c) for c in TREND_REQUIRED]
    return page.select("tenant", *shown, *TREND_OPTIONAL, "total_rows", "has_more")


def product_trend_summary(page: DataFrame) -> DataFrame:
    """Item count, total and mean week-4 purchases per tenant on the page."""
    t = page.groupBy("tenant").agg(F.count(F.lit(1)).alias("items"),
                                   F.sum("purchases_week_4").cast("bigint").alias("week_4_purchases"))
    return t.select("tenant", "items", "week_4_purchases",
                    guarded_ratio("week_4_purchases", "items").alias("mean_week_4_purchases"))


# ---------------------------------------------------------------- jobs

def _items(spark, base_dir):
    return read_dataset(spark, base_dir, "purchase_items")


def recent_purchases_job(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    return recent_purchases(_items(spark, base_dir), limit)


def recent_purchases_summary_job(spark: SparkSession, base_dir: str,
                                 limit: int | None = None) -> DataFrame:
    return purchases_summary(recent_purchases(_items(spark, base_dir), limit))


def daily_revenue_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return daily_revenue(_items(spark, base_dir), as_of, days)


def top_products_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
                     k: int = 5) -> DataFrame:
    return top_products(_items(spark, base_dir), as_of, days, k)


def item_weekly_trend_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                          target: str | None = None) -> DataFrame:
    """Write the item trend table (partitioned by tenant) that the product
    trend report reads, and return it."""
    path = target or new_work_dir(spark, "item_weekly_trend")
    trend = item_weekly_trend(_items(spark, base_dir), as_of)
    trend.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant").parquet(path)
    # Reading with the written schema keeps tenant folder names as text.
    return spark.read.schema(trend.schema).parquet(path).select(*trend.columns)


def product_trend_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      sort: str = "purchases_week_4", limit: int = 100, offset: int = 0) -> DataFrame:
    return product_trend(item_weekly_trend(_items(spark, base_dir), as_of), sort, limit, offset)


def product_trend_summary_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                              sort: str = "purchases_week_4", limit: int = 100,
                              offset: int = 0) -> DataFrame:
    return product_trend_summary(product_trend_job(spark, base_dir, as_of, sort, limit, offset))


# ---------------------------------------------------------------- reference SQL

_FEED_SQL = """
SELECT tenant, event_timestamp,
  coalesce(CAST(ga_session_id AS VARCHAR) || user_pseudo_id, '') AS session_id,
  coalesce(transaction_id, '') AS transaction_id, coalesce(item_category, '') AS item_category,
  coalesce(item_name, '') AS item_name, coalesce(quantity, 0) AS quantity,
  coalesce(item_revenue, 0) AS item_revenue, coalesce(source, '') AS source,
  coalesce(medium, '') AS medium, coalesce(campaign, '') AS campaign, coalesce(content, '') AS content,
  coalesce(term, '') AS term, coalesce(page_location, '') AS page_location,
  coalesce(traffic_category, '') AS traffic_category
FROM purchase_items
"""

RECENT_PURCHASES_SQL = _FEED_SQL

RECENT_PURCHASES_SUMMARY_SQL = f"""
SELECT tenant, count(*) AS items, sum(item_revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
  count(DISTINCT transaction_id) FILTER (WHERE transaction_id <> '') AS orders,
  count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sessions,
  sum(item_revenue) / count(*) AS revenue_per_item, sum(quantity) / count(*) AS quantity_per_item
FROM ({_FEED_SQL}) GROUP BY tenant
"""

DAILY_REVENUE_SQL = """
SELECT tenant, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date,
  sum(coalesce(item_revenue, 0)) AS revenue
FROM purchase_items
WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-11-30' - INTERVAL 30 DAY
GROUP BY ALL
"""

TOP_PRODUCTS_SQL = """
WITH p AS (
  SELECT tenant, item_name, CAST(sum(quantity) AS BIGINT) AS quantity, sum(coalesce(item_revenue, 0)) AS revenue
  FROM purchase_items
  WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-11-30' - INTERVAL 30 DAY
  GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY revenue DESC, item_name ASC) AS rank FROM p)
SELECT tenant, CAST(rank AS INTEGER) AS rank, item_name, quantity, revenue FROM r WHERE rank <= 5
"""

_TREND_COUNTS_SQL = """
WITH w AS (
  SELECT *, 4 - CAST(floor((DATE '2025-11-30' - CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) / 7) AS INTEGER) AS week
  FROM purchase_items
  WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-11-30' - INTERVAL 27 DAY AND DATE '2025-11-30'
), c AS (
  SELECT tenant, item_id,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE week = 1) AS BIGINT) AS purchases_week_1,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE week = 2) AS BIGINT) AS purchases_week_2,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE week = 3) AS BIGINT) AS purchases_week_3,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE week = 4) AS BIGINT) AS purchases_week_4
  FROM w GROUP BY tenant, item_id
), n AS (
  SELECT DISTINCT ON (tenant, item_id) tenant, item_id, item_name
  FROM w ORDER BY tenant, item_id, event_timestamp DESC, item_name ASC
)
SELECT c.tenant, c.item_id, n.item_name, purchases_week_1, purchases_week_2, purchases_week_3, purchases_week_4,
  CASE WHEN purchases_week_1 <> 0 THEN (purchases_week_2 - purchases_week_1) / purchases_week_1 * 100 END AS percent_change_w1_w2,
  CASE WHEN purchases_week_2 <> 0 THEN (purchases_week_3 - purchases_week_2) / purchases_week_2 * 100 END AS percent_change_w2_w3,
  CASE WHEN purchases_week_3 <> 0 THEN (purchases_week_4 - purchases_week_3) / purchases_week_3 * 100 END AS percent_change_w3_w4
FROM c JOIN n USING (tenant, item_id)
"""

# The trend labels are this library's own wording, so the reference statement
# covers the counts, names and changes.
ITEM_WEEKLY_TREND_COUNTS_SQL = _TREND_COUNTS_SQL

PRODUCT_TREND_SUMMARY_SQL = f"""
WITH t AS ({_TREND_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY purchases_week_4 DESC, item_id ASC) AS pos FROM t)
SELECT tenant, count(*) AS items, CAST(sum(purchases_week_4) AS BIGINT) AS week_4_purchases,
  sum(purchases_week_4) / count(*) AS mean_week_4_purchases
FROM r WHERE pos <= 100 GROUP BY tenant
"""
