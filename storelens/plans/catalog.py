"""Item scores, freight quotes and experiments: reports over per-item and
per-session tables that arrive already aggregated by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    NOT_SET, as_date, date_between, guarded_ratio, round_cents, session_key, week_index)
from storelens.operators.bitmaps import count_members, daily_bitmaps
from storelens.sources.tables import read_dataset

DEFAULT_AS_OF = dt.date(2025, 11, 30)

SCORE_COLUMNS = ["event_date", "tenant", "item_id", "item_name", "elegible", "item_views",
                 "size_score", "promo_label", "transactions", "purchase_revenue"]
QUOTE_COLUMNS = ["event_date", "tenant", "zipcode", "zipcode_region", "item_id", "item_name",
                 "item_brand", "item_variant", "item_category", "calculations",
                 "calculations_freight_unavailable", "transactions", "revenue"]


# ---------------------------------------------------------------- item scores

def item_scores_report(scores: DataFrame) -> DataFrame:
    """Every stored row, newest day first, then item and the other columns."""
    rest = [c for c in SCORE_COLUMNS if c not in ("event_date", "item_id")]
    return scores.select(*SCORE_COLUMNS).orderBy(
        F.col("event_date").desc(), F.col("item_id").asc(), *[F.col(c).asc() for c in rest])


def item_score_summary(scores: DataFrame) -> DataFrame:
    """Per-tenant row count, sums, means that count NULL as 0, and eligible
    and ineligible counts (NULL in neither)."""
    t = scores.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("item_views"), F.lit(0)).alias("item_views"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("purchase_revenue"), F.lit(0.0)).alias("purchase_revenue"),
        F.sum(F.coalesce("size_score", F.lit(0.0))).alias("size_total"),
        F.sum(F.coalesce("promo_label", F.lit(0.0))).alias("promo_total"),
        F.count_if(F.col("elegible") == 1).alias("eligible"),
        F.count_if(F.col("elegible") == 0).alias("ineligible"))
    return t.select("tenant", "row_count", "item_views", "transactions", "purchase_revenue",
                    guarded_ratio("size_total", "row_count").alias("mean_size_score"),
                    guarded_ratio("promo_total", "row_count").alias("mean_promo_label"),
                    F.col("eligible").cast("bigint").alias("eligible"),
                    F.col("ineligible").cast("bigint").alias("ineligible"))


def item_size_score_weekly(scores: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly mean size score per tenant and item over the four weeks ending
    at ``as_of``, week-4 views, and a label: 'improving' or 'declining' when
    the week-4 mean differs from week 3 by more than 0.05, 'stable' within
    it, 'insufficient_data' when either mean is missing."""
    day = as_date(as_of)
    rows = scores.where(date_between("event_date", day - dt.timedelta(days=27), day))
    rows = rows.withColumn("week", week_index("event_date", day))
    wk = F.col("week")
    t = rows.groupBy("tenant", "item_id").agg(
        *[F.avg(F.when(wk == w, F.col("size_score"))).alias(f"size_score_week_{w}") for w in (1, 2, 3, 4)],
        F.coalesce(F.sum(F.when(wk == 4, F.col("item_views"))), F.lit(0)).cast("bigint").alias("views_week_4"))
    w3, w4 = F.col("size_score_week_3"), F.col("size_score_week_4")
    label = (F.when(w3.isNull() | w4.isNull(), "insufficient_data")
             .when(w4 - w3 > 0.05, "improving").when(w4 - w3 < -0.05, "declining").otherwise("stable"))
    return t.withColumn("size_score_trend_status", label)


# ---------------------------------------------------------------- freight quotes

def _quote_range(quotes: DataFrame, start=None, end=None) -> DataFrame:
    """The date range applies only when both bounds are given."""
    if start is not None and end is not None:
        return quotes.where(date_between("event_date", start, end))
    return quotes


def shipping_quotes(quotes: DataFrame, start=None, end=None) -> DataFrame:
    """Stored quote rows (repeats and NULLs kept), newest day first, then
    postcode and the other columns ascending."""
    rest = [c for c in QUOTE_COLUMNS if c not in ("event_date", "zipcode")]
    return _quote_range(quotes, start, end).select(*QUOTE_COLUMNS).orderBy(
        F.col("event_date").desc(), F.col("zipcode").asc_nulls_first(), *[F.col(c).asc() for c in rest])


def shipping_summary(quotes: DataFrame, start=None, end=None) -> DataFrame:
    """Per-tenant totals of quotes, failed quotes, transactions and revenue."""
    return _quote_range(quotes, start, end).groupBy("tenant").agg(
        F.coalesce(F.sum("calculations"), F.lit(0)).alias("calculations"),
        F.coalesce(F.sum("calculations_freight_unavailable"), F.lit(0))
        .alias("calculations_freight_unavailable"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def freight_failure_by_region(quotes: DataFrame, start=None, end=None) -> DataFrame:
    """Share of quotes that fail and that convert to sales per tenant and
    postcode region (NULL region reads '(not set)')."""
    rows = _quote_range(quotes, start, end)
    t = rows.groupBy("tenant", F.coalesce("zipcode_region", F.lit(NOT_SET)).alias("zipcode_region")).agg(
        F.coalesce(F.sum("calculations"), F.lit(0)).alias("calculations"),
        F.coalesce(F.sum("calculations_freight_unavailable"), F.lit(0)).alias("unavailable"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"))
    return t.select("tenant", "zipcode_region", "calculations", "unavailable", "transactions",
                    guarded_ratio("unavailable", "calculations", 100.0).alias("failure_rate"),
                    guarded_ratio("transactions", "calculations", 100.0).alias("quote_conversion_rate"))


# ---------------------------------------------------------------- experiments

EXPERIMENT_KEYS = ["tenant", "event_date", "experiment_id", "experiment_name", "experiment_variant",
                   "category"]
EXPERIMENT_STEPS = ["add_to_cart", "begin_checkout", "add_shipping_info", "add_payment_info"]


def _exp_session():
    # user_pseudo_id directly followed by the decimal ga_session_id.
    return session_key("user_pseudo_id", "ga_session_id")


def experiment_results(impressions: DataFrame, start=None, end=None) -> DataFrame:
    """Sessions, users, transactions, revenue (rounded to cents) and funnel
    steps per day, experiment, variant and category."""
    rows = impressions.where(date_between("event_date", start, end))
    t = rows.groupBy(*EXPERIMENT_KEYS).agg(
        F.count_distinct(_exp_session()).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in EXPERIMENT_STEPS])
    text = ("experiment_id", "experiment_name", "experiment_variant", "category")
    return t.select(*[F.coalesce(k, F.lit("")).alias(k) if k in text else F.col(k) for k in EXPERIMENT_KEYS],
                    "sessions", "users", "transactions", round_cents("revenue").alias("revenue"),
                    *EXPERIMENT_STEPS)


def experiment_variant_totals(impressions: DataFrame, start=None, end=None) -> DataFrame:
    """Whole-period distinct sessions and users, orders, carts, revenue,
    conversion rate and revenue per session per experiment variant."""
    rows = impressions.where(date_between("event_date", start, end))
    t = rows.groupBy("tenant", "experiment_id", "experiment_variant").agg(
        F.count_distinct(_exp_session()).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("add_to_cart"), F.lit(0)).alias("add_to_cart"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return t.select("tenant", "experiment_id", "experiment_variant", "sessions", "users",
                    "transactions", "add_to_cart", "revenue",
                    guarded_ratio("transactions", "sessions", 100.0).alias("conversion_rate"),
                    guarded_ratio("revenue", "sessions").alias("revenue_per_session"))


def experiment_significance(impressions: DataFrame, start=None, end=None, alpha: float = 0.05) -> DataFrame:
    """Two-sided z-test of each variant's conversion rate against 'control'.

    A session counts once per store, experiment and variant over the whole
    range, converted when any of its rows has a transaction.  The variance is
    pooled, without continuity correction; where it is 0 the statistic and its
    probability are NULL and the difference is not significant."""
    rows = impressions.where(date_between("event_date", start, end) & _exp_session().isNotNull())
    key = ["tenant", "experiment_id", "experiment_variant"]
    seen = rows.groupBy(*key, _exp_session().alias("session")).agg(
        F.max(F.coalesce(F.col("transactions") > 0, F.lit(False))).alias("converted"))
    arms = seen.groupBy(*key).agg(F.count(F.lit(1)).alias("sessions"),
                                  F.count_if("converted").cast("bigint").alias("conversions"))
    # One aggregation puts the control's counts beside the list of variants.
    control = F.col("experiment_variant") == "control"
    tests = arms.groupBy("tenant", "experiment_id").agg(
        F.max(F.when(control, F.col("sessions"))).alias("control_sessions"),
        F.max(F.when(control, F.col("conversions"))).alias("control_conversions"),
        F.collect_list(F.when(~control, F.struct("experiment_variant", "sessions", "conversions"))).alias("variants"))
    pairs = tests.where(F.col("control_sessions").isNotNull()).select(
        "tenant", "experiment_id", F.inline("variants"), "control_sessions", "control_conversions")
    n, m = F.col("sessions"), F.col("control_sessions")
    rate, base = F.col("conversions") / n, F.col("control_conversions") / m
    pooled = (F.col("conversions") + F.col("control_conversions")) / (n + m)
    variance = pooled * (1 - pooled) * (1 / n + 1 / m)
    scored = pairs.withColumn("z_score", F.when(variance > 0, (rate - base) / F.sqrt(variance)))
    # Spark has no error function of its own; the one in the Apache Commons
    # Math library that it ships with is called on these few rows.
    tail = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                     F.coalesce(F.abs("z_score") / F.sqrt(F.lit(2.0)), F.lit(0.0))).cast("double")
    scored = scored.withColumn("p_value", F.when(F.col("z_score").isNotNull(), tail))
    return scored.select(*key, "sessions", "conversions", "control_sessions", "control_conversions",
                         F.when(base > 0, (rate - base) / base * 100.0).alias("uplift_percent"),
                         "z_score", "p_value",
                         F.coalesce(F.col("p_value") < F.lit(float(alpha)), F.lit(False)).alias("significant"))


def experiment_rolling_reach(impressions: DataFrame, days: int = 7) -> DataFrame:
    """Distinct sessions and users per experiment variant over the ``days`` up
    to each day with impressions, so that reach can be followed while a test runs.

    Each day's members are stored once as bitmaps and combined for every window,
    instead of being counted anew for each."""
    variant = ["tenant", "experiment_id", "experiment_variant"]
    ahead = F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("day")
    reach = impressions.select(*variant, F.col("event_date").alias("day")).distinct()
    for name, member in (("sessions", _exp_session()), ("users", F.col("user_pseudo_id"))):
        windows = daily_bitmaps(impressions, variant, "event_date", member).select(*variant, ahead, "bucket", "members")
        reach = reach.join(count_members(windows, [*variant, "day"], name), [*variant, "day"], "left")
    none = F.lit(0).cast("bigint")
    return reach.select(*variant, F.col("day").alias("event_date"), F.coalesce("sessions", none).alias("sessions"),
                        F.coalesce("users", none).alias("users"))


# ---------------------------------------------------------------- jobs

def experiment_rolling_reach_job(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    return experiment_rolling_reach(read_dataset(spark, base_dir, "experiment_impressions"), days)


def item_scores_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_scores_report(read_dataset(spark, base_dir, "item_scores"))


def item_score_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_score_summary(read_dataset(spark, base_dir, "item_scores"))


def item_size_score_weekly_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return item_size_score_weekly(read_dataset(spark, base_dir, "item_scores"), as_of)


def shipping_quotes_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return shipping_quotes(read_dataset(spark, base_dir, "freight_quotes"), start, end)


def shipping_summary_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return shipping_summary(read_dataset(spark, base_dir, "freight_quotes"), start, end)


def freight_failure_by_region_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return freight_failure_by_region(read_dataset(spark, base_dir, "freight_quotes"), start, end)


def experiment_results_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return experiment_results(read_dataset(spark, base_dir, "experiment_impressions"), start, end)


def experiment_significance_job(spark: SparkSession, base_dir: str, start=None, end=None,
                                alpha: float = 0.05) -> DataFrame:
    return experiment_significance(read_dataset(spark, base_dir, "experiment_impressions"), start, end, alpha)


def experiment_variant_totals_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return experiment_variant_totals(read_dataset(spark, base_dir, "experiment_impressions"), start, end)


# ---------------------------------------------------------------- reference SQL

ITEM_SCORES_REPORT_SQL = f"SELECT {', '.join(SCORE_COLUMNS)} FROM item_scores"

ITEM_SCORE_SUMMARY_SQL = """
SELECT tenant, count(*) AS row_count, CAST(coalesce(sum(item_views), 0) AS BIGINT) AS item_views,
  CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions,
  coalesce(sum(purchase_revenue), 0) AS purchase_revenue,
  sum(coalesce(size_score, 0)) / count(*) AS mean_size_score,
  sum(coalesce(promo_label, 0)) / count(*) AS mean_promo_label,
  count(*) FILTER (WHERE elegible = 1) AS eligible, count(*) FILTER (WHERE elegible = 0) AS ineligible
FROM item_scores GROUP BY tenant
"""

ITEM_SIZE_SCORE_WEEKLY_SQL = """
WITH w AS (
  SELECT *, 4 - CAST(floor((DATE '2025-11-30' - event_date) / 7) AS INTEGER) AS week
  FROM item_scores WHERE event_date BETWEEN DATE '2025-11-30' - INTERVAL 27 DAY AND DATE '2025-11-30'
), t AS (
  SELECT tenant, item_id,
    avg(size_score) FILTER (WHERE week = 1) AS size_score_week_1,
    avg(size_score) FILTER (WHERE week = 2) AS size_score_week_2,
    avg(size_score) FILTER (WHERE week = 3) AS size_score_week_3,
    avg(size_score) FILTER (WHERE week = 4) AS size_score_week_4,
    CAST(coalesce(sum(item_views) FILTER (WHERE week = 4), 0) AS BIGINT) AS views_week_4
  FROM w GROUP BY tenant, item_id
)
SELECT *, CASE WHEN size_score_week_3 IS NULL OR size_score_week_4 IS NULL THEN 'insufficient_data'
  WHEN size_score_week_4 - size_score_week_3 > 0.05 THEN 'improving'
  WHEN size_score_week_4 - size_score_week_3 < -0.05 THEN 'declining' ELSE 'stable' END AS size_score_trend_status
FROM t
"""

SHIPPING_QUOTES_SQL = f"SELECT {', '.join(QUOTE_COLUMNS)} FROM freight_quotes"

SHIPPING_SUMMARY_SQL = """
SELECT tenant, CAST(coalesce(sum(calculations), 0) AS BIGINT) AS calculations,
  CAST(coalesce(sum(calculations_freight_unavailable), 0) AS BIGINT) AS calculations_freight_unavailable,
  CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions, coalesce(sum(revenue), 0) AS revenue
FROM freight_quotes GROUP BY tenant
"""

FREIGHT_FAILURE_BY_REGION_SQL = """
WITH t AS (
  SELECT tenant, coalesce(zipcode_region, '(not set)') AS zipcode_region,
    CAST(coalesce(sum(calculations), 0) AS BIGINT) AS calculations,
    CAST(coalesce(sum(calculations_freight_unavailable), 0) AS BIGINT) AS unavailable,
    CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions
  FROM freight_quotes GROUP BY ALL
)
SELECT *, CASE WHEN calculations > 0 THEN unavailable / calculations * 100 ELSE 0 END AS failure_rate,
  CASE WHEN calculations > 0 THEN transactions / calculations * 100 ELSE 0 END AS quote_conversion_rate
FROM t
"""

EXPERIMENT_RESULTS_SQL = """
SELECT tenant, event_date, coalesce(experiment_id, '') AS experiment_id,
  coalesce(experiment_name, '') AS experiment_name, coalesce(experiment_variant, '') AS experiment_variant,
  coalesce(category, '') AS category,
  count(DISTINCT user_pseudo_id || CAST(ga_session_id AS VARCHAR)) AS sessions,
  count(DISTINCT user_pseudo_id) AS users,
  CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions,
  round(coalesce(sum(revenue), 0), 2) AS revenue,
  CAST(coalesce(sum(add_to_cart), 0) AS BIGINT) AS add_to_cart,
  CAST(coalesce(sum(begin_checkout), 0) AS BIGINT) AS begin_checkout,
  CAST(coalesce(sum(add_shipping_info), 0) AS BIGINT) AS add_shipping_info,
  CAST(coalesce(sum(add_payment_info), 0) AS BIGINT) AS add_payment_info
FROM experiment_impressions
GROUP BY tenant, event_date, experiment_id, experiment_name, experiment_variant, category
"""

EXPERIMENT_VARIANT_TOTALS_SQL = """
WITH t AS (
  SELECT tenant, experiment_id, experiment_variant,
    count(DISTINCT user_pseudo_id || CAST(ga_session_id AS VARCHAR)) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions,
    CAST(coalesce(sum(add_to_cart), 0) AS BIGINT) AS add_to_cart,
    coalesce(sum(revenue), 0) AS revenue
  FROM experiment_impressions GROUP BY ALL
)
SELECT *, CASE WHEN sessions > 0 THEN transactions / sessions * 100 ELSE 0 END AS conversion_rate,
  CASE WHEN sessions > 0 THEN revenue / sessions ELSE 0 END AS revenue_per_session
FROM t
"""

# DuckDB has no error function, so p_value and significant are left out here.
EXPERIMENT_COUNTS_SQL = """
WITH seen AS (
  SELECT tenant, experiment_id, experiment_variant, user_pseudo_id || CAST(ga_session_id AS VARCHAR) AS session,
    coalesce(bool_or(transactions > 0), false) AS converted
  FROM experiment_impressions WHERE session IS NOT NULL GROUP BY ALL),
arms AS (
  SELECT tenant, experiment_id, experiment_variant, count(*) AS n, count(*) FILTER (WHERE converted) AS c
  FROM seen GROUP BY ALL)
SELECT v.tenant, v.experiment_id, v.experiment_variant, v.n AS sessions, v.c AS conversions,
  k.n AS control_sessions, k.c AS control_conversions,
  (v.c / v.n - k.c / k.n) / nullif(k.c / k.n, 0) * 100 AS uplift_percent,
  (v.c / v.n - k.c / k.n) / nullif(sqrt((v.c + k.c) / (v.n + k.n) * (1 - (v.c + k.c) / (v.n + k.n)) * (1 / v.n + 1 / k.n)), 0)
    AS z_score
FROM arms v JOIN arms k USING (tenant, experiment_id)
WHERE k.experiment_variant = 'control' AND v.experiment_variant <> 'control'
"""

EXPERIMENT_ROLLING_REACH_SQL = """
SELECT d.tenant, d.experiment_id, d.experiment_variant, d.event_date,
  count(DISTINCT e.user_pseudo_id || CAST(e.ga_session_id AS VARCHAR)) AS sessions,
  count(DISTINCT e.user_pseudo_id) AS users
FROM (SELECT DISTINCT tenant, experiment_id, experiment_variant, event_date FROM experiment_impressions) d
JOIN experiment_impressions e ON e.tenant = d.tenant AND e.experiment_id = d.experiment_id
  AND e.experiment_variant = d.experiment_variant AND e.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
"""
