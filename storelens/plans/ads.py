"""Ad platform results: the current restatement of each ad-day, campaign and
creative sums with their ratios, the gap between platform-reported and
site-measured orders, spend reconciliation and top creatives by ROAS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    date_between, guarded_ratio, nan_to_zero, net_revenue, round_cents)
from storelens.operators.dedup import distinct_events, latest_rows
from storelens.operators.paging import top_k_per_group
from storelens.session import new_work_dir
from storelens.sources.schemas import schema_of
from storelens.sources.store import read_snapshot, write_snapshot
from storelens.sources.tables import read_dataset

AD_DAY_KEY = ["platform", "ad_id", "date"]

BASE_SUMS = ["cost", "impressions", "clicks", "leads", "transactions", "revenue"]
PIXEL_SUMS = ["pixel_transactions", "pixel_revenue"]
RENAMED_SUMS = [("first_transaction", "transactions_first"), ("first_revenue", "revenue_first"),
                ("fsm_transactions", "transactions_origin_stack"),
                ("fsm_revenue", "revenue_origin_stack"),
                ("fsm_first_transaction", "transactions_first_origin_stack"),
                ("fsm_first_revenue", "revenue_first_origin_stack")]
SUBSCRIPTION_SUMS = [f"{prefix}{phase}_{plan}_{kind}"
                     for prefix in ("", "fsm_")
                     for phase, plan in (("first", "montly"), ("first", "annual"),
                                         ("recurring", "montly"), ("recurring", "annual"))
                     for kind in ("subscriptions", "revenue")]


def current_ad_results(ad_daily: DataFrame) -> DataFrame:
    """Rows of each (platform, ad_id, date) carrying its greatest loaded_at.

    Idempotent: applying it again, or to its output unioned with older
    loads, returns the same rows."""
    return latest_rows(ad_daily, AD_DAY_KEY, "loaded_at")


def upsert_ad_results(spark: SparkSession, loads: DataFrame, table_root: str) -> DataFrame:
    """Merge new platform loads into the current ad results table under
    ``table_root`` (a new snapshot per run) and return the new table."""
    previous = read_snapshot(spark, table_root, schema_of("ad_daily"))
    if previous is None:
        merged = current_ad_results(loads)
    else:
        # Per ad-day the newest load stays.  Where stored and incoming rows
        # share it, incoming rows that are not stored yet join the stored ones.
        tagged = previous.withColumn("__side", F.lit(0)).unionByName(loads.withColumn("__side", F.lit(1)))
        newest = current_ad_results(tagged)
        stored, incoming = (newest.where(F.col("__side") == side).drop("__side") for side in (0, 1))
        merged = stored.unionByName(incoming.exceptAll(stored))
    path = write_snapshot(merged, table_root)
    return spark.read.schema(schema_of("ad_daily")).parquet(path)


def _sum0(c: str, alias: str | None = None):
    return F.coalesce(F.sum(c), F.lit(0)).alias(alias or c)


def _sums() -> list:
    return [*[_sum0(c) for c in BASE_SUMS + PIXEL_SUMS], *[_sum0(src, dst) for src, dst in RENAMED_SUMS],
            *[_sum0(c) for c in SUBSCRIPTION_SUMS]]


CAMPAIGN_KEYS = ["tenant", "platform", "campaign_name", "date"]
CREATIVE_KEYS = ["tenant", "platform", "campaign_name", "adset_id", "adset_name", "ad_id",
                 "ad_name", "date"]
_NUMBER_KEYS = ("adset_id", "ad_id")


def _labelled(sums: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Sums with missing names as '' and missing ids as 0."""
    return sums.select(*[F.col(k) if k in ("tenant", "date")
                         else F.coalesce(k, F.lit(0 if k in _NUMBER_KEYS else "")).alias(k) for k in keys], *columns)


_RENAMED = [name for _, name in RENAMED_SUMS]


def _campaign_rows(sums: DataFrame) -> DataFrame:
    return _labelled(sums, CAMPAIGN_KEYS, [*BASE_SUMS, *PIXEL_SUMS, *_RENAMED, *SUBSCRIPTION_SUMS])


def _creative_rows(sums: DataFrame) -> DataFrame:
    return _labelled(sums, CREATIVE_KEYS, [*BASE_SUMS, *_RENAMED])


def _ad_ratios() -> dict:
    return {"ctr": guarded_ratio("clicks", "impressions", 100.0), "cpm": guarded_ratio("cost", "impressions", 1000.0),
            "cpc": guarded_ratio("cost", "clicks"), "conversion_rate": guarded_ratio("transactions", "clicks", 100.0),
            "roas": guarded_ratio("revenue", "cost")}


def _campaign_totals(sums: DataFrame) -> DataFrame:
    def total(prefix: str, kind: str):
        wanted = [c for c in SUBSCRIPTION_SUMS if c.startswith("fsm_") == bool(prefix) and c.endswith(kind)]
        return sum((F.col(c) for c in wanted[1:]), F.col(wanted[0]))

    return sums.select("tenant", *BASE_SUMS, *PIXEL_SUMS, *[ratio.alias(name) for name, ratio in _ad_ratios().items()],
                       *[total(prefix, kind).alias(f"{prefix}{name}") for prefix in ("", "fsm_")
                         for kind, name in (("subscriptions", "subscriptions"), ("revenue", "subscription_revenue"))])


def _creative_totals(sums: DataFrame) -> DataFrame:
    return sums.select("tenant", *BASE_SUMS, *[round_cents(ratio).alias(name) for name, ratio in _ad_ratios().items()])


def campaign_results(current: DataFrame, start=None, end=None) -> DataFrame:
    """Thirty sums per tenant, platform, campaign and day."""
    return _campaign_rows(current.where(date_between("date", start, end)).groupBy(*CAMPAIGN_KEYS).agg(*_sums()))


def campaign_summary(current: DataFrame, start=None, end=None) -> DataFrame:
    """Per-tenant ad totals with CTR, CPM, CPC, conversion rate, ROAS and
    subscription totals (unrounded)."""
    return _campaign_totals(current.where(date_between("date", start, end)).groupBy("tenant").agg(*_sums()))


def creative_results(current: DataFrame, start=None, end=None) -> DataFrame:
    """Twelve sums per tenant, platform, campaign, ad set, ad and day."""
    return _creative_rows(current.where(date_between("date", start, end)).groupBy(*CREATIVE_KEYS).agg(*_sums()))


def creative_summary(current: DataFrame, start=None, end=None) -> DataFrame:
    """Per-tenant creative totals with the five ad ratios rounded to cents."""
    return _creative_totals(current.where(date_between("date", start, end)).groupBy("tenant").agg(*_sums()))


def ad_reports(current: DataFrame, start=None, end=None) -> dict[str, DataFrame]:
    """The four reports above from one pass over the ad table.

    Grouping sets sum campaigns, creatives and stores together.  The sums are
    written once, in a folder per level, and each report reads its own."""
    spark = current.sparkSession
    level = (F.when(F.grouping("ad_id") == 0, "creative").when(F.grouping("date") == 0, "campaign")
             .otherwise("store").alias("level"))
    sums = (current.where(date_between("date", start, end))
            .groupingSets([CAMPAIGN_KEYS, CREATIVE_KEYS, ["tenant"]], *CREATIVE_KEYS).agg(level, *_sums()))
    path = new_work_dir(spark, "ad-reports")
    sums.write.partitionBy("level").parquet(path)
    stored = spark.read.schema(sums.schema).parquet(path)
    views = {"campaign_results": ("campaign", _campaign_rows), "campaign_summary": ("store", _campaign_totals),
             "creative_results": ("creative", _creative_rows), "creative_summary": ("store", _creative_totals)}
    return {name: view(stored.where(F.col("level") == at)) for name, (at, view) in views.items()}


def campaign_attribution_gap(current: DataFrame, events: DataFrame, start=None, end=None,
                             already_unique: bool = False) -> DataFrame:
    """Platform-reported transactions and revenue beside the store's own
    last-click orders per tenant, day and campaign (exact text match)."""
    ads = (current.where(date_between("date", start, end) & F.col("campaign_name").isNotNull())
           .groupBy("tenant", "date", F.col("campaign_name").alias("campaign"))
           .agg(F.sum("cost").alias("ad_cost"), F.sum("transactions").alias("ad_transactions"),
                F.sum("revenue").alias("ad_revenue"),
                F.sum("pixel_transactions").alias("pixel_transactions")))
    ev = events.where(date_between("event_date", start, end) & (F.col("event_name") == "purchase")
                      & F.col("campaign").isNotNull())
    ev = distinct_events(ev, ["tenant", "event_date", "campaign", "transaction_id", "value",
                              "total_discounts", "shipping_value"], already_unique)
    site = (ev.groupBy("tenant", F.col("event_date").alias("date"), "campaign")
            .agg(F.count_distinct("transaction_id").alias("site_orders"),
                 F.sum(net_revenue()).alias("site_revenue")))
    j = ads.join(site, ["tenant", "date", "campaign"], "full_outer")
    return j.select(
        "tenant", "date", "campaign",
        nan_to_zero("ad_cost").alias("ad_cost"),
        F.coalesce("ad_transactions", F.lit(0)).cast("bigint").alias("ad_transactions"),
        nan_to_zero("ad_revenue").alias("ad_revenue"),
        F.coalesce("pixel_transactions", F.lit(0)).cast("bigint").alias("pixel_transactions"),
        F.coalesce("site_orders", F.lit(0)).cast("bigint").alias("site_orders"),
        nan_to_zero("site_revenue").alias("site_revenue"),
        (F.coalesce("ad_transactions", F.lit(0)) - F.coalesce("site_orders", F.lit(0)))
        .cast("bigint").alias("order_gap"))


def spend_reconciliation(current: DataFrame, events: DataFrame,
                         already_unique: bool = False) -> DataFrame:
    """Ad spend recorded as paid-media events beside the spend the platforms
    report, per tenant and day; each NULL or NaN event value counts as 0."""
    ev = distinct_events(events.where(F.col("event_name") == "paid_media"),
                         ["tenant", "event_date", "value"], already_unique)
    site = (ev.groupBy("tenant", F.col("event_date").alias("date"))
            .agg(F.sum(nan_to_zero("value")).alias("event_spend")))
    ads = current.groupBy("tenant", "date").agg(F.sum("cost").alias("platform_spend"))
    j = site.join(ads, ["tenant", "date"], "full_outer")
    e, p = nan_to_zero("event_spend"), F.coalesce("platform_spend", F.lit(0.0))
    return j.select("tenant", "date", e.alias("event_spend"), p.alias("platform_spend"),
                    (e - p).alias("difference"))


def top_creatives_by_roas(current: DataFrame, start=None, end=None, min_cost: float = 100.0,
                          k: int = 10) -> DataFrame:
    """Each tenant's ``k`` ads with the highest ROAS among ads whose cost in
    range reaches ``min_cost``.  The ad's name is the one on its latest date
    (smallest on ties)."""
    rows = current.where(date_between("date", start, end))
    per_day = rows.groupBy("tenant", "platform", "ad_id", "date").agg(
        F.sum("cost").alias("cost"), F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue"),
        F.min("ad_name").alias("ad_name"))
    per_ad = per_day.groupBy("tenant", "platform", "ad_id").agg(
        F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"),
        F.max_by("ad_name", "date").alias("ad_name"))
    kept = (per_ad.where(F.col("cost") >= F.lit(float(min_cost)))
            .withColumn("roas", guarded_ratio("revenue", "cost")))
    ranked = top_k_per_group(kept, ["tenant"], [F.col("roas").desc(), F.col("cost").desc(),
                                               F.col("ad_id").asc(), F.col("platform").asc()], k)
    return ranked.select("tenant", F.col("rank").cast("int").alias("rank"), "platform", "ad_id",
                         "ad_name", "cost", "revenue", "roas")


def creative_fatigue(current: DataFrame, start=None, end=None, first_days: int = 7) -> DataFrame:
    """Click-through rate of every ad by days since its first day with spend,
    beside the CTR of its first ``first_days`` days, to spot creatives whose
    CTR decays.  ``ctr_index`` = day CTR / first-week CTR * 100 (NULL when
    the first week had no clicks or impressions).  The table is read and summed
    per ad and day once; the first day and the baseline are windows over an ad's
    days, of which there is one row each."""
    rows = current.where(date_between("date", start, end))
    ad = ["tenant", "platform", "ad_id"]
    daily = rows.groupBy(*ad, "date").agg(
        F.sum("cost").alias("cost"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.min("ad_name").alias("ad_name"))
    whole = Window.partitionBy(*ad)
    dated = daily.withColumn("first_spend", F.min(F.when(F.col("cost") > 0, F.col("date"))).over(whole)) \
        .where(F.col("first_spend").isNotNull()).withColumn("days_since_first", F.datediff("date", "first_spend"))
    early = (F.col("days_since_first") >= 0) & (F.col("days_since_first") < first_days)
    out = dated.withColumn("base_impressions", F.sum(F.when(early, F.col("impressions"))).over(whole)) \
        .withColumn("base_clicks", F.sum(F.when(early, F.col("clicks"))).over(whole)) \
        .withColumn("ctr", guarded_ratio("clicks", "impressions", 100.0)) \
        .withColumn("first_week_ctr", guarded_ratio("base_clicks", "base_impressions", 100.0, None))
    return out.select(
        *ad, "ad_name", "date", "first_spend", "days_since_first",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"), "ctr", "first_week_ctr",
        F.when(F.col("first_week_ctr") > 0, F.col("ctr") / F.col("first_week_ctr") * 100.0).alias("ctr_index"))


# ---------------------------------------------------------------- jobs

def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_ad_results(read_dataset(spark, base_dir, "ad_daily"))


def ad_daily_current_job(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the ad platform loads into the current ad results table."""
    root = table_root or new_work_dir(spark, "ad_daily_current")
    return upsert_ad_results(spark, read_dataset(spark, base_dir, "ad_daily"), root)


def creative_fatigue_job(spark: SparkSession, base_dir: str, start=None, end=None,
                         first_days: int = 7) -> DataFrame:
    return creative_fatigue(_current(spark, base_dir), start, end, first_days)


def campaign_results_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return campaign_results(_current(spark, base_dir), start, end)


def campaign_summary_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return campaign_summary(_current(spark, base_dir), start, end)


def creative_results_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return creative_results(_current(spark, base_dir), start, end)


def creative_summary_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return creative_summary(_current(spark, base_dir), start, end)


def campaign_attribution_gap_job(spark: SparkSession, base_dir: str, start=None,
                                 end=None) -> DataFrame:
    return campaign_attribution_gap(_current(spark, base_dir),
                                    read_dataset(spark, base_dir, "site_events"), start, end)


def spend_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_reconciliation(_current(spark, base_dir),
                                read_dataset(spark, base_dir, "site_events"))


def top_creatives_by_roas_job(spark: SparkSession, base_dir: str, start=None, end=None,
                              min_cost: float = 100.0, k: int = 10) -> DataFrame:
    return top_creatives_by_roas(_current(spark, base_dir), start, end, min_cost, k)


# ---------------------------------------------------------------- reference SQL

_CURRENT = """(SELECT * FROM ad_daily a WHERE loaded_at = (
  SELECT max(loaded_at) FROM ad_daily b
  WHERE b.platform = a.platform AND b.ad_id = a.ad_id AND b.date = a.date))"""

AD_DAILY_CURRENT_SQL = f"SELECT * FROM {_CURRENT}"


def _s(c, alias=None, typ="BIGINT"):
    return f"CAST(coalesce(sum({c}), 0) AS {typ}) AS {alias or c}"


def _t(c):
    return "DOUBLE" if c.endswith("revenue") or c == "cost" else "BIGINT"


CAMPAIGN_RESULTS_SQL = f"""
SELECT tenant, coalesce(platform, '') AS platform, coalesce(campaign_name, '') AS campaign_name, date,
  {", ".join(_s(c, typ=_t(c)) for c in BASE_SUMS + PIXEL_SUMS)},
  {", ".join(_s(a, b, _t(a)) for a, b in RENAMED_SUMS)},
  {", ".join(_s(c, typ=_t(c)) for c in SUBSCRIPTION_SUMS)}
FROM {_CURRENT} GROUP BY tenant, platform, campaign_name, date
"""

CAMPAIGN_SUMMARY_SQL = f"""
WITH t AS (
  SELECT tenant, {", ".join(_s(c, typ=_t(c)) for c in BASE_SUMS + PIXEL_SUMS)},
    CAST(sum({" + ".join(f"coalesce({c}, 0)" for c in SUBSCRIPTION_SUMS if not c.startswith("fsm_") and c.endswith("subscriptions"))}) AS BIGINT) AS subscriptions,
    CAST(sum({" + ".join(f"coalesce({c}, 0)" for c in SUBSCRIPTION_SUMS if not c.startswith("fsm_") and c.endswith("revenue"))}) AS DOUBLE) AS subscription_revenue,
    CAST(sum({" + ".join(f"coalesce({c}, 0)" for c in SUBSCRIPTION_SUMS if c.startswith("fsm_") and c.endswith("subscriptions"))}) AS BIGINT) AS fsm_subscriptions,
    CAST(sum({" + ".join(f"coalesce({c}, 0)" for c in SUBSCRIPTION_SUMS if c.startswith("fsm_") and c.endswith("revenue"))}) AS DOUBLE) AS fsm_subscription_revenue
  FROM {_CURRENT} GROUP BY tenant
)
SELECT tenant, cost, impressions, clicks, leads, transactions, revenue, pixel_transactions, pixel_revenue,
  CASE WHEN impressions > 0 THEN clicks / impressions * 100 ELSE 0 END AS ctr,
  CASE WHEN impressions > 0 THEN cost / impressions * 1000 ELSE 0 END AS cpm,
  CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
  CASE WHEN clicks > 0 THEN transactions / clicks * 100 ELSE 0 END AS conversion_rate,
  CASE WHEN cost > 0 THEN revenue / cost ELSE 0 END AS roas,
  subscriptions, subscription_revenue, fsm_subscriptions, fsm_subscription_revenue
FROM t
"""

CREATIVE_RESULTS_SQL = f"""
SELECT tenant, coalesce(platform, '') AS platform, coalesce(campaign_name, '') AS campaign_name,
  coalesce(adset_id, 0) AS adset_id, coalesce(adset_name, '') AS adset_name, coalesce(ad_id, 0) AS ad_id,
  coalesce(ad_name, '') AS ad_name, date,
  {", ".join(_s(c, typ=_t(c)) for c in BASE_SUMS)},
  {", ".join(_s(a, b, _t(a)) for a, b in RENAMED_SUMS)}
FROM {_CURRENT} GROUP BY tenant, platform, campaign_name, adset_id, adset_name, ad_id, ad_name, date
"""

CREATIVE_SUMMARY_SQL = f"""
WITH t AS (SELECT tenant, {", ".join(_s(c, typ=_t(c)) for c in BASE_SUMS)} FROM {_CURRENT} GROUP BY tenant)
SELECT tenant, cost, impressions, clicks, leads, transactions, revenue,
  round(CASE WHEN impressions > 0 THEN clicks / impressions * 100 ELSE 0 END, 2) AS ctr,
  round(CASE WHEN impressions > 0 THEN cost / impressions * 1000 ELSE 0 END, 2) AS cpm,
  round(CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END, 2) AS cpc,
  round(CASE WHEN clicks > 0 THEN transactions / clicks * 100 ELSE 0 END, 2) AS conversion_rate,
  round(CASE WHEN cost > 0 THEN revenue / cost ELSE 0 END, 2) AS roas
FROM t
"""

_NET = "(value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0))"


def _z(x):
    return f"(CASE WHEN isnan({x}) THEN 0 ELSE coalesce({x}, 0) END)"


CAMPAIGN_ATTRIBUTION_GAP_SQL = f"""
WITH a AS (
  SELECT tenant, date, campaign_name AS campaign, sum(cost) AS ad_cost, sum(transactions) AS ad_transactions,
    sum(revenue) AS ad_revenue, sum(pixel_transactions) AS pixel_transactions
  FROM {_CURRENT} WHERE campaign_name IS NOT NULL GROUP BY ALL
), s AS (
  SELECT tenant, event_date AS date, campaign, count(DISTINCT transaction_id) AS site_orders,
    sum({_NET}) AS site_revenue
  FROM (SELECT DISTINCT ON (event_id) * FROM site_events)
  WHERE event_name = 'purchase' AND campaign IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.tenant, s.tenant) AS tenant, coalesce(a.date, s.date) AS date,
  coalesce(a.campaign, s.campaign) AS campaign,
  {_z('a.ad_cost')} AS ad_cost, CAST(coalesce(a.ad_transactions, 0) AS BIGINT) AS ad_transactions,
  {_z('a.ad_revenue')} AS ad_revenue, CAST(coalesce(a.pixel_transactions, 0) AS BIGINT) AS pixel_transactions,
  CAST(coalesce(s.site_orders, 0) AS BIGINT) AS site_orders, {_z('s.site_revenue')} AS site_revenue,
  CAST(coalesce(a.ad_transactions, 0) - coalesce(s.site_orders, 0) AS BIGINT) AS order_gap
FROM a FULL OUTER JOIN s ON a.tenant = s.tenant AND a.date = s.date AND a.campaign = s.campaign
"""

SPEND_RECONCILIATION_SQL = f"""
WITH e AS (
  SELECT tenant, event_date AS date, sum({_z('value')}) AS event_spend
  FROM (SELECT DISTINCT ON (event_id) * FROM site_events) WHERE event_name = 'paid_media' GROUP BY ALL
), p AS (SELECT tenant, date, sum(cost) AS platform_spend FROM {_CURRENT} GROUP BY ALL)
SELECT coalesce(e.tenant, p.tenant) AS tenant, coalesce(e.date, p.date) AS date,
  {_z('e.event_spend')} AS event_spend, coalesce(p.platform_spend, 0) AS platform_spend,
  {_z('e.event_spend')} - coalesce(p.platform_spend, 0) AS difference
FROM e FULL OUTER JOIN p ON e.tenant = p.tenant AND e.date = p.date
"""

TOP_CREATIVES_BY_ROAS_SQL = f"""
WITH d AS (
  SELECT tenant, platform, ad_id, date, sum(cost) AS cost, sum(coalesce(revenue, 0)) AS revenue,
    min(ad_name) AS ad_name
  FROM {_CURRENT} GROUP BY ALL
), a AS (
  SELECT tenant, platform, ad_id, sum(cost) AS cost, sum(revenue) AS revenue,
    arg_max(ad_name, date) AS ad_name
  FROM d GROUP BY ALL
), r AS (
  SELECT *, revenue / cost AS roas,
    row_number() OVER (PARTITION BY tenant ORDER BY revenue / cost DESC, cost DESC, ad_id, platform) AS rank
  FROM a WHERE cost >= 100
)
SELECT tenant, CAST(rank AS INTEGER) AS rank, platform, ad_id, ad_name, cost, revenue, roas
FROM r WHERE rank <= 10
"""

CREATIVE_FATIGUE_SQL = f"""
WITH d AS (
  SELECT tenant, platform, ad_id, date, sum(cost) AS cost, sum(impressions) AS impressions,
    sum(clicks) AS clicks, min(ad_name) AS ad_name
  FROM {_CURRENT} GROUP BY ALL
), f AS (SELECT tenant, platform, ad_id, min(date) AS first_spend FROM d WHERE cost > 0 GROUP BY ALL),
x AS (SELECT d.*, f.first_spend, date_diff('day', f.first_spend, d.date) AS days_since_first
      FROM d JOIN f USING (tenant, platform, ad_id)),
b AS (
  SELECT tenant, platform, ad_id,
    sum(impressions) FILTER (WHERE days_since_first BETWEEN 0 AND 6) AS bi,
    sum(clicks) FILTER (WHERE days_since_first BETWEEN 0 AND 6) AS bc
  FROM x GROUP BY ALL
), y AS (
  SELECT x.*, CASE WHEN impressions > 0 THEN clicks / impressions * 100 ELSE 0 END AS ctr,
    CASE WHEN bi > 0 THEN bc / bi * 100 END AS first_week_ctr
  FROM x JOIN b USING (tenant, platform, ad_id)
)
SELECT tenant, platform, ad_id, ad_name, date, first_spend, CAST(days_since_first AS INTEGER) AS days_since_first,
  CAST(coalesce(impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
  ctr, first_week_ctr, CASE WHEN first_week_ctr > 0 THEN ctr / first_week_ctr * 100 END AS ctr_index
FROM y
"""
