"""Forward-looking reports: daily revenue forecast for goal pacing and a
purchase propensity score for open leads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    NOT_SET, PAID_STATUSES, as_date, guarded_ratio, nan_to_zero, net_revenue, trimmed_lower)
from storelens.operators.dedup import distinct_events
from storelens.sources.tables import read_dataset


def daily_purchase_revenue(events: DataFrame, already_unique: bool = False,
                           paid_only: bool = False) -> DataFrame:
    """Net revenue of last-click purchases per tenant and day (NaN as 0);
    with ``paid_only`` only orders whose status is paid or authorized."""
    buys = events.where(F.col("event_name") == "purchase")
    if paid_only:
        buys = buys.where(F.col("status").isin(*PAID_STATUSES))
    buys = distinct_events(buys, ["tenant", "event_date", "value", "total_discounts", "shipping_value"],
                           already_unique)
    return buys.groupBy("tenant", "event_date").agg(F.sum(nan_to_zero(net_revenue())).alias("revenue"))


def revenue_forecast(events: DataFrame, as_of=None, horizon_days: int = 28, weeks: int | None = None,
                     already_unique: bool = False, paid_only: bool = False) -> DataFrame:
    """Forecast each store's daily revenue for ``horizon_days`` after
    ``as_of`` (default: the last event date) as the mean revenue of the same
    weekday since the store's first event (or over the last ``weeks`` weeks,
    if given), with a 95% band from that weekday's spread.  Days without
    purchases count as 0 revenue.  Without events the result is empty.

    The history calendar is generated per store with ``sequence`` (one row
    per store and day), so the work grows with stores x days, never with a
    join of all stores against all days."""
    daily = daily_purchase_revenue(events, already_unique, paid_only)
    if as_of is None:
        as_of = events.agg(F.max("event_date")).first()[0] or dt.date.min.replace(year=1970)
    last = as_of_date = as_date(as_of)
    stores = events.groupBy("tenant").agg(F.min("event_date").alias("opened")).where(F.col("opened") <= F.lit(last))
    first = F.col("opened") if weeks is None else F.greatest("opened", F.lit(last - dt.timedelta(days=7 * weeks - 1)))
    calendar = stores.select("tenant", F.explode(F.sequence(first, F.lit(last))).alias("event_date"))
    history = (calendar.join(daily, ["tenant", "event_date"], "left")
               .select("tenant", "event_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    by_weekday = history.groupBy("tenant", F.dayofweek("event_date").alias("weekday")).agg(
        F.avg("revenue").alias("mean"), F.coalesce(F.stddev_samp("revenue"), F.lit(0.0)).alias("sd"),
        F.count(F.lit(1)).alias("weeks_of_history"))
    future = stores.select("tenant", F.explode(F.sequence(
        F.lit(as_of_date + dt.timedelta(days=1)),
        F.lit(as_of_date + dt.timedelta(days=horizon_days)))).alias("forecast_date"))
    out = future.withColumn("weekday", F.dayofweek("forecast_date")).join(by_weekday, ["tenant", "weekday"])
    return out.select(
        "tenant", "forecast_date", "weekday", F.col("mean").alias("forecast_revenue"),
        F.greatest(F.col("mean") - 1.96 * F.col("sd"), F.lit(0.0)).alias("lower_revenue"),
        (F.col("mean") + 1.96 * F.col("sd")).alias("upper_revenue"),
        F.col("weeks_of_history").cast("bigint").alias("weeks_of_history"))


def _normal(c):
    return F.coalesce(trimmed_lower(c), F.lit(NOT_SET))


def lead_purchase_propensity(pairs: DataFrame, as_of=None, maturity_days: int = 30,
                             prior_strength: float = 10.0) -> DataFrame:
    """Score leads that have not bought with the smoothed purchase rate of
    their first-lead source and medium.

    A lead is an email identity (trimmed, lower-cased) with a subscription
    row; it bought if any of its rows carries a transaction id.  Leads that
    subscribed at least ``maturity_days`` before ``as_of`` (default: the last
    subscription) form the training set.  Each (store, source, medium)
    segment's rate is shrunk towards the store's rate with weight
    ``prior_strength``: (buyers + k * store_rate) / (leads + k), where
    store_rate = (buyers + 1) / (leads + 2).  Unseen segments get the store
    rate, and stores without history 0.5."""
    bought = F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")
    rows = pairs.select("tenant", trimmed_lower("email").alias("email"), "subscribe_timestamp",
                        _normal("fsm_source").alias("src"), _normal("fsm_medium").alias("med"),
                        bought.alias("bought")).where(F.col("email").isNotNull())
    first_touch = F.when(F.col("subscribe_timestamp").isNotNull(),
                         F.struct(F.col("subscribe_timestamp").alias("t"), "src", "med"))
    leads = (rows.groupBy("tenant", "email").agg(F.min(first_touch).alias("f"), F.max("bought").alias("bought"))
             .where(F.col("f").isNotNull())
             .select("tenant", "email", F.col("f.t").alias("first_subscribe"),
                     F.col("f.src").alias("fsm_source"), F.col("f.med").alias("fsm_medium"), "bought"))
    if as_of is None:
        as_of = pairs.agg(F.max("subscribe_timestamp")).first()[0] or dt.datetime(1970, 1, 1)
    cutoff = as_of - dt.timedelta(days=maturity_days)
    train = leads.where(F.col("first_subscribe") <= F.lit(cutoff))
    store = train.groupBy("tenant").agg(
        ((F.count_if("bought") + 1.0) / (F.count(F.lit(1)) + 2.0)).alias("store_rate"))
    seg = train.groupBy("tenant", "fsm_source", "fsm_medium").agg(
        F.count(F.lit(1)).alias("segment_leads"), F.count_if("bought").alias("segment_buyers"))
    k = float(prior_strength)
    open_leads = leads.where(~F.col("bought"))
    scored = (open_leads.join(store, "tenant", "left")
              .join(seg, ["tenant", "fsm_source", "fsm_medium"], "left"))
    store_rate = F.coalesce("store_rate", F.lit(0.5))
    rate = F.when(F.col("segment_leads").isNotNull(),
                  (F.col("segment_buyers") + k * store_rate) / (F.col("segment_leads") + k)).otherwise(store_rate)
    return scored.select("tenant", "email", "first_subscribe", "fsm_source", "fsm_medium",
                         rate.alias("propensity"),
                         F.coalesce("segment_leads", F.lit(0)).cast("bigint").alias("segment_leads"),
                         F.coalesce("segment_buyers", F.lit(0)).cast("bigint").alias("segment_buyers"))


def goal_pacing(events: DataFrame, goal_docs: DataFrame, as_of=None, weeks: int | None = None,
                already_unique: bool = False) -> DataFrame:
    """Month-to-date paid revenue per store beside the month's revenue goal,
    projected to the end of the month with the weekday-seasonal forecast of
    paid revenue for the remaining days.

    ``as_of`` (default: the last event date) closes the elapsed part of the
    month.  The goal is the store's ``meta_receita_paga`` for the month, or
    the default goal when the store uses defaults."""
    from storelens.plans.admin import goal_attainment, goals_with_defaults, stores_of
    from storelens.plans.channel import channel_performance

    if as_of is None:
        as_of = events.agg(F.max("event_date")).first()[0]
    day = as_date(as_of)
    first = day.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    last = nxt - dt.timedelta(days=1)
    month_rows = events.where((F.col("event_date") >= F.lit(first)) & (F.col("event_date") <= F.lit(day)))
    goals = goals_with_defaults(stores_of(events), goal_docs)
    actual = goal_attainment(channel_performance(month_rows, already_unique=already_unique), goals) \
        .select("tenant", "month", "paid_revenue", "revenue_goal")
    rest_days = (last - day).days
    if rest_days > 0:
        rest = (revenue_forecast(events, day, rest_days, weeks, already_unique, paid_only=True)
                .groupBy("tenant").agg(F.sum("forecast_revenue").alias("forecast_rest_revenue")))
        actual = actual.join(rest, "tenant", "left")
    else:
        actual = actual.withColumn("forecast_rest_revenue", F.lit(0.0))
    projected = F.col("paid_revenue") + F.coalesce("forecast_rest_revenue", F.lit(0.0))
    remaining_goal = F.greatest(F.col("revenue_goal") - F.col("paid_revenue"), F.lit(0.0))
    return actual.select(
        "tenant", "month", F.lit(day).alias("as_of"),
        F.lit((day - first).days + 1).alias("days_elapsed"), F.lit(last.day).alias("days_in_month"),
        F.col("paid_revenue").alias("mtd_paid_revenue"),
        F.coalesce("forecast_rest_revenue", F.lit(0.0)).alias("forecast_rest_revenue"),
        projected.alias("projected_paid_revenue"), "revenue_goal",
        F.when(F.col("revenue_goal") > 0, projected / F.col("revenue_goal") * 100.0)
        .alias("projected_attainment"),
        F.when(F.col("revenue_goal").isNotNull() & F.lit(rest_days > 0),
               remaining_goal / F.lit(max(rest_days, 1))).alias("required_daily_revenue"))


def goal_pacing_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return goal_pacing(read_dataset(spark, base_dir, "site_events"),
                       read_dataset(spark, base_dir, "goal_docs"), as_of)


def lead_followup_queue(pairs: DataFrame, k: int = 50, as_of=None) -> DataFrame:
    """Each store's ``k`` open leads most likely to buy, with their identity
    cluster (emails and phones seen together) and days since subscription,
    for the sales team's follow-up list."""
    from storelens.operators.paging import top_k_per_group
    from storelens.plans.leads import lead_identity_clusters

    scored = lead_purchase_propensity(pairs, as_of)
    if as_of is None:
        as_of = pairs.agg(F.max("subscribe_timestamp")).first()[0] or dt.datetime(1970, 1, 1)
    clusters = lead_identity_clusters(pairs).select(
        "tenant", F.col("identifier").alias("key"), "cluster_id", "cluster_size")
    joined = scored.withColumn("key", F.concat(F.lit("e:"), F.col("email"))) \
        .join(clusters, ["tenant", "key"], "left")
    ranked = top_k_per_group(joined, ["tenant"], [F.col("propensity").desc(), F.col("first_subscribe").desc(),
                                                 F.col("email").asc()], k)
    return ranked.select(
        "tenant", F.col("rank").cast("int").alias("rank"), "email", "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).cast("bigint").alias("cluster_size"), "first_subscribe",
        F.datediff(F.lit(as_of), F.col("first_subscribe")).alias("days_since_subscribe"),
        "fsm_source", "fsm_medium", "propensity")


def lead_followup_queue_job(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    return lead_followup_queue(read_dataset(spark, base_dir, "lead_orders"), k)


def revenue_forecast_job(spark: SparkSession, base_dir: str, as_of=None, horizon_days: int = 28,
                         weeks: int | None = None) -> DataFrame:
    return revenue_forecast(read_dataset(spark, base_dir, "site_events"), as_of, horizon_days, weeks)


def lead_purchase_propensity_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return lead_purchase_propensity(read_dataset(spark, base_dir, "lead_orders"), as_of)
