"""Reports on buyers: how recently, how often and for how much they bought, the ad
click that brought them, and the traffic sources on their way to an order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    MICROS_PER_DAY, NOT_SET, PAID_STATUSES, blank_to, nan_to_zero, net_revenue, round_cents, utc_date, utc_hour_bucket)
from storelens.operators.dedup import distinct_events
from storelens.plans.orders import current_orders
from storelens.plans.sessions import SESSION_SUMMARY_SQL, TRANSACTION_SEQUENCE_SQL, first_purchases, session_summary
from storelens.session import checkpoint_root
from storelens.sources.store import stored_once
from storelens.sources.tables import read_dataset

SCORES = {"recency_score": ("days_since_order", False), "frequency_score": ("orders", True), "monetary_score": ("revenue", True)}


def customer_segments(events: DataFrame, as_of: dt.date = dt.date(2025, 11, 30), already_unique: bool = False) -> DataFrame:
    """Each store's customers with their orders and revenue up to ``as_of`` and
    scores from 1 to 5 for recency, frequency and money.

    A score follows from the share of the store's customers who do worse.  They
    are counted over the distinct values of a measure, so customers with equal
    values score alike and no store's customers are sorted in one task."""
    checkpoint_root(events.sparkSession)
    bought = first_purchases(events, already_unique).where(utc_date("first_seen") <= F.lit(as_of))
    paid = distinct_events(events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()),
                           ["tenant", "transaction_id", "value", "total_discounts", "shipping_value"], already_unique)
    revenue = paid.groupBy("tenant", "transaction_id").agg(F.sum(nan_to_zero(net_revenue())).alias("revenue"))
    people = bought.join(revenue, ["tenant", "transaction_id"]).groupBy("tenant", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("orders"), F.max("first_seen").alias("last_order_at"), round_cents(F.sum("revenue")).alias("revenue")) \
        .withColumn("days_since_order", F.datediff(F.lit(as_of), utc_date("last_order_at"))).checkpoint()
    scored = people
    for score, (measure, more_is_better) in SCORES.items():
        order = F.col(measure).asc() if more_is_better else F.col(measure).desc()
        store = Window.partitionBy("tenant")
        worse = F.coalesce(F.sum("n").over(store.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        levels = people.groupBy("tenant", measure).agg(F.count(F.lit(1)).alias("n")).select(
            "tenant", measure, (1 + F.floor(5 * worse / F.sum("n").over(store))).cast("int").alias(score))
        scored = scored.join(levels, ["tenant", measure])
    return scored.select("tenant", "user_pseudo_id", "orders", "last_order_at", "days_since_order", "revenue", *SCORES)


def ad_click_conversions(events: DataFrame, current: DataFrame, lookback_days: int = 90,
                         already_unique: bool = False) -> DataFrame:
    """Paid orders with the buyer's latest ad click before them, per click type,
    in the form that ad platforms take conversions back.

    ``current`` holds the latest version of each order.  Clicks and orders of a
    buyer are put in time order within each hour, and the last click of earlier
    hours is carried over, so a buyer with very many events is not one task."""
    ev = distinct_events(events.where(F.col("page_location").isNotNull() & F.col("user_pseudo_id").isNotNull()),
                         ["tenant", "user_pseudo_id", "created_at", "page_location"], already_unique)
    kinds = [F.struct(F.lit(k).alias("click_type"), F.regexp_extract("page_location", f"[?&]{k}=([^&#]*)", 1).alias("click_id"))
             for k in ("gclid", "fbclid")]
    click = F.struct(F.col("created_at").alias("at"), (-F.col("event_id")).alias("newest_first"), "click_id")
    clicks = ev.select("tenant", "user_pseudo_id", "created_at", "event_id", F.inline(F.array(*kinds))) \
        .where(F.col("click_id") != "").select("tenant", "user_pseudo_id", "click_type", F.col("created_at").alias("at"), click.alias("click"))
    paid = current.where(F.col("status").isin(*PAID_STATUSES)).select(
        "tenant", "transaction_id", F.coalesce("value", F.lit(0.0)).alias("value"))
    sold = first_purchases(events, already_unique).join(paid, ["tenant", "transaction_id"]).select(
        "tenant", "user_pseudo_id", F.explode(F.array(F.lit("gclid"), F.lit("fbclid"))).alias("click_type"),
        F.col("first_seen").alias("at"), F.struct("transaction_id", "value").alias("sale"))
    buyer = ["tenant", "user_pseudo_id", "click_type"]
    marks = clicks.unionByName(sold, allowMissingColumns=True).withColumn("hour", utc_hour_bucket("at"))
    earlier = Window.partitionBy(*buyer).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy(*buyer, "hour").agg(F.max("click").alias("last")).select(
        *buyer, "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # Within an hour the greatest click so far is the latest; a range by time includes clicks of the same instant.
    so_far = Window.partitionBy(*buyer, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = marks.withColumn("inside", F.max("click").over(so_far)).where(F.col("sale").isNotNull()) \
        .join(hours, [*buyer, "hour"]).withColumn("click", F.coalesce("inside", "carried"))
    age = F.unix_micros("at") - F.unix_micros("click.at")
    return found.where(age <= lookback_days * MICROS_PER_DAY).select(
        "tenant", F.col("sale.transaction_id").alias("transaction_id"), "click_type", F.col("click.click_id").alias("click_id"),
        F.col("at").alias("conversion_time"), F.col("sale.value").alias("value"))


def conversion_paths(sessions: DataFrame) -> DataFrame:
    """Sequences of traffic sources that led to orders, how often each was taken
    and converted, and how long it took.

    ``sessions`` is the session table.  A visitor's visits form journeys; a visit
    with orders ends its journey.  Neighbouring visits from one source count as
    one step of the path.

    Visits are ordered within an hour, and what came before it is carried over
    from the visitor's table of hours, so no task sorts all visits of one visitor.
    A lost journey counts only where a converted one took the same path, so steps
    are collected for journeys with as many steps as some converted one."""
    # Structs as keys: unlike plain columns, those with a null inside match in a join.
    visits = stored_once(sessions.select(
        F.struct("tenant", "user_pseudo_id").alias("visitor"), F.struct(utc_hour_bucket("session_start").alias("at")).alias("hour"),
        F.col("session_start").alias("t"), F.col("ga_session_id").alias("id"), blank_to("source", NOT_SET).alias("channel"),
        (F.col("orders") > 0).alias("won"), "orders", nan_to_zero("revenue").alias("revenue")), "visits")
    visit = F.struct("t", "id", "channel", "won")
    by_hour, inside = Window.partitionBy("visitor").orderBy("hour"), Window.partitionBy("visitor", "hour").orderBy("t", "id")

    def so_far(count, window):
        return F.coalesce(count.over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    hours = visits.groupBy("visitor", "hour").agg(F.max(visit).alias("last"), F.count_if("won").alias("wins")).select(
        "visitor", "hour", F.lag("last").over(by_hour).alias("carried"), so_far(F.sum("wins"), by_hour).alias("earlier_wins"))
    placed = visits.withColumns({"near": F.lag(visit).over(inside), "wins": so_far(F.count_if("won"), inside)}) \
        .join(hours, ["visitor", "hour"]).withColumn("prev", F.coalesce("near", "carried"))
    turns = F.col("prev").isNull() | F.col("prev.won") | (F.col("channel") != F.col("prev.channel"))
    visits = stored_once(placed.select("visitor", (F.col("earlier_wins") + F.col("wins")).alias("journey"), "t", "id", "channel",
                                       "won", "orders", "revenue", turns.alias("turns")), "journeys")

    journeys = visits.groupBy("visitor", "journey").agg(
        F.max("won").alias("won"), F.sum("orders").alias("orders"), F.sum(F.when(F.col("won"), F.col("revenue")).otherwise(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("n"), (F.max(F.unix_micros("t")) - F.min(F.unix_micros("t"))).alias("micros"),
        F.struct("visitor.tenant", F.count_if("turns").alias("steps")).alias("size"))
    counted = journeys.join(journeys.where("won").select("size").distinct(), "size", "left_semi").drop("size")
    paths = visits.where("turns").select("visitor", "journey", "t", "id", "channel").join(counted, ["visitor", "journey"]) \
        .groupBy(*counted.columns).agg(F.array_sort(F.collect_list(F.struct("t", "id", "channel")))["channel"].alias("path"))
    return paths.groupBy(F.col("visitor.tenant").alias("tenant"), "path").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if("won").cast("bigint").alias("converted_journeys"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.avg(F.when(F.col("won"), F.col("n"))).alias("average_visits"),
        (F.avg(F.when(F.col("won"), F.col("micros"))) / MICROS_PER_DAY).alias("average_days")).where(F.col("converted_journeys") > 0)


# ---------------------------------------------------------------- jobs

def customer_segments_job(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 11, 30)) -> DataFrame:
    return customer_segments(read_dataset(spark, base_dir, "site_events"), as_of)


def ad_click_conversions_job(spark: SparkSession, base_dir: str, lookback_days: int = 90) -> DataFrame:
    return ad_click_conversions(read_dataset(spark, base_dir, "site_events"),
                                current_orders(read_dataset(spark, base_dir, "order_touches")), lookback_days)


def conversion_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion_paths(session_summary(read_dataset(spark, base_dir, "site_events")))


# ---------------------------------------------------------------- reference SQL

CUSTOMER_SEGMENTS_SQL = f"""
WITH s AS (SELECT * FROM ({TRANSACTION_SEQUENCE_SQL}) WHERE CAST(first_seen AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-11-30'),
r AS (SELECT tenant, transaction_id, coalesce(sum(net) FILTER (WHERE NOT isnan(net)), 0) AS revenue FROM (
        SELECT DISTINCT ON (event_id) *, value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0) AS net FROM site_events)
      WHERE event_name = 'purchase' GROUP BY ALL),
c AS (SELECT tenant, user_pseudo_id, count(*) AS orders, max(first_seen) AS last_order_at,
        CAST(date_diff('day', CAST(max(first_seen) AT TIME ZONE 'UTC' AS DATE), DATE '2025-11-30') AS INTEGER) AS days_since_order,
        round(sum(revenue), 2) AS revenue
      FROM s JOIN r USING (tenant, transaction_id) GROUP BY ALL)
SELECT *,
  CAST(1 + floor(5 * (rank() OVER (PARTITION BY tenant ORDER BY days_since_order DESC) - 1) / count(*) OVER (PARTITION BY tenant)) AS INTEGER) AS recency_score,
  CAST(1 + floor(5 * (rank() OVER (PARTITION BY tenant ORDER BY orders) - 1) / count(*) OVER (PARTITION BY tenant)) AS INTEGER) AS frequency_score,
  CAST(1 + floor(5 * (rank() OVER (PARTITION BY tenant ORDER BY revenue) - 1) / count(*) OVER (PARTITION BY tenant)) AS INTEGER) AS monetary_score
FROM c
"""

AD_CLICK_CONVERSIONS_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM site_events),
k AS (
  SELECT tenant, user_pseudo_id, created_at, event_id, t.click_type,
    regexp_extract(page_location, CASE t.click_type WHEN 'gclid' THEN '[?&]gclid=([^&#]*)' ELSE '[?&]fbclid=([^&#]*)' END, 1) AS click_id
  FROM ev CROSS JOIN (VALUES ('gclid'), ('fbclid')) t(click_type)),
o AS (SELECT * FROM order_touches QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1)
SELECT s.tenant, s.transaction_id, k.click_type, first(k.click_id ORDER BY k.created_at DESC, k.event_id) AS click_id,
  s.first_seen AS conversion_time, coalesce(o.value, 0) AS value
FROM ({TRANSACTION_SEQUENCE_SQL}) s JOIN o ON o.tenant = s.tenant AND o.transaction_id = s.transaction_id AND o.status IN ('paid', 'authorized')
JOIN k ON k.tenant = s.tenant AND k.user_pseudo_id = s.user_pseudo_id AND k.click_id <> ''
  AND k.created_at BETWEEN s.first_seen - INTERVAL 90 DAY AND s.first_seen
GROUP BY ALL
"""

CONVERSION_PATHS_SQL = f"""
WITH v AS (
  SELECT tenant, user_pseudo_id, session_start, ga_session_id, orders, CASE WHEN isnan(revenue) THEN 0 ELSE revenue END AS revenue,
    CASE WHEN coalesce(source, '') = '' THEN '(not set)' ELSE source END AS channel,
    coalesce(sum(CAST(orders > 0 AS INTEGER)) OVER (PARTITION BY tenant, user_pseudo_id ORDER BY session_start, ga_session_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey
  FROM ({SESSION_SUMMARY_SQL})),
n AS (SELECT *, lag(channel) OVER (PARTITION BY tenant, user_pseudo_id, journey ORDER BY session_start, ga_session_id) AS prev FROM v),
j AS (
  SELECT tenant, user_pseudo_id, journey, list(channel ORDER BY session_start, ga_session_id) FILTER (WHERE prev IS DISTINCT FROM channel) AS path,
    sum(orders) AS orders, sum(revenue) AS revenue, count(*) AS n,
    (epoch_us(max(session_start)) - epoch_us(min(session_start))) / 86400000000 AS days
  FROM n GROUP BY ALL)
SELECT tenant, path, count(*) AS journeys, count(*) FILTER (WHERE orders > 0) AS converted_journeys, CAST(sum(orders) AS BIGINT) AS orders,
  sum(revenue) FILTER (WHERE orders > 0) AS revenue, avg(n) FILTER (WHERE orders > 0) AS average_visits, avg(days) FILTER (WHERE orders > 0) AS average_days
FROM j GROUP BY tenant, path HAVING count(*) FILTER (WHERE orders > 0) > 0
"""
