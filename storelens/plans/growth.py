"""Reports on where growth comes from: weekly traffic sources, what new
customers cost and return, the credit each source deserves, and how to split
the next ad budget."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    NOT_SET, blank_to, guarded_ratio, nan_to_zero, net_revenue, utc_date, utc_hour_bucket)
from storelens.operators.dedup import distinct_events
from storelens.plans.ads import current_ad_results
from storelens.plans.sessions import SESSION_SUMMARY_SQL, session_summary
from storelens.session import checkpoint_root
from storelens.sources.tables import read_dataset


def source_medium_trend(sessions: DataFrame) -> DataFrame:
    """Weekly visits and orders per store, source and medium with the change
    from the calendar week before.

    ``sessions`` is the session table.  A source that falls silent shows one
    week of 0, up to the store's last week with visits.  Every week is counted
    for itself and, as "before", for the week after it, so one more grouping
    replaces a join or a window per source."""
    checkpoint_root(sessions.sparkSession)
    key = ["tenant", "source", "medium", "week_start"]
    weekly = sessions.groupBy(
        "tenant", blank_to("source", NOT_SET).alias("source"), blank_to("medium", NOT_SET).alias("medium"),
        F.trunc(utc_date("session_start"), "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders")).checkpoint()
    none = F.lit(0).cast("bigint")
    now = weekly.select(*key, "sessions", "orders", none.alias("s0"), none.alias("o0"))
    after = weekly.select(*key[:3], F.date_add("week_start", 7).alias("week_start"), none.alias("sessions"),
                          none.alias("orders"), F.col("sessions").alias("s0"), F.col("orders").alias("o0"))
    t = now.unionByName(after).groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("sessions", "orders", "s0", "o0")])
    last = weekly.groupBy("tenant").agg(F.max("week_start").alias("last_week"))
    return t.join(last, "tenant").where(F.col("week_start") <= F.col("last_week")).select(
        *key, "sessions", "orders",
        guarded_ratio(F.col("sessions") - F.col("s0"), "s0", 100.0, None).alias("sessions_percent_change"),
        guarded_ratio(F.col("orders") - F.col("o0"), "o0", 100.0, None).alias("orders_percent_change"))


PAYBACK_DAYS = (30, 60, 90)


def acquisition_payback(events: DataFrame, already_unique: bool = False) -> DataFrame:
    """Ad spend per new customer and what those customers spent within 30, 60
    and 90 days, per store, month and the campaign of the first order.

    An order's time, user and campaign come from its earliest purchase row with
    a user; its revenue is the net value of all its purchase rows.  A customer
    is acquired by their first order.  The order table is checkpointed because
    both the customers and their revenue are read from it."""
    checkpoint_root(events.sparkSession)
    buys = distinct_events(
        events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()),
        ["tenant", "transaction_id", "created_at", "user_pseudo_id", "campaign", "value", "total_discounts",
         "shipping_value"], already_unique)
    entry = F.when(F.col("user_pseudo_id").isNotNull(),
                   F.struct("created_at", "event_id", "user_pseudo_id", "campaign"))
    orders = buys.groupBy("tenant", "transaction_id").agg(
        F.min(entry).alias("e"), F.sum(nan_to_zero(net_revenue())).alias("revenue")) \
        .where(F.col("e").isNotNull()).select(
            "tenant", "transaction_id", F.col("e.user_pseudo_id").alias("user_pseudo_id"),
            F.col("e.created_at").alias("first_seen"), F.col("e.campaign").alias("campaign"), "revenue").checkpoint()
    customers = orders.groupBy("tenant", "user_pseudo_id").agg(
        F.min(F.struct("first_seen", "transaction_id", "campaign")).alias("first"))
    age = F.unix_micros("first_seen") - F.unix_micros("first.first_seen")
    key = ["tenant", "month", "campaign"]
    won = orders.drop("campaign").join(customers, ["tenant", "user_pseudo_id"]).groupBy(
        "tenant", F.date_format(utc_date("first.first_seen"), "yyyy-MM").alias("month"),
        blank_to("first.campaign", NOT_SET).alias("campaign")).agg(
        F.count_if(F.col("transaction_id") == F.col("first.transaction_id")).cast("bigint").alias("new_customers"),
        *[F.sum(F.when(age < n * 86_400_000_000, F.col("revenue")).otherwise(0.0)).alias(f"revenue_{n}")
          for n in PAYBACK_DAYS])
    ads = distinct_events(events.where(F.col("event_name") == "paid_media"),
                          ["tenant", "event_date", "campaign", "value"], already_unique)
    spent = ads.groupBy("tenant", F.date_format("event_date", "yyyy-MM").alias("month"),
                        blank_to("campaign", NOT_SET).alias("campaign")).agg(
        F.sum(nan_to_zero("value")).alias("spend"))
    t = won.join(spent, key, "full_outer")
    revenue = [f"revenue_{n}" for n in PAYBACK_DAYS]
    t = t.select(*key, F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
                 *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["spend", *revenue]])
    return t.select(*key, "new_customers", "spend",
                    guarded_ratio("spend", "new_customers", otherwise=None).alias("acquisition_cost"), *revenue,
                    guarded_ratio("revenue_90", "spend", otherwise=None).alias("payback_90"))


# ---------------------------------------------------------------- attribution

START, CONVERTED, LOST = "start", "converted", "lost"


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Share of conversions a store would lose without each channel.

    ``moves`` holds one store's transition counts: kind ('start', 'move',
    'converted' or 'lost'), the channel left, the channel entered and n.  With
    visits[i, j] the expected visits to channel j from channel i, a journey ever
    reaches c with probability (start @ visits)[c] / visits[c, c], and converts
    from there with probability wins[c]; those are exactly the conversions that
    vanish when entering c always fails."""
    names = sorted(set(moves["source"].dropna()) | set(moves["target"].dropna()))
    place = {name: i for i, name in enumerate(names)}
    start, wins = np.zeros(len(names)), np.zeros(len(names))
    step = np.zeros((len(names), len(names)))
    out = np.zeros(len(names))
    for kind, source, target, n in moves[["kind", "source", "target", "n"]].itertuples(index=False):
        if kind == START:
            start[place[target]] += n
            continue
        out[place[source]] += n
        if kind == CONVERTED:
            wins[place[source]] += n
        elif kind != LOST:
            step[place[source], place[target]] += n
    visits = np.linalg.inv(np.eye(len(names)) - step / out[:, None])
    wins = visits @ (wins / out)
    start = start / start.sum()
    effect = (start @ visits) / np.diag(visits) * wins / (start @ wins)
    return pd.DataFrame({"tenant": moves["tenant"].iloc[0], "channel": names, "removal_effect": effect})


def data_driven_attribution(sessions: DataFrame) -> DataFrame:
    """Orders and revenue credited to each traffic source by its removal effect
    in the store's Markov chain of visits.

    A user's visits in time order form journeys; one with orders ends its
    journey.  The visit before and the journey's number are found per (user,
    hour) and carried over from earlier hours through a small table, so a user
    with very many visits is not sorted in one task.  Spark reduces the visits
    to one count per pair of sources; only that table, which grows with the
    number of a store's sources and not with its visits, is solved per store."""
    checkpoint_root(sessions.sparkSession)
    user, hour = ["tenant", "user_pseudo_id"], ["tenant", "user_pseudo_id", "hour"]
    visits = sessions.select(
        *user, utc_hour_bucket("session_start").alias("hour"), F.col("session_start").alias("t"),
        F.col("ga_session_id").alias("id"), blank_to("source", NOT_SET).alias("channel"),
        (F.col("orders") > 0).alias("won"), "orders", nan_to_zero("revenue").alias("revenue")).checkpoint()
    visit = F.struct("t", "id", "channel", "won")
    hours = visits.groupBy(*hour).agg(F.max(visit).alias("last"), F.count_if("won").alias("wins"))
    by_hour = Window.partitionBy(*user).orderBy("hour")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        *hour, "last", F.lag("last").over(by_hour).alias("carried"), F.lead("hour").over(by_hour).isNull().alias("final"),
        F.coalesce(F.sum("wins").over(before), F.lit(0)).alias("wins_before"),
        F.sum("wins").over(Window.partitionBy(*user)).alias("all_wins")).checkpoint()
    inside = Window.partitionBy(*hour).orderBy("t", "id")
    steps = visits.withColumn("prev", F.lag(visit).over(inside)).withColumn(
        "wins_inside", F.coalesce(F.count_if("won").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    steps = steps.join(hours.drop("last", "final"), hour).select(
        *user, "channel", "won", F.coalesce("prev", "carried").alias("prev"),
        (F.col("wins_before") + F.col("wins_inside")).alias("journey"), "all_wins").checkpoint()

    opens = F.col("prev").isNull() | F.col("prev.won")
    entered = steps.select("tenant", F.when(opens, START).otherwise("move").alias("kind"),
                           F.when(~opens, F.col("prev.channel")).alias("source"), F.col("channel").alias("target"))
    nowhere = F.lit(None).cast("string").alias("target")
    converted = steps.where("won").select("tenant", F.lit(CONVERTED).alias("kind"), F.col("channel").alias("source"), nowhere)
    lost = hours.where(F.col("final") & ~F.col("last.won")).select(
        "tenant", F.lit(LOST).alias("kind"), F.col("last.channel").alias("source"), nowhere)
    moves = entered.unionByName(converted).unionByName(lost) \
        .groupBy("tenant", "kind", "source", "target").agg(F.count(F.lit(1)).alias("n"))
    totals = visits.groupBy("tenant").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")) \
        .where(F.col("orders") > 0)
    effects = moves.join(totals, "tenant", "left_semi").groupBy("tenant").applyInPandas(
        removal_effects, "tenant string, channel string, removal_effect double").checkpoint()
    journeys = steps.select(*user, "journey", "channel", (F.col("journey") < F.col("all_wins")).alias("won")).distinct() \
        .groupBy("tenant", "channel").agg(F.count(F.lit(1)).alias("journeys"),
                                          F.count_if("won").cast("bigint").alias("converted_journeys"))
    sums = effects.groupBy("tenant").agg(F.sum("removal_effect").alias("all_effects"))
    share = F.col("removal_effect") / F.col("all_effects")
    return effects.join(journeys, ["tenant", "channel"]).join(sums, "tenant").join(totals, "tenant").select(
        "tenant", "channel", "journeys", "converted_journeys", "removal_effect",
        (F.col("orders") * share).alias("attributed_orders"), (F.col("revenue") * share).alias("attributed_revenue"))


# ---------------------------------------------------------------- budgets

CAMPAIGN = ["tenant", "platform", "campaign_name"]


def budget_allocation(ads: DataFrame, budget: float | None = None, days: int = 30,
                      least: float = 0.1, most: float = 0.9, trial_days: int = 14) -> DataFrame:
    """Split of each store's next ``days`` days of ad budget over its campaigns.

    Daily revenue is taken to follow scale * spend ** elasticity.  A store's
    elasticity is the slope of log revenue on log spend within its campaigns
    (days with both), held between ``least`` and ``most`` so that every further
    unit spent returns less than the one before; a store without such days gets
    the middle of that range.  A campaign's scale makes the curve reproduce its
    total revenue, days without revenue included.  The split that earns most is
    then in proportion to scale ** (1 / (1 - elasticity)).  A campaign moves from
    its present share towards that one as its days with spend outgrow
    ``trial_days``, so one lucky day does not draw the whole budget.

    ``budget`` applies to each store; without it a store's mean daily spend is
    kept.  ``ads`` holds current ad results.  Campaigns without spend have no
    curve and get no row; a store without any revenue keeps its present split."""
    checkpoint_root(ads.sparkSession)
    daily = ads.groupBy(*CAMPAIGN, "date").agg(F.sum(nan_to_zero("cost")).alias("spend"),
                                               F.sum(nan_to_zero("revenue")).alias("revenue")) \
        .where(F.col("spend") > 0).checkpoint()
    x, y = F.ln("spend"), F.ln("revenue")
    # Sums of squares within each campaign, added up per store.
    within = daily.where(F.col("revenue") > 0).groupBy(*CAMPAIGN).agg(
        (F.covar_pop(x, y) * F.count(F.lit(1))).alias("xy"), (F.var_pop(x) * F.count(F.lit(1))).alias("xx"))
    slopes = within.groupBy("tenant").agg(F.sum("xy").alias("xy"), F.sum("xx").alias("xx"))
    span = daily.groupBy("tenant").agg(F.sum("spend").alias("store_spend"), F.count_distinct("date").alias("store_days"))
    slope = F.coalesce(guarded_ratio("xy", "xx", otherwise=None), F.lit((least + most) / 2))
    stores = span.join(slopes, "tenant", "left").select(
        "tenant", F.least(F.greatest(slope, F.lit(least)), F.lit(most)).alias("elasticity"),
        (F.lit(float(budget)) if budget is not None else F.col("store_spend") / F.col("store_days") * days).alias("budget"))
    curve = daily.join(stores, "tenant").groupBy(*CAMPAIGN, "elasticity", "budget").agg(
        F.sum("spend").alias("past_spend"), F.sum("revenue").alias("past_revenue"),
        F.sum(F.pow("spend", F.col("elasticity"))).alias("response"), F.count(F.lit(1)).alias("spend_days"))
    curve = curve.withColumn("scale", F.greatest(F.col("past_revenue"), F.lit(0.0)) / F.col("response")) \
        .withColumn("weight", F.pow("scale", 1 / (1 - F.col("elasticity"))))
    # One row per campaign is left, so a window per store stays small.
    store = Window.partitionBy("tenant")
    present = F.col("past_spend") / F.sum("past_spend").over(store)
    best = F.coalesce(guarded_ratio("weight", F.sum("weight").over(store), otherwise=None), present)
    trust = F.col("spend_days") / (F.col("spend_days") + trial_days)
    curve = curve.withColumn("present", present).withColumn("share", trust * best + (1 - trust) * present)
    curve = curve.withColumn("share", F.col("share") / F.sum("share").over(store))

    def earns(spend):
        return F.col("scale") * F.pow(spend / days, F.col("elasticity")) * days

    now, proposed = F.col("budget") * F.col("present"), F.col("budget") * F.col("share")
    return curve.select(*CAMPAIGN, "past_spend", "past_revenue", "elasticity", now.alias("budget_at_present_split"),
                        proposed.alias("proposed_budget"), earns(now).alias("revenue_at_present_split"),
                        earns(proposed).alias("expected_revenue"))


# ---------------------------------------------------------------- jobs

def source_medium_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_medium_trend(session_summary(read_dataset(spark, base_dir, "site_events")))


def acquisition_payback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquisition_payback(read_dataset(spark, base_dir, "site_events"))


def data_driven_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_driven_attribution(session_summary(read_dataset(spark, base_dir, "site_events")))


def budget_allocation_job(spark: SparkSession, base_dir: str, budget: float | None = None, days: int = 30) -> DataFrame:
    return budget_allocation(current_ad_results(read_dataset(spark, base_dir, "ad_daily")), budget, days)


# ---------------------------------------------------------------- reference SQL

SOURCE_MEDIUM_TREND_SQL = f"""
WITH visits AS ({SESSION_SUMMARY_SQL}),
weekly AS (
  SELECT tenant, coalesce(nullif(source, ''), '(not set)') AS source, coalesce(nullif(medium, ''), '(not set)') AS medium,
    CAST(date_trunc('week', session_start AT TIME ZONE 'UTC') AS DATE) AS week_start,
    count(*) AS sessions, CAST(sum(orders) AS BIGINT) AS orders
  FROM visits GROUP BY ALL),
spine AS (
  SELECT tenant, source, medium, week_start FROM weekly UNION
  SELECT tenant, source, medium, CAST(week_start + 7 AS DATE) FROM weekly w
  WHERE week_start < (SELECT max(week_start) FROM weekly x WHERE x.tenant = w.tenant))
SELECT s.tenant, s.source, s.medium, s.week_start, coalesce(n.sessions, 0) AS sessions, coalesce(n.orders, 0) AS orders,
  (coalesce(n.sessions, 0) - b.sessions) / nullif(b.sessions, 0) * 100 AS sessions_percent_change,
  (coalesce(n.orders, 0) - b.orders) / nullif(b.orders, 0) * 100 AS orders_percent_change
FROM spine s LEFT JOIN weekly n USING (tenant, source, medium, week_start)
LEFT JOIN weekly b ON b.tenant = s.tenant AND b.source = s.source AND b.medium = s.medium AND b.week_start + 7 = s.week_start
"""

ACQUISITION_PAYBACK_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM site_events),
buys AS (
  SELECT *, value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0) AS net
  FROM ev WHERE event_name = 'purchase' AND transaction_id IS NOT NULL),
orders AS (
  SELECT DISTINCT ON (tenant, transaction_id) tenant, transaction_id, user_pseudo_id, created_at AS first_seen, campaign
  FROM buys WHERE user_pseudo_id IS NOT NULL ORDER BY tenant, transaction_id, created_at, event_id),
firsts AS (
  SELECT DISTINCT ON (tenant, user_pseudo_id) tenant, user_pseudo_id, first_seen AS acquired,
    strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m') AS month, coalesce(nullif(campaign, ''), '(not set)') AS campaign
  FROM orders ORDER BY tenant, user_pseudo_id, first_seen, transaction_id),
spent AS (
  SELECT tenant, strftime(event_date, '%Y-%m') AS month, coalesce(nullif(campaign, ''), '(not set)') AS campaign,
    sum(CASE WHEN isnan(value) THEN 0 ELSE coalesce(value, 0) END) AS spend
  FROM ev WHERE event_name = 'paid_media' GROUP BY ALL),
revenue AS (
  SELECT f.tenant, f.month, f.campaign, count(DISTINCT f.user_pseudo_id) AS new_customers,
    coalesce(sum(net) FILTER (WHERE NOT isnan(net) AND first_seen < acquired + INTERVAL 720 HOUR), 0) AS r30,
    coalesce(sum(net) FILTER (WHERE NOT isnan(net) AND first_seen < acquired + INTERVAL 1440 HOUR), 0) AS r60,
    coalesce(sum(net) FILTER (WHERE NOT isnan(net) AND first_seen < acquired + INTERVAL 2160 HOUR), 0) AS r90
  FROM firsts f JOIN orders o USING (tenant, user_pseudo_id) JOIN buys b USING (tenant, transaction_id) GROUP BY ALL)
SELECT tenant, month, campaign, coalesce(new_customers, 0) AS new_customers, coalesce(spend, 0) AS spend,
  coalesce(spend, 0) / new_customers AS acquisition_cost, coalesce(r30, 0) AS revenue_30, coalesce(r60, 0) AS revenue_60,
  coalesce(r90, 0) AS revenue_90, CASE WHEN spend > 0 THEN coalesce(r90, 0) / spend END AS payback_90
FROM revenue FULL JOIN spent USING (tenant, month, campaign)
"""
