"""Visits and attribution inputs built from raw events: the session table,
each order's last non-direct, first and first-lead touches, each buyer's
order sequence, and approximate distinct visitors and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    date_between, guarded_ratio, net_revenue, text_before, utc_date, utc_hour_bucket)
from storelens.operators.dedup import distinct_events
from storelens.operators.sequence import number_within
from storelens.session import checkpoint_root, new_work_dir
from storelens.sources.tables import read_dataset

SESSION_KEY = ["tenant", "user_pseudo_id", "ga_session_id"]
SESSION_COLUMNS = ["tenant", "user_pseudo_id", "ga_session_id", "session_start", "session_end",
                   "events", "landing_page", "source", "medium", "campaign", "orders", "revenue"]


def session_summary(events: DataFrame, already_unique: bool = False) -> DataFrame:
    """One row per (tenant, user_pseudo_id, ga_session_id) visit: start,
    end, event count, the entry event's landing page and traffic source, and
    purchase orders and net revenue.  Paid-media rows and rows without a
    user or session id are skipped.

    Start, end and entry event are minima and maxima, which tasks work out for
    their own rows before the shuffle; the entry event is the minimum of
    (created_at, event_id, ...).  Orders are distinct transaction ids.  They and
    the revenue come from the few purchase rows alone, so that Spark leaves out
    what a report does not use: the purchases, or, without ``events``, the
    shuffle of all events that removes copies."""
    ev = events.where((F.col("event_name") != "paid_media") & F.col("user_pseudo_id").isNotNull()
                      & F.col("ga_session_id").isNotNull())
    # A struct as key: unlike plain columns, one with a null inside matches in a join.
    visit = F.struct(*SESSION_KEY).alias("visit")
    entry = F.struct("created_at", "event_id", "page_location", "source", "medium", "campaign")
    visits = distinct_events(ev, [*SESSION_KEY, "created_at", "page_location", "source", "medium", "campaign"],
                             already_unique).groupBy(visit).agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.min(entry).alias("entry"))
    buys = distinct_events(ev.where(F.col("event_name") == "purchase"),
                           [*SESSION_KEY, "transaction_id", "value", "total_discounts", "shipping_value"], already_unique)
    sales = buys.groupBy(visit, "transaction_id").agg(F.sum(net_revenue()).alias("revenue")) \
        .groupBy("visit").agg(F.count("transaction_id").alias("orders"), F.sum("revenue").alias("revenue"))
    return visits.join(sales, "visit", "left").select(
        "visit.*", "session_start", "session_end", "events", F.col("entry.page_location").alias("landing_page"),
        F.col("entry.source").alias("source"), F.col("entry.medium").alias("medium"),
        F.col("entry.campaign").alias("campaign"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def first_purchases(events: DataFrame, already_unique: bool = False) -> DataFrame:
    """Per (tenant, transaction_id) of 'purchase' rows with a user: the
    earliest row's time and user (smallest event_id on ties)."""
    buys = events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()
                        & F.col("user_pseudo_id").isNotNull())
    buys = distinct_events(buys, ["tenant", "transaction_id", "created_at", "user_pseudo_id"],
                           already_unique)
    first = buys.groupBy("tenant", "transaction_id").agg(
        F.min(F.struct("created_at", "event_id", "user_pseudo_id")).alias("f"))
    return first.select("tenant", "transaction_id", F.col("f.user_pseudo_id").alias("user_pseudo_id"),
                        F.col("f.created_at").alias("first_seen"))


def transaction_sequence(events: DataFrame, already_unique: bool = False) -> DataFrame:
    """Number each buyer's orders 1, 2, ... by first appearance (then
    transaction id) over the whole history, before any date filter."""
    first = first_purchases(events, already_unique)
    numbered = number_within(first, ["tenant", "user_pseudo_id"],
                             [F.col("first_seen").asc(), F.col("transaction_id").asc()],
                             utc_hour_bucket("first_seen"), "transaction_no")
    return numbered.select("tenant", "transaction_id", "user_pseudo_id", "first_seen", "transaction_no")


def cohort_retention(events: DataFrame, already_unique: bool = False) -> DataFrame:
    """Share of each month's first-time buyers who buy again in each later
    month, per store.

    A buyer's cohort is the UTC month of their first order (number 1 in
    ``transaction_sequence``); for every month at or after it, ``buyers`` is
    how many of the cohort placed an order that month.  Built from a
    distinct (store, buyer, month) table and one join on the buyer, so no
    buyer's orders are paired with each other."""
    seq = first_purchases(events, already_unique)
    months = seq.select("tenant", "user_pseudo_id",
                        F.trunc(utc_date("first_seen"), "month").alias("month")).distinct()
    cohorts = months.groupBy("tenant", "user_pseudo_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("tenant", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohorts, ["tenant", "user_pseudo_id"]).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = active.groupBy("tenant", "cohort_month", "months_since").agg(F.count(F.lit(1)).alias("buyers"))
    return counts.join(sizes, ["tenant", "cohort_month"]).select(
        "tenant", F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"), "months_since",
        "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size") * 100.0).alias("retention_rate"))


CHECKOUT_STEPS = ["begin_checkout", "add_shipping_info", "add_payment_info"]


def checkout_drop_off(events: DataFrame, start=None, end=None, already_unique: bool = False) -> DataFrame:
    """Visits that reached each checkout step, and how many of them ended
    without a purchase, per store and the day of the visit's first
    begin_checkout.  A visit is (tenant, user_pseudo_id, ga_session_id);
    rows without either id are skipped.  Only the step and purchase events
    are read and de-duplicated."""
    names = CHECKOUT_STEPS + ["purchase"]
    ev = events.where(date_between("event_date", start, end) & F.col("event_name").isin(*names)
                      & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    ev = distinct_events(ev, [*SESSION_KEY, "event_name", "event_date"], already_unique)
    name = F.col("event_name")
    visits = ev.groupBy(*SESSION_KEY).agg(
        F.min(F.when(name == "begin_checkout", F.col("event_date"))).alias("checkout_date"),
        *[F.max(name == step).alias(step) for step in CHECKOUT_STEPS],
        F.max(name == "purchase").alias("bought"))
    started = visits.where(F.col("checkout_date").isNotNull())
    t = started.groupBy("tenant", "checkout_date").agg(
        *[F.count_if(F.col(step)).cast("bigint").alias(f"{step}_visits") for step in CHECKOUT_STEPS],
        *[F.count_if(F.col(step) & ~F.col("bought")).cast("bigint").alias(f"{step}_no_purchase")
          for step in CHECKOUT_STEPS])
    return t.select("tenant", "checkout_date", *[c for s_ in CHECKOUT_STEPS for c in
                                                 (f"{s_}_visits", f"{s_}_no_purchase")],
                    guarded_ratio("begin_checkout_no_purchase", "begin_checkout_visits", 100.0)
                    .alias("checkout_abandonment_rate"))


def lead_order_pairs(events: DataFrame, already_unique: bool = False) -> DataFrame:
    """Each user's first lead matched to all of that user's orders, the
    input the lead reports read, built from raw events.

    The lead side is the user's earliest 'lead' row (smallest event_id on
    ties) with its traffic source; the order side is every order the user
    placed (first 'purchase' row per transaction, gross value summed over
    the transaction's purchase rows).  A full outer join on (tenant, user)
    keeps leads without orders and orders without a lead.  The lead side has
    one row per user, so the join never pairs orders with each other."""
    leads = events.where((F.col("event_name") == "lead") & F.col("user_pseudo_id").isNotNull())
    leads = distinct_events(leads, ["tenant", "user_pseudo_id", "created_at", "source", "medium", "campaign"],
                            already_unique)
    first_lead = leads.groupBy("tenant", "user_pseudo_id").agg(
        F.min(F.struct("created_at", "event_id", "source", "medium", "campaign")).alias("l"))
    buys = events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()
                        & F.col("user_pseudo_id").isNotNull())
    buys = distinct_events(buys, ["tenant", "transaction_id", "user_pseudo_id", "created_at", "value"],
                           already_unique)
    orders = buys.groupBy("tenant", "transaction_id").agg(
        F.min(F.struct("created_at", "event_id", "user_pseudo_id")).alias("f"), F.sum("value").alias("value"))
    orders = orders.select("tenant", F.col("f.user_pseudo_id").alias("user_pseudo_id"), "transaction_id",
                           F.col("f.created_at").alias("purchase_timestamp"), "value")
    j = first_lead.join(orders, ["tenant", "user_pseudo_id"], "full_outer")
    minutes = F.floor((F.unix_micros("purchase_timestamp") - F.unix_micros(F.col("l.created_at"))) / 60_000_000)
    return j.select(
        "tenant", "user_pseudo_id", F.col("l.created_at").alias("subscribe_timestamp"),
        F.col("l.source").alias("fsm_source"), F.col("l.medium").alias("fsm_medium"),
        F.col("l.campaign").alias("fsm_campaign"), "transaction_id", "purchase_timestamp", "value",
        F.floor(minutes / 1440).cast("bigint").alias("days_between_subscribe_and_purchase"),
        minutes.cast("bigint").alias("minutes_between_subscribe_and_purchase"))


def landing_page_conversion(events: DataFrame, sessions: DataFrame | None = None,
                            already_unique: bool = False) -> DataFrame:
    """Visits, converting visits, orders and net revenue per store and
    landing page (the visit's entry page up to '?'; NULL is its own page),
    from the session table; conversion_rate = converting visits / visits *
    100."""
    sess = sessions if sessions is not None else session_summary(events, already_unique)
    t = sess.groupBy("tenant", text_before("landing_page", "?").alias("landing_page")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("orders") > 0).cast("bigint").alias("converting_visits"),
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").alias("revenue"))
    return t.select("tenant", "landing_page", "visits", "converting_visits", "orders", "revenue",
                    guarded_ratio("converting_visits", "visits", 100.0).alias("conversion_rate"))


def cart_abandonment(events: DataFrame, start=None, end=None, already_unique: bool = False) -> DataFrame:
    """Visits that put something in the cart but did not buy, per store and
    the day of the visit's first add_to_cart: carting sessions, abandoned
    sessions, their share, and the add_to_cart events left behind.  A visit
    is (tenant, user_pseudo_id, ga_session_id); rows without either id are
    skipped; a 'purchase' row anywhere in the visit (within the date range)
    counts as buying."""
    ev = events.where(date_between("event_date", start, end)
                      & F.col("event_name").isin("add_to_cart", "purchase")
                      & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    ev = distinct_events(ev, [*SESSION_KEY, "event_name", "event_date"], already_unique)
    cart = F.col("event_name") == "add_to_cart"
    visits = ev.groupBy(*SESSION_KEY).agg(
        F.count_if(cart).alias("carts"), F.min(F.when(cart, F.col("event_date"))).alias("cart_date"),
        F.max(F.col("event_name") == "purchase").alias("bought"))
    carting = visits.where(F.col("carts") > 0)
    t = carting.groupBy("tenant", "cart_date").agg(
        F.count(F.lit(1)).alias("carting_sessions"),
        F.count_if(~F.col("bought")).cast("bigint").alias("abandoned_sessions"),
        F.coalesce(F.sum(F.when(~F.col("bought"), F.col("carts"))), F.lit(0)).cast("bigint").alias("abandoned_carts"))
    return t.select("tenant", "cart_date", "carting_sessions", "abandoned_sessions",
                    guarded_ratio("abandoned_sessions", "carting_sessions", 100.0).alias("abandonment_rate"),
                    "abandoned_carts")


def _is_direct(source: str = "source"):
    s = F.col(source)
    return s.isNull() | (s == "") | (s == "(direct)")


def order_touch_attribution(events: DataFrame, sessions: DataFrame | None = None,
                            already_unique: bool = False, materialize: bool = True) -> DataFrame:
    """Each order's last non-direct click (else last session), first click
    and first-lead session, from the buyer's sessions that started at or
    before the order.  Ties on session start go to the smallest session id.

    The "latest session at or before the order" is an as-of match done per
    (buyer, hour): a running ``last`` over the hour's sessions and orders in
    time order, combined with the latest session of the buyer's earlier hours
    (a running ``max`` over the small per-hour table).  No order is paired
    with all of its buyer's sessions, and only buyers' sessions are read.

    The buyers' sessions and the orders feed several branches of the plan;
    with ``materialize`` they are checkpointed once (to the shared checkpoint
    folder) instead of being recomputed by each branch."""
    orders = first_purchases(events, already_unique).withColumnRenamed("first_seen", "order_time")
    sess = sessions if sessions is not None else session_summary(events, already_unique)
    if materialize:
        checkpoint_root(events.sparkSession)
        orders = orders.checkpoint()
    buyers = orders.select("tenant", "user_pseudo_id").distinct()
    # Cut to these columns before it is stored, the session table needs minima only; copies of
    # events do not change them, so Spark's optimizer leaves out the shuffle that removes copies.
    sess = sess.select(*SESSION_KEY, "session_start", "source", "medium", "campaign") \
        .join(buyers, ["tenant", "user_pseudo_id"], "left_semi")
    if materialize:
        sess = sess.checkpoint()
    touch = F.struct(F.col("session_start").alias("t"), (-F.col("ga_session_id")).alias("neg_id"),
                     "source", "medium", "campaign")
    s_rows = sess.select("tenant", "user_pseudo_id", utc_hour_bucket("session_start").alias("day"),
                         F.col("session_start").alias("t"), F.lit(0).alias("kind"), "ga_session_id",
                         F.lit(None).cast("string").alias("transaction_id"), touch.alias("touch"),
                         (~_is_direct()).alias("nondirect"))
    o_rows = orders.select("tenant", "user_pseudo_id", utc_hour_bucket("order_time").alias("day"),
                           F.col("order_time").alias("t"), F.lit(1).alias("kind"),
                           F.lit(None).cast("bigint").alias("ga_session_id"), "transaction_id",
                           F.lit(None).cast(touch_type(sess)).alias("touch"),
                           F.lit(False).alias("nondirect"))
    both = s_rows.unionByName(o_rows)
    user_day = ["tenant", "user_pseudo_id", "day"]
    running = (Window.partitionBy(*user_day).orderBy("t", "kind", F.col("ga_session_id").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_day = both.select(
        *user_day, "kind", "transaction_id", F.col("t").alias("order_time"),
        F.last(F.when(F.col("kind") == 0, F.col("touch")), ignorenulls=True).over(running).alias("day_any"),
        F.last(F.when(F.col("nondirect"), F.col("touch")), ignorenulls=True).over(running).alias("day_nd"),
    ).where(F.col("kind") == 1)
    per_day = s_rows.groupBy(*user_day).agg(
        F.max("touch").alias("any_day"), F.max(F.when(F.col("nondirect"), F.col("touch"))).alias("nd_day"))
    days = both.select(*user_day).distinct().join(per_day, user_day, "left")
    earlier = (Window.partitionBy("tenant", "user_pseudo_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = days.select(*user_day, F.max("any_day").over(earlier).alias("carry_any"),
                        F.max("nd_day").over(earlier).alias("carry_nd"))
    last = (in_day.join(carry, user_day, "left")
            .select("tenant", "user_pseudo_id", "transaction_id", "order_time",
                    F.coalesce("day_nd", "carry_nd", "day_any", "carry_any").alias("last")))
    first_session = sess.groupBy("tenant", "user_pseudo_id").agg(
        F.min(F.struct("session_start", "ga_session_id", "source", "medium", "campaign")).alias("first"))
    leads = events.where((F.col("event_name") == "lead") & F.col("user_pseudo_id").isNotNull()) \
        .join(buyers, ["tenant", "user_pseudo_id"], "left_semi") \
        .groupBy("tenant", "user_pseudo_id").agg(
            F.min(F.struct("created_at", "event_id", "ga_session_id")).alias("lead"))
    lead_sessions = sess.select(*SESSION_KEY, F.struct("source", "medium", "campaign").alias("lead_touch"))
    j = (last.join(first_session, ["tenant", "user_pseudo_id"], "left")
         .join(leads, ["tenant", "user_pseudo_id"], "left")
         .withColumn("lead_sid", F.when(F.col("lead.created_at") <= F.col("order_time"),
                                        F.col("lead.ga_session_id")))
         .join(lead_sessions.withColumnRenamed("ga_session_id", "lead_sid"),
               ["tenant", "user_pseudo_id", "lead_sid"], "left"))
    first_ok = F.col("first.session_start") <= F.col("order_time")
    return j.select(
        "tenant", "transaction_id", "user_pseudo_id", "order_time",
        F.col("last.source").alias("last_source"), F.col("last.medium").alias("last_medium"),
        F.col("last.campaign").alias("last_campaign"),
        F.when(first_ok, F.col("first.source")).alias("first_source"),
        F.when(first_ok, F.col("first.medium")).alias("first_medium"),
        F.when(first_ok, F.col("first.campaign")).alias("first_campaign"),
        F.col("lead_touch.source").alias("lead_source"), F.col("lead_touch.medium").alias("lead_medium"),
        F.col("lead_touch.campaign").alias("lead_campaign"))


def touch_type(sessions: DataFrame) -> str:
    fields = {f.name: f.dataType.simpleString() for f in sessions.schema.fields}
    return (f"struct<t:{fields['session_start']},neg_id:bigint,source:{fields['source']},"
            f"medium:{fields['medium']},campaign:{fields['campaign']}>")


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01, already_unique: bool = False) -> DataFrame:
    """Exact events and HyperLogLog++ distinct visitors per tenant and day."""
    ev = distinct_events(events, ["tenant", "event_date", "user_pseudo_id"], already_unique)
    return ev.groupBy("tenant", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_pseudo_id", rsd).alias("visitors"))


def approx_campaign_reach(events: DataFrame, start=None, end=None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users and (user, session) pairs per tenant and
    campaign.  Distinct counts ignore re-delivered copies by themselves, so
    no de-duplication shuffle is needed."""
    ev = events.where(date_between("event_date", start, end) & F.col("campaign").isNotNull()
                      & F.col("user_pseudo_id").isNotNull())
    pair = F.when(F.col("ga_session_id").isNotNull(), F.struct("user_pseudo_id", "ga_session_id"))
    return ev.groupBy("tenant", "campaign").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users"),
        F.approx_count_distinct(pair, rsd).alias("sessions"))


# ---------------------------------------------------------------- jobs

def _events(spark, base_dir):
    return read_dataset(spark, base_dir, "site_events")


def session_summary_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the session table partitioned by tenant and return it."""
    path = target or new_work_dir(spark, "sessions")
    table = session_summary(_events(spark, base_dir))
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant").parquet(path)
    # Reading with the written schema keeps tenant folder names as text.
    return spark.read.schema(table.schema).parquet(path).select(*SESSION_COLUMNS)


def order_touch_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_touch_attribution(_events(spark, base_dir))


def transaction_sequence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_sequence(_events(spark, base_dir))


def cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention(_events(spark, base_dir))


def checkout_drop_off_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return checkout_drop_off(_events(spark, base_dir), start, end)


def lead_order_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lead_order_pairs(_events(spark, base_dir))


def landing_page_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_page_conversion(_events(spark, base_dir))


def cart_abandonment_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return cart_abandonment(_events(spark, base_dir), start, end)


def approx_daily_visitors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_daily_visitors(_events(spark, base_dir))


def approx_campaign_reach_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return approx_campaign_reach(_events(spark, base_dir), start, end)


# ---------------------------------------------------------------- reference SQL

_EV = "(SELECT DISTINCT ON (event_id) * FROM site_events)"

SESSION_SUMMARY_SQL = f"""
SELECT tenant, user_pseudo_id, ga_session_id, min(created_at) AS session_start, max(created_at) AS session_end,
  count(*) AS events, first(page_location ORDER BY created_at, event_id) AS landing_page,
  first(source ORDER BY created_at, event_id) AS source, first(medium ORDER BY created_at, event_id) AS medium,
  first(campaign ORDER BY created_at, event_id) AS campaign,
  count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS orders,
  coalesce(sum(value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0)) FILTER (WHERE event_name = 'purchase'), 0) AS revenue
FROM {_EV}
WHERE event_name <> 'paid_media' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY tenant, user_pseudo_id, ga_session_id
"""

TRANSACTION_SEQUENCE_SQL = f"""
WITH f AS (
  SELECT tenant, transaction_id, first(user_pseudo_id ORDER BY created_at, event_id) AS user_pseudo_id,
    min(created_at) AS first_seen
  FROM {_EV}
  WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND user_pseudo_id IS NOT NULL
  GROUP BY tenant, transaction_id
)
SELECT tenant, transaction_id, user_pseudo_id, first_seen,
  row_number() OVER (PARTITION BY tenant, user_pseudo_id ORDER BY first_seen, transaction_id) AS transaction_no
FROM f
"""

ORDER_TOUCH_ATTRIBUTION_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL}),
o AS (
  SELECT tenant, transaction_id, first(user_pseudo_id ORDER BY created_at, event_id) AS user_pseudo_id,
    min(created_at) AS order_time
  FROM {_EV}
  WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND user_pseudo_id IS NOT NULL
  GROUP BY tenant, transaction_id
),
c AS (
  SELECT o.tenant, o.transaction_id, s.*, (s.source IS NULL OR s.source = '' OR s.source = '(direct)') AS direct
  FROM o JOIN s ON s.tenant = o.tenant AND s.user_pseudo_id = o.user_pseudo_id AND s.session_start <= o.order_time
),
lst AS (
  SELECT DISTINCT ON (tenant, transaction_id) tenant, transaction_id, source, medium, campaign
  FROM c ORDER BY tenant, transaction_id, direct ASC, session_start DESC, ga_session_id ASC
),
fst AS (
  SELECT DISTINCT ON (tenant, transaction_id) tenant, transaction_id, source, medium, campaign
  FROM c ORDER BY tenant, transaction_id, session_start ASC, ga_session_id ASC
),
ld AS (
  SELECT tenant, user_pseudo_id, first(ga_session_id ORDER BY created_at, event_id) AS ga_session_id,
    min(created_at) AS lead_time
  FROM {_EV} WHERE event_name = 'lead' AND user_pseudo_id IS NOT NULL GROUP BY ALL
)
SELECT o.tenant, o.transaction_id, o.user_pseudo_id, o.order_time,
  lst.source AS last_source, lst.medium AS last_medium, lst.campaign AS last_campaign,
  fst.source AS first_source, fst.medium AS first_medium, fst.campaign AS first_campaign,
  ls.source AS lead_source, ls.medium AS lead_medium, ls.campaign AS lead_campaign
FROM o
LEFT JOIN lst USING (tenant, transaction_id)
LEFT JOIN fst USING (tenant, transaction_id)
LEFT JOIN ld ON ld.tenant = o.tenant AND ld.user_pseudo_id = o.user_pseudo_id AND ld.lead_time <= o.order_time
LEFT JOIN s ls ON ls.tenant = o.tenant AND ls.user_pseudo_id = o.user_pseudo_id AND ls.ga_session_id = ld.ga_session_id
"""

# Exact distinct counts; the approximate report must stay within the
# required relative error of these.
APPROX_DAILY_VISITORS_SQL = f"""
SELECT tenant, event_date, count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors
FROM {_EV} GROUP BY tenant, event_date
"""

APPROX_CAMPAIGN_REACH_SQL = """
SELECT tenant, campaign, count(DISTINCT user_pseudo_id) AS users,
  count(DISTINCT (user_pseudo_id, ga_session_id)) FILTER (WHERE ga_session_id IS NOT NULL) AS sessions
FROM site_events WHERE campaign IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY tenant, campaign
"""

COHORT_RETENTION_SQL = f"""
WITH f AS (
  SELECT tenant, transaction_id, first(user_pseudo_id ORDER BY created_at, event_id) AS user_pseudo_id,
    min(created_at) AS first_seen
  FROM {_EV}
  WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND user_pseudo_id IS NOT NULL
  GROUP BY tenant, transaction_id
), m AS (
  SELECT DISTINCT tenant, user_pseudo_id, date_trunc('month', CAST(first_seen AT TIME ZONE 'UTC' AS DATE)) AS month FROM f
), c AS (SELECT tenant, user_pseudo_id, min(month) AS cohort_month FROM m GROUP BY ALL),
s AS (SELECT tenant, cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL),
a AS (
  SELECT m.tenant, c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since
  FROM m JOIN c USING (tenant, user_pseudo_id)
)
SELECT a.tenant, strftime(a.cohort_month, '%Y-%m') AS cohort_month, months_since, s.cohort_size,
  count(*) AS buyers, count(*) / s.cohort_size * 100 AS retention_rate
FROM a JOIN s USING (tenant, cohort_month)
GROUP BY a.tenant, a.cohort_month, months_since, s.cohort_size
"""

CART_ABANDONMENT_SQL = f"""
WITH v AS (
  SELECT tenant, user_pseudo_id, ga_session_id,
    count(*) FILTER (WHERE event_name = 'add_to_cart') AS carts,
    min(event_date) FILTER (WHERE event_name = 'add_to_cart') AS cart_date,
    bool_or(event_name = 'purchase') AS bought
  FROM {_EV}
  WHERE event_name IN ('add_to_cart', 'purchase') AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  GROUP BY ALL
)
SELECT tenant, cart_date, count(*) AS carting_sessions,
  CAST(count(*) FILTER (WHERE NOT bought) AS BIGINT) AS abandoned_sessions,
  count(*) FILTER (WHERE NOT bought) / count(*) * 100 AS abandonment_rate,
  CAST(coalesce(sum(carts) FILTER (WHERE NOT bought), 0) AS BIGINT) AS abandoned_carts
FROM v WHERE carts > 0 GROUP BY tenant, cart_date
"""

LEAD_ORDER_PAIRS_SQL = f"""
WITH l AS (
  SELECT tenant, user_pseudo_id, min(created_at) AS subscribe_timestamp,
    first(source ORDER BY created_at, event_id) AS fsm_source,
    first(medium ORDER BY created_at, event_id) AS fsm_medium,
    first(campaign ORDER BY created_at, event_id) AS fsm_campaign
  FROM {_EV} WHERE event_name = 'lead' AND user_pseudo_id IS NOT NULL GROUP BY ALL
), o AS (
  SELECT tenant, transaction_id, first(user_pseudo_id ORDER BY created_at, event_id) AS user_pseudo_id,
    min(created_at) AS purchase_timestamp, sum(value) AS value
  FROM {_EV} WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND user_pseudo_id IS NOT NULL
  GROUP BY tenant, transaction_id
), j AS (
  SELECT coalesce(l.tenant, o.tenant) AS tenant, coalesce(l.user_pseudo_id, o.user_pseudo_id) AS user_pseudo_id,
    l.subscribe_timestamp, l.fsm_source, l.fsm_medium, l.fsm_campaign, o.transaction_id,
    o.purchase_timestamp, o.value,
    floor((epoch_us(o.purchase_timestamp) - epoch_us(l.subscribe_timestamp)) / 60000000) AS m
  FROM l FULL OUTER JOIN o ON l.tenant = o.tenant AND l.user_pseudo_id = o.user_pseudo_id
)
SELECT tenant, user_pseudo_id, subscribe_timestamp, fsm_source, fsm_medium, fsm_campaign, transaction_id,
  purchase_timestamp, value, CAST(floor(m / 1440) AS BIGINT) AS days_between_subscribe_and_purchase,
  CAST(m AS BIGINT) AS minutes_between_subscribe_and_purchase
FROM j
"""

CHECKOUT_DROP_OFF_SQL = f"""
WITH v AS (
  SELECT tenant, user_pseudo_id, ga_session_id,
    min(event_date) FILTER (WHERE event_name = 'begin_checkout') AS checkout_date,
    bool_or(event_name = 'begin_checkout') AS bc, bool_or(event_name = 'add_shipping_info') AS si,
    bool_or(event_name = 'add_payment_info') AS pi, bool_or(event_name = 'purchase') AS bought
  FROM {_EV}
  WHERE event_name IN ('begin_checkout', 'add_shipping_info', 'add_payment_info', 'purchase')
    AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  GROUP BY ALL
)
SELECT tenant, checkout_date,
  CAST(count(*) FILTER (WHERE bc) AS BIGINT) AS begin_checkout_visits,
  CAST(count(*) FILTER (WHERE bc AND NOT bought) AS BIGINT) AS begin_checkout_no_purchase,
  CAST(count(*) FILTER (WHERE si) AS BIGINT) AS add_shipping_info_visits,
  CAST(count(*) FILTER (WHERE si AND NOT bought) AS BIGINT) AS add_shipping_info_no_purchase,
  CAST(count(*) FILTER (WHERE pi) AS BIGINT) AS add_payment_info_visits,
  CAST(count(*) FILTER (WHERE pi AND NOT bought) AS BIGINT) AS add_payment_info_no_purchase,
  CASE WHEN count(*) FILTER (WHERE bc) > 0
       THEN count(*) FILTER (WHERE bc AND NOT bought) / count(*) FILTER (WHERE bc) * 100 ELSE 0 END
    AS checkout_abandonment_rate
FROM v WHERE checkout_date IS NOT NULL GROUP BY tenant, checkout_date
"""

LANDING_PAGE_CONVERSION_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL})
SELECT tenant, split_part(landing_page, '?', 1) AS landing_page, count(*) AS visits,
  CAST(count(*) FILTER (WHERE orders > 0) AS BIGINT) AS converting_visits, CAST(sum(orders) AS BIGINT) AS orders,
  sum(revenue) AS revenue, count(*) FILTER (WHERE orders > 0) / count(*) * 100 AS conversion_rate
FROM s GROUP BY tenant, split_part(landing_page, '?', 1)
"""
