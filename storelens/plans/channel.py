"""Channel performance: spend, traffic, orders and revenue per store, day,
traffic category, platform and place under an attribution model.

Orders are distinct transaction ids, and seven different order counts are
needed (all orders, paid, new customers, four subscription kinds).  Written
as seven ``count(DISTINCT ...)`` Spark would expand every input row eight
times.  Instead the aggregation runs in two stages: first by report keys plus
the purchase's transaction id (one flag per segment), then by the report
keys alone.  Non-purchase rows collapse in the map-side partial aggregate, so
the first shuffle carries roughly one row per key and transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    NO_CATEGORY, NO_COUPON, PAID_STATUSES, SUBSCRIPTION_TYPES, blank_to, date_between, guarded_ratio,
    nan_to_zero, net_revenue, null_to, purchase_event, zero_if_null)
from storelens.operators.dedup import distinct_events
from storelens.sources.tables import read_dataset

CHANNEL_KEYS = ["tenant", "event_date", "traffic_category", "platform", "city", "region", "country"]

_EVENT_COLUMNS = ["event_name", "transaction_id", "transaction_no", "status", "order_type",
                  "value", "total_discounts", "shipping_value", "clicks"]

_SEGMENTS = ["paid", "new"] + [name for name, _ in SUBSCRIPTION_TYPES]


def _order_segments(buy_event: str):
    name = F.col("event_name")
    buy = name == F.lit(buy_event)
    paid = buy & F.col("status").isin(*PAID_STATUSES)
    segments = {"paid": paid, "new": paid & (F.col("transaction_no") == F.lit(1))}
    for out, order_type in SUBSCRIPTION_TYPES:
        segments[out] = buy & (F.col("status") == F.lit("paid")) & (F.col("order_type") == F.lit(order_type))
    return buy, segments


def channel_performance(events: DataFrame, start=None, end=None, model: str = "last_click",
                        paid_revenue_basis: str = "net", already_unique: bool = False) -> DataFrame:
    """Daily channel measures per tenant, event_date, traffic_category,
    platform, city, region and country.

    ``model`` picks the purchase event (last_click, first_click,
    subscription, or an event name).  ``paid_revenue_basis='gross'`` makes
    paid revenue the stored order value instead of net revenue.  NULL and ''
    keys group separately; afterwards a blank category reads 'Sem Categoria',
    other NULL keys read '' and NULL or NaN sums read 0.
    """
    ev = distinct_events(events.where(date_between("event_date", start, end)),
                         CHANNEL_KEYS + _EVENT_COLUMNS, already_unique)
    name = F.col("event_name")
    buy, segments = _order_segments(purchase_event(model))
    net = net_revenue()
    paid_value = F.col("value") if paid_revenue_basis == "gross" else net
    media = name == F.lit("paid_media")

    stage1 = ev.groupBy(*CHANNEL_KEYS, F.when(buy, F.col("transaction_id")).alias("txn")).agg(
        F.sum(F.when(media, F.col("value"))).alias("spend"),
        F.sum(F.when(media, F.col("clicks"))).alias("clicks"),
        F.count_if(name == F.lit("session")).alias("sessions"),
        F.count_if(name == F.lit("add_to_cart")).alias("add_to_carts"),
        F.count_if(name == F.lit("lead")).alias("leads"),
        F.sum(F.when(buy, net)).alias("revenue"),
        *[F.max(cond).alias(f"is_{seg}") for seg, cond in segments.items()],
        *[F.sum(F.when(cond, paid_value if seg == "paid" else net)).alias(f"{seg}_revenue")
          for seg, cond in segments.items()],
    )
    has_txn = F.col("txn").isNotNull()
    stage2 = stage1.groupBy(*CHANNEL_KEYS).agg(
        F.sum("spend").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("sessions").alias("sessions"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("leads").alias("leads"),
        F.count("txn").alias("orders"),
        F.sum("revenue").alias("revenue"),
        *[F.count_if(has_txn & F.col(f"is_{seg}")).alias(f"{seg}_orders") for seg in _SEGMENTS],
        *[F.sum(f"{seg}_revenue").alias(f"{seg}_revenue") for seg in _SEGMENTS],
    )
    out = [
        F.col("tenant"), F.col("event_date"),
        blank_to("traffic_category", NO_CATEGORY).alias("traffic_category"),
        *[null_to(k, "").alias(k) for k in ("platform", "city", "region", "country")],
        nan_to_zero("spend").alias("spend"),
        zero_if_null("clicks").cast("bigint").alias("clicks"),
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("add_to_carts").cast("bigint").alias("add_to_carts"),
        F.col("leads").cast("bigint").alias("leads"),
        F.col("orders").cast("bigint").alias("orders"),
        nan_to_zero("revenue").alias("revenue"),
        F.col("paid_orders").cast("bigint").alias("paid_orders"),
        nan_to_zero("paid_revenue").alias("paid_revenue"),
        F.col("new_orders").cast("bigint").alias("new_customers"),
        nan_to_zero("new_revenue").alias("new_customer_revenue"),
    ]
    for seg, _ in SUBSCRIPTION_TYPES:
        out.append(F.col(f"{seg}_orders").cast("bigint").alias(f"{seg}_orders"))
        out.append(nan_to_zero(f"{seg}_revenue").alias(f"{seg}_revenue"))
    return stage2.select(*out)


def channel_summary(performance: DataFrame) -> DataFrame:
    """Per-tenant totals of ``channel_performance`` rows with ROAS, average
    order value and conversion rate.  Orders are summed over groups, so an
    order present in two groups counts twice.  Nothing is rounded."""
    sub_orders = [f"{seg}_orders" for seg, _ in SUBSCRIPTION_TYPES]
    totals = performance.groupBy("tenant").agg(
        F.sum("spend").alias("spend"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("sessions").alias("sessions"),
        F.sum("leads").alias("leads"),
        *[F.sum(c).alias(c) for c in sub_orders],
    )
    return totals.select(
        "tenant", "spend", "revenue", "orders", "sessions", "leads", *sub_orders,
        sum((F.col(c) for c in sub_orders[1:]), F.col(sub_orders[0])).alias("subscription_orders"),
        guarded_ratio("revenue", "spend").alias("roas"),
        guarded_ratio("revenue", "orders").alias("average_order_value"),
        guarded_ratio("orders", "sessions", 100.0).alias("conversion_rate"),
    )


def attribution_model_comparison(events: DataFrame, start=None, end=None,
                                 already_unique: bool = False) -> DataFrame:
    """Orders and net revenue per tenant and stored traffic category under the
    last-click, first-click and subscription models side by side."""
    models = [("last_click", "purchase"), ("first_click", "fs_purchase"),
              ("subscription", "purchase_subscription")]
    ev = events.where(date_between("event_date", start, end)
                      & F.col("event_name").isin(*[e for _, e in models]))
    ev = distinct_events(ev, ["tenant", "traffic_category", "event_name", "transaction_id",
                              "value", "total_discounts", "shipping_value"], already_unique)
    per_txn = ev.groupBy("tenant", "traffic_category", "event_name", "transaction_id").agg(
        F.sum(net_revenue()).alias("revenue"))
    name = F.col("event_name")
    agg = per_txn.groupBy("tenant", "traffic_category").agg(
        *[F.count_if((name == F.lit(e)) & F.col("transaction_id").isNotNull()).alias(f"orders_{m}")
          for m, e in models],
        *[F.sum(F.when(name == F.lit(e), F.col("revenue"))).alias(f"revenue_{m}") for m, e in models],
    )
    cols = ["tenant", "traffic_category"]
    for m, _ in models:
        cols += [F.col(f"orders_{m}").cast("bigint").alias(f"orders_{m}"),
                 nan_to_zero(f"revenue_{m}").alias(f"revenue_{m}")]
    return agg.select(*cols)


def coupon_performance(events: DataFrame, start=None, end=None,
                       already_unique: bool = False) -> DataFrame:
    """Orders, net revenue, discounts and paid orders per tenant and coupon
    code (trimmed, upper-cased; blank means 'Sem Cupom') for purchases."""
    ev = events.where(date_between("event_date", start, end) & (F.col("event_name") == "purchase"))
    ev = distinct_events(ev, ["tenant", "discount_code", "transaction_id", "status", "value",
                              "total_discounts", "shipping_value"], already_unique)
    coupon = F.upper(F.trim(F.col("discount_code")))
    coupon = F.when(coupon.isNull() | (coupon == ""), F.lit(NO_COUPON)).otherwise(coupon)
    per_txn = ev.groupBy("tenant", coupon.alias("coupon"), "transaction_id").agg(
        F.sum(net_revenue()).alias("revenue"),
        F.sum(F.coalesce("total_discounts", F.lit(0.0))).alias("discounts"),
        F.max(F.col("status").isin(*PAID_STATUSES)).alias("is_paid"),
    )
    has_txn = F.col("transaction_id").isNotNull()
    agg = per_txn.groupBy("tenant", "coupon").agg(
        F.count("transaction_id").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("discounts").alias("discounts"),
        F.count_if(has_txn & F.col("is_paid")).alias("paid_orders"),
    )
    return agg.select("tenant", "coupon", F.col("orders").cast("bigint").alias("orders"),
                      nan_to_zero("revenue").alias("revenue"),
                      nan_to_zero("discounts").alias("discounts"),
                      F.col("paid_orders").cast("bigint").alias("paid_orders"))


def coupon_uplift(coupons: DataFrame) -> DataFrame:
    """Average order value of each coupon beside the store's orders without
    a coupon ('Sem Cupom'), from ``coupon_performance`` rows: uplift =
    (coupon AOV / no-coupon AOV - 1) * 100, NULL without a no-coupon
    baseline.  The baseline is taken in a window over a store's coupons, one
    row each, so the events behind them are read once."""
    rows = coupons.withColumn("average_order_value", guarded_ratio("revenue", "orders"))
    plain = F.col("coupon") == F.lit(NO_COUPON)
    base = F.max(F.when(plain, F.col("average_order_value"))).over(Window.partitionBy("tenant"))
    out = rows.withColumn("baseline_aov", base).where(~plain)
    return out.select("tenant", "coupon", "orders", "revenue", "discounts", "average_order_value",
                      "baseline_aov",
                      F.when(F.col("baseline_aov") > 0,
                             (F.col("average_order_value") / F.col("baseline_aov") - 1.0) * 100.0)
                      .alias("aov_uplift"))


def new_vs_returning_revenue(events: DataFrame, start=None, end=None, model: str = "last_click",
                             already_unique: bool = False) -> DataFrame:
    """Orders and net revenue per store and day from first orders
    (transaction_no 1) beside repeat orders (transaction_no above 1); orders
    without a sequence number are counted apart.  Orders are distinct
    transaction ids per segment, counted in two aggregation stages."""
    buy_event = purchase_event(model)
    ev = events.where(date_between("event_date", start, end) & (F.col("event_name") == F.lit(buy_event)))
    ev = distinct_events(ev, ["tenant", "event_date", "transaction_id", "transaction_no", "value",
                              "total_discounts", "shipping_value"], already_unique)
    no = F.col("transaction_no")
    segment = F.when(no == 1, "first").when(no > 1, "repeat").otherwise("unknown")
    per_txn = ev.groupBy("tenant", "event_date", segment.alias("segment"), "transaction_id").agg(
        F.sum(net_revenue()).alias("revenue"))
    seg = F.col("segment")
    agg = per_txn.groupBy("tenant", "event_date").agg(
        *[F.count(F.when(seg == name, F.col("transaction_id"))).alias(f"{name}_orders")
          for name in ("first", "repeat", "unknown")],
        *[F.sum(F.when(seg == name, F.col("revenue"))).alias(f"{name}_revenue")
          for name in ("first", "repeat", "unknown")])
    out = agg.select("tenant", "event_date", *[c for c in agg.columns if c.endswith("_orders")],
                     *[nan_to_zero(f"{n}_revenue").alias(f"{n}_revenue") for n in ("first", "repeat", "unknown")])
    known = F.col("first_revenue") + F.col("repeat_revenue")
    return out.select(
        "tenant", "event_date", "first_orders", "first_revenue", "repeat_orders", "repeat_revenue",
        "unknown_orders", "unknown_revenue",
        guarded_ratio("repeat_revenue", known, 100.0).alias("repeat_revenue_share"))


def channel_mix_shift(performance: DataFrame) -> DataFrame:
    """Each traffic category's share of a store's weekly sessions and orders
    (weeks start on Monday), with the change in share from the previous week
    the category appeared in.  Shares are percentages; a week with no
    sessions (or orders) gives a 0 share.  The lag runs in a window per store
    and category, whose rows are that category's weeks."""
    weekly = performance.groupBy("tenant", F.date_trunc("week", "event_date").cast("date").alias("week"),
                                 "traffic_category").agg(
        F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
    totals = weekly.groupBy("tenant", "week").agg(F.sum("sessions").alias("week_sessions"),
                                                   F.sum("orders").alias("week_orders"))
    shares = weekly.join(totals, ["tenant", "week"]).select(
        "tenant", "week", "traffic_category", F.col("sessions").cast("bigint").alias("sessions"),
        F.col("orders").cast("bigint").alias("orders"),
        guarded_ratio("sessions", "week_sessions", 100.0).alias("session_share"),
        guarded_ratio("orders", "week_orders", 100.0).alias("order_share"))
    w = Window.partitionBy("tenant", "traffic_category").orderBy("week")
    return shares.select(
        "*", (F.col("session_share") - F.lag("session_share").over(w)).alias("session_share_change"),
        (F.col("order_share") - F.lag("order_share").over(w)).alias("order_share_change"))


# ---------------------------------------------------------------- jobs

def channel_performance_job(spark: SparkSession, base_dir: str, start=None, end=None,
                            model: str = "last_click", paid_revenue_basis: str = "net") -> DataFrame:
    return channel_performance(read_dataset(spark, base_dir, "site_events"), start, end, model,
                               paid_revenue_basis)


def channel_summary_job(spark: SparkSession, base_dir: str, start=None, end=None,
                        model: str = "last_click") -> DataFrame:
    return channel_summary(channel_performance_job(spark, base_dir, start, end, model))


def channel_mix_shift_job(spark: SparkSession, base_dir: str, start=None, end=None,
                          model: str = "last_click") -> DataFrame:
    return channel_mix_shift(channel_performance_job(spark, base_dir, start, end, model))


def coupon_uplift_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return coupon_uplift(coupon_performance_job(spark, base_dir, start, end))


def new_vs_returning_revenue_job(spark: SparkSession, base_dir: str, start=None, end=None,
                                 model: str = "last_click") -> DataFrame:
    return new_vs_returning_revenue(read_dataset(spark, base_dir, "site_events"), start, end, model)


def attribution_model_comparison_job(spark: SparkSession, base_dir: str, start=None,
                                     end=None) -> DataFrame:
    return attribution_model_comparison(read_dataset(spark, base_dir, "site_events"), start, end)


def coupon_performance_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return coupon_performance(read_dataset(spark, base_dir, "site_events"), start, end)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views) that state the
# same results with the default parameters; the tests compare against them.

_DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM site_events)"
_NET = "(value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0))"


def _z(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN 0 ELSE coalesce({x}, 0) END)"


CHANNEL_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT tenant, event_date, traffic_category, platform, city, region, country,
    sum(value) FILTER (WHERE event_name = 'paid_media') AS spend,
    sum(clicks) FILTER (WHERE event_name = 'paid_media') AS clicks,
    count(*) FILTER (WHERE event_name = 'session') AS sessions,
    count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (WHERE event_name = 'lead') AS leads,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS orders,
    sum({_NET}) FILTER (WHERE event_name = 'purchase') AS revenue,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase' AND status IN ('paid', 'authorized')) AS paid_orders,
    sum({_NET}) FILTER (WHERE event_name = 'purchase' AND status IN ('paid', 'authorized')) AS paid_revenue,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase' AND status IN ('paid', 'authorized') AND transaction_no = 1) AS new_customers,
    sum({_NET}) FILTER (WHERE event_name = 'purchase' AND status IN ('paid', 'authorized') AND transaction_no = 1) AS new_customer_revenue,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase' AND status = 'paid' AND order_type = 'first annual subscription') AS first_annual_orders,
    sum({_NET}) FILTER (WHERE event_name = 'purchase' AND status = 'paid' AND order_type = 'first annual subscription') AS first_annual_revenue,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase' AND status = 'paid' AND order_type = 'first montly subscription') AS first_monthly_orders,
    sum({_NET}) FILTER (WHERE event_name = 'purchase' AND status = 'paid' AND order_type = 'first montly subscription') AS first_monthly_revenue,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase' AND status = 'paid' AND order_type = 'recurring annual subscription') AS recurring_annual_orders,
    sum({_NET}) FILTER (WHERE event_name = 'purchase' AND status = 'paid' AND order_type = 'recurring annual subscription') AS recurring_annual_revenue,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase' AND status = 'paid' AND order_type = 'recurring montly subscription') AS recurring_monthly_orders,
    sum({_NET}) FILTER (WHERE event_name = 'purchase' AND status = 'paid' AND order_type = 'recurring montly subscription') AS recurring_monthly_revenue
  FROM {_DISTINCT_EVENTS}
  GROUP BY tenant, event_date, traffic_category, platform, city, region, country
)
SELECT tenant, event_date,
  CASE WHEN traffic_category IS NULL OR traffic_category = '' THEN 'Sem Categoria' ELSE traffic_category END AS traffic_category,
  coalesce(platform, '') AS platform, coalesce(city, '') AS city,
  coalesce(region, '') AS region, coalesce(country, '') AS country,
  {_z('spend')} AS spend, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
  CAST(sessions AS BIGINT) AS sessions, CAST(add_to_carts AS BIGINT) AS add_to_carts,
  CAST(leads AS BIGINT) AS leads, CAST(orders AS BIGINT) AS orders, {_z('revenue')} AS revenue,
  CAST(paid_orders AS BIGINT) AS paid_orders, {_z('paid_revenue')} AS paid_revenue,
  CAST(new_customers AS BIGINT) AS new_customers, {_z('new_customer_revenue')} AS new_customer_revenue,
  CAST(first_annual_orders AS BIGINT) AS first_annual_orders, {_z('first_annual_revenue')} AS first_annual_revenue,
  CAST(first_monthly_orders AS BIGINT) AS first_monthly_orders, {_z('first_monthly_revenue')} AS first_monthly_revenue,
  CAST(recurring_annual_orders AS BIGINT) AS recurring_annual_orders, {_z('recurring_annual_revenue')} AS recurring_annual_revenue,
  CAST(recurring_monthly_orders AS BIGINT) AS recurring_monthly_orders, {_z('recurring_monthly_revenue')} AS recurring_monthly_revenue
FROM g
"""

CHANNEL_SUMMARY_SQL = f"""
WITH p AS ({CHANNEL_PERFORMANCE_SQL}),
t AS (
  SELECT tenant, sum(spend) AS spend, sum(revenue) AS revenue,
    CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(sessions) AS BIGINT) AS sessions,
    CAST(sum(leads) AS BIGINT) AS leads,
    CAST(sum(first_annual_orders) AS BIGINT) AS first_annual_orders,
    CAST(sum(first_monthly_orders) AS BIGINT) AS first_monthly_orders,
    CAST(sum(recurring_annual_orders) AS BIGINT) AS recurring_annual_orders,
    CAST(sum(recurring_monthly_orders) AS BIGINT) AS recurring_monthly_orders
  FROM p GROUP BY tenant
)
SELECT tenant, spend, revenue, orders, sessions, leads, first_annual_orders, first_monthly_orders,
  recurring_annual_orders, recurring_monthly_orders,
  first_annual_orders + first_monthly_orders + recurring_annual_orders + recurring_monthly_orders AS subscription_orders,
  CASE WHEN spend > 0 THEN revenue / spend ELSE 0 END AS roas,
  CASE WHEN orders > 0 THEN revenue / orders ELSE 0 END AS average_order_value,
  CASE WHEN sessions > 0 THEN orders / sessions * 100 ELSE 0 END AS conversion_rate
FROM t
"""

ATTRIBUTION_MODEL_COMPARISON_SQL = f"""
SELECT tenant, traffic_category,
  CAST(count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS orders_last_click,
  {_z("sum(" + _NET + ") FILTER (WHERE event_name = 'purchase')")} AS revenue_last_click,
  CAST(count(DISTINCT transaction_id) FILTER (WHERE event_name = 'fs_purchase') AS BIGINT) AS orders_first_click,
  {_z("sum(" + _NET + ") FILTER (WHERE event_name = 'fs_purchase')")} AS revenue_first_click,
  CAST(count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase_subscription') AS BIGINT) AS orders_subscription,
  {_z("sum(" + _NET + ") FILTER (WHERE event_name = 'purchase_subscription')")} AS revenue_subscription
FROM {_DISTINCT_EVENTS}
WHERE event_name IN ('purchase', 'fs_purchase', 'purchase_subscription')
GROUP BY tenant, traffic_category
"""

COUPON_PERFORMANCE_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN discount_code IS NULL OR trim(discount_code) = '' THEN 'Sem Cupom'
                 ELSE upper(trim(discount_code)) END AS coupon
  FROM {_DISTINCT_EVENTS} WHERE event_name = 'purchase'
)
SELECT tenant, coupon,
  CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders,
  {_z("sum(" + _NET + ")")} AS revenue,
  {_z("sum(coalesce(total_discounts, 0))")} AS discounts,
  CAST(count(DISTINCT transaction_id) FILTER (WHERE status IN ('paid', 'authorized')) AS BIGINT) AS paid_orders
FROM e GROUP BY tenant, coupon
"""

CHANNEL_MIX_SHIFT_SQL = f"""
WITH p AS ({CHANNEL_PERFORMANCE_SQL}),
w AS (
  SELECT tenant, CAST(date_trunc('week', event_date) AS DATE) AS week, traffic_category,
    CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(orders) AS BIGINT) AS orders
  FROM p GROUP BY ALL
), t AS (SELECT tenant, week, sum(sessions) AS ws, sum(orders) AS wo FROM w GROUP BY ALL),
s AS (
  SELECT w.tenant, w.week, w.traffic_category, w.sessions, w.orders,
    CASE WHEN ws > 0 THEN sessions / ws * 100 ELSE 0 END AS session_share,
    CASE WHEN wo > 0 THEN orders / wo * 100 ELSE 0 END AS order_share
  FROM w JOIN t USING (tenant, week)
)
SELECT *, session_share - lag(session_share) OVER (PARTITION BY tenant, traffic_category ORDER BY week) AS session_share_change,
  order_share - lag(order_share) OVER (PARTITION BY tenant, traffic_category ORDER BY week) AS order_share_change
FROM s
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN transaction_no = 1 THEN 'first' WHEN transaction_no > 1 THEN 'repeat' ELSE 'unknown' END AS seg
  FROM {_DISTINCT_EVENTS} WHERE event_name = 'purchase'
), t AS (
  SELECT tenant, event_date,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE seg = 'first') AS BIGINT) AS first_orders,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE seg = 'repeat') AS BIGINT) AS repeat_orders,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE seg = 'unknown') AS BIGINT) AS unknown_orders,
    {_z("sum(" + _NET + ") FILTER (WHERE seg = 'first')")} AS first_revenue,
    {_z("sum(" + _NET + ") FILTER (WHERE seg = 'repeat')")} AS repeat_revenue,
    {_z("sum(" + _NET + ") FILTER (WHERE seg = 'unknown')")} AS unknown_revenue
  FROM e GROUP BY tenant, event_date
)
SELECT tenant, event_date, first_orders, first_revenue, repeat_orders, repeat_revenue, unknown_orders,
  unknown_revenue,
  CASE WHEN first_revenue + repeat_revenue > 0 THEN repeat_revenue / (first_revenue + repeat_revenue) * 100 ELSE 0 END
    AS repeat_revenue_share
FROM t
"""

COUPON_UPLIFT_SQL = f"""
WITH c AS ({COUPON_PERFORMANCE_SQL}),
a AS (SELECT *, CASE WHEN orders > 0 THEN revenue / orders ELSE 0 END AS average_order_value FROM c),
b AS (SELECT tenant, average_order_value AS baseline_aov FROM a WHERE coupon = 'Sem Cupom')
SELECT a.tenant, coupon, orders, revenue, discounts, average_order_value, baseline_aov,
  CASE WHEN baseline_aov > 0 THEN (average_order_value / baseline_aov - 1) * 100 END AS aov_uplift
FROM a LEFT JOIN b ON a.tenant = b.tenant WHERE coupon <> 'Sem Cupom'
"""
