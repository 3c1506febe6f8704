"""Traffic detail: sessions, carts, orders and revenue by day, hour, source,
medium, campaign, landing page, content, coupon and category; its summary;
the stacked variant; top landing pages; and the daily funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import (
    NO_COUPON, NOT_SET, PAID_STATUSES, blank_to, date_between, guarded_ratio, nan_to_zero,
    net_revenue, null_to, purchase_event, round_cents, text_before, utc_date, utc_hour)
from storelens.operators.dedup import distinct_events
from storelens.operators.paging import choose_sort, clamp_page, page_per_group, top_k_per_group
from storelens.session import checkpoint_root
from storelens.sources.tables import read_dataset

TEXT_KEYS = ["source", "medium", "campaign", "page_location", "content", "traffic_category"]
DETAIL_KEYS = ["tenant", "event_date", "hour", "source", "medium", "campaign", "page_location",
               "content", "discount_code", "traffic_category"]
MEASURES = ["sessions", "add_to_carts", "orders", "revenue", "paid_orders", "paid_revenue"]
SORT_CHOICES = ["orders", "revenue", "sessions", "add_to_carts", "event_date", "hour"]
FUNNEL_STEPS = ["view_item", "add_to_cart", "begin_checkout", "add_shipping_info",
                "add_payment_info", "purchase"]


def traffic_groups(events: DataFrame, start=None, end=None, model: str = "last_click",
                   already_unique: bool = False) -> DataFrame:
    """All traffic-detail groups with raw measures, before display labels.

    NULL text keys read '(not set)' (the coupon 'Sem Cupom') before grouping;
    '' stays a separate group until display.  Orders are distinct
    transaction ids, counted in two aggregation stages (no ``Expand``).
    """
    cols = ["tenant", "event_date", "created_at", "event_name", "discount_code", "transaction_id",
            "status", "value", "total_discounts", "shipping_value", *TEXT_KEYS]
    ev = distinct_events(events.where(date_between("event_date", start, end)), cols, already_unique)
    ev = ev.select(
        "tenant", "event_date", utc_hour("created_at").alias("hour"),
        *[null_to(c, NOT_SET).alias(c) for c in ("source", "medium", "campaign", "page_location",
                                                 "content")],
        null_to("discount_code", NO_COUPON).alias("discount_code"),
        null_to("traffic_category", NOT_SET).alias("traffic_category"),
        "event_name", "transaction_id", "status", "value", "total_discounts", "shipping_value")
    name = F.col("event_name")
    buy = name == F.lit(purchase_event(model))
    paid = buy & F.col("status").isin(*PAID_STATUSES)
    net = net_revenue()
    stage1 = ev.groupBy(*DETAIL_KEYS, F.when(buy, F.col("transaction_id")).alias("txn")).agg(
        F.count_if(name == F.lit("session")).alias("sessions"),
        F.count_if(name == F.lit("add_to_cart")).alias("add_to_carts"),
        F.sum(F.when(buy, net)).alias("revenue"),
        F.max(paid).alias("is_paid"),
        F.sum(F.when(paid, net)).alias("paid_revenue"),
    )
    return stage1.groupBy(*DETAIL_KEYS).agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("add_to_carts").cast("bigint").alias("add_to_carts"),
        F.count("txn").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.count_if(F.col("txn").isNotNull() & F.col("is_paid")).cast("bigint").alias("paid_orders"),
        F.sum("paid_revenue").alias("paid_revenue"),
    )


def _display(groups: DataFrame) -> DataFrame:
    """'' keys get the NULL labels and NULL measures read 0 (NaN is kept)."""
    return groups.select(
        "tenant", "event_date", F.coalesce("hour", F.lit(0)).alias("hour"),
        *[blank_to(c, NOT_SET).alias(c) for c in ("source", "medium", "campaign", "page_location",
                                                  "content")],
        blank_to("discount_code", NO_COUPON).alias("discount_code"),
        blank_to("traffic_category", NOT_SET).alias("traffic_category"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("sessions", "add_to_carts", "orders")],
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
        F.coalesce("paid_revenue", F.lit(0.0)).alias("paid_revenue"),
        *[c for c in ("total_rows", "has_more") if c in groups.columns],
    )


def detail_page(groups: DataFrame, sort: str | None = "orders", limit: int | None = 10_000,
                offset: int = 0) -> DataFrame:
    """One page per tenant of already computed traffic groups (see
    ``traffic_groups``), so a stored full report can serve any page."""
    lim, off = clamp_page(limit, offset, 10_000, 50_000)
    key = choose_sort(sort, SORT_CHOICES, "orders")
    ties = ["orders", "revenue", "sessions", "add_to_carts", "paid_orders", "paid_revenue",
            "event_date", "hour"]
    order = [F.col(key).desc()] + [F.col(c).desc() for c in ties] + [
        F.col(c).asc() for c in ("source", "medium", "campaign", "traffic_category",
                                  "page_location", "content", "discount_code")]
    return _display(page_per_group(groups, ["tenant"], order, lim, off))


def groups_summary(groups: DataFrame) -> DataFrame:
    """Per-tenant totals and rates over already computed traffic groups."""
    shown = _display(groups)
    t = shown.groupBy("tenant").agg(*[F.sum(c).alias(c) for c in MEASURES])
    return t.select(
        "tenant",
        *[F.col(c).cast("bigint").alias(c) for c in ("sessions", "add_to_carts", "orders")],
        round_cents("revenue").alias("revenue"),
        F.col("paid_orders").cast("bigint").alias("paid_orders"),
        round_cents("paid_revenue").alias("paid_revenue"),
        round_cents(guarded_ratio("orders", "sessions", 100.0)).alias("conversion_rate"),
        round_cents(guarded_ratio("add_to_carts", "sessions", 100.0)).alias("add_to_cart_rate"),
        round_cents(guarded_ratio("orders", "add_to_carts", 100.0)).alias("checkout_rate"),
        round_cents(guarded_ratio("revenue", "orders")).alias("average_order_value"),
        round_cents(guarded_ratio("paid_revenue", "paid_orders")).alias("paid_average_order_value"),
    )


def traffic_detail(events: DataFrame, start=None, end=None, model: str = "last_click",
                   sort: str | None = "orders", limit: int | None = 10_000, offset: int = 0,
                   already_unique: bool = False) -> DataFrame:
    """One page per tenant of traffic groups, sorted by ``sort`` (orders,
    revenue, sessions, add_to_carts, event_date or hour; anything else means
    orders) and then by every measure and key, with ``total_rows`` and an
    exact ``has_more``.  The limit defaults to 10,000 and is capped at 50,000.

    The groups are stored once, so the page and the row counts share one scan."""
    checkpoint_root(events.sparkSession)
    return detail_page(traffic_groups(events, start, end, model, already_unique).checkpoint(), sort, limit, offset)


def traffic_summary(events: DataFrame, start=None, end=None, model: str = "last_click",
                    already_unique: bool = False) -> DataFrame:
    """Per-tenant totals over all traffic groups with conversion, cart and
    checkout rates and order averages, rounded half up to cents."""
    return groups_summary(traffic_groups(events, start, end, model, already_unique))


def traffic_detail_stacked(events: DataFrame, start=None, end=None, model: str = "last_click",
                           already_unique: bool = False) -> DataFrame:
    """Session, cart and purchase aggregates as separate rows ('kind') over
    the traffic-detail keys; only the coupon gets a default label.  Revenue
    is value + shipping_value (discounts ignored).  One scan, one aggregation:
    the kind is a grouping key instead of three scans stacked with a union."""
    cols = ["tenant", "event_date", "created_at", "event_name", "discount_code", "transaction_id",
            "value", "shipping_value", *TEXT_KEYS]
    ev = distinct_events(events.where(date_between("event_date", start, end)), cols, already_unique)
    name = F.col("event_name")
    buy_event = purchase_event(model)
    kind = (F.when(name == F.lit("session"), F.lit("session"))
            .when(name == F.lit("add_to_cart"), F.lit("add_to_cart"))
            .when(name == F.lit(buy_event), F.lit("purchase")))
    keyed = ev.select(
        kind.alias("kind"), "tenant", "event_date", utc_hour("created_at").alias("hour"),
        "source", "medium", "campaign", "page_location", "content",
        null_to("discount_code", NO_COUPON).alias("discount_code"), "traffic_category",
        "transaction_id", (F.col("value") + F.col("shipping_value")).alias("gross"),
    ).where(F.col("kind").isNotNull())
    keys = ["kind", *DETAIL_KEYS]
    is_buy = F.col("kind") == F.lit("purchase")
    stage1 = keyed.groupBy(*keys, F.when(is_buy, F.col("transaction_id")).alias("txn")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross").alias("gross"))
    agg = stage1.groupBy(*keys).agg(F.sum("n").alias("n"), F.count("txn").alias("orders"),
                                    F.sum("gross").alias("gross"))
    kind_c = F.col("kind")
    return agg.select(
        *keys,
        F.when(kind_c == "session", F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("sessions"),
        F.when(kind_c == "add_to_cart", F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("add_to_carts"),
        F.when(is_buy, F.col("orders")).otherwise(F.lit(0)).cast("bigint").alias("orders"),
        F.when(is_buy, F.col("gross")).otherwise(F.lit(0.0)).alias("revenue"),
    )


def top_landing_pages(events: DataFrame, start=None, end=None, k: int = 10,
                      already_unique: bool = False) -> DataFrame:
    """The ``k`` landing pages (URL before '?') with most sessions per tenant,
    with carts, purchase orders and net revenue."""
    cols = ["tenant", "page_location", "event_name", "transaction_id", "value", "total_discounts",
            "shipping_value"]
    ev = events.where(date_between("event_date", start, end)
                      & F.col("event_name").isin("session", "add_to_cart", "purchase"))
    ev = distinct_events(ev, cols, already_unique)
    name = F.col("event_name")
    buy = name == F.lit("purchase")
    page = text_before("page_location", "?").alias("page")
    stage1 = ev.groupBy("tenant", page, F.when(buy, F.col("transaction_id")).alias("txn")).agg(
        F.count_if(name == F.lit("session")).alias("sessions"),
        F.count_if(name == F.lit("add_to_cart")).alias("add_to_carts"),
        F.sum(F.when(buy, net_revenue())).alias("revenue"))
    per_page = stage1.groupBy("tenant", "page").agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("add_to_carts").cast("bigint").alias("add_to_carts"),
        F.count("txn").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    ).where(F.col("sessions") > 0)
    ranked = top_k_per_group(per_page, ["tenant"], [F.col("sessions").desc(), F.col("orders").desc(),
                                                   F.col("page").asc_nulls_first()], k)
    return ranked.select("tenant", F.col("rank").cast("int").alias("rank"), "page", "sessions",
                         "add_to_carts", "orders", "revenue")


def hourly_conversion_profile(events: DataFrame, start=None, end=None, model: str = "last_click",
                              already_unique: bool = False) -> DataFrame:
    """Sessions, orders and conversion rate per store, weekday (1 = Sunday)
    and hour of day, both of ``created_at`` in UTC, for scheduling campaigns.
    Orders are distinct transaction ids of the model's purchase rows,
    counted in two aggregation stages."""
    buy_event = purchase_event(model)
    ev = events.where(date_between("event_date", start, end)
                      & F.col("event_name").isin("session", buy_event))
    ev = distinct_events(ev, ["tenant", "created_at", "event_name", "transaction_id"], already_unique)
    buy = F.col("event_name") == F.lit(buy_event)
    keyed = ev.select("tenant", F.dayofweek(utc_date("created_at")).alias("weekday"),
                      utc_hour("created_at").alias("hour"), "event_name",
                      F.when(buy, F.col("transaction_id")).alias("txn"))
    stage1 = keyed.groupBy("tenant", "weekday", "hour", "txn").agg(
        F.count_if(F.col("event_name") == "session").alias("sessions"))
    t = stage1.groupBy("tenant", "weekday", "hour").agg(
        F.sum("sessions").cast("bigint").alias("sessions"), F.count("txn").alias("orders"))
    return t.select("tenant", "weekday", "hour", "sessions", "orders",
                    guarded_ratio("orders", "sessions", 100.0).alias("conversion_rate"))


def daily_funnel(events: DataFrame, start=None, end=None, already_unique: bool = False) -> DataFrame:
    """Counts of the six funnel steps per tenant and day (exact event names)."""
    ev = distinct_events(events.where(date_between("event_date", start, end)),
                         ["tenant", "event_date", "event_name"], already_unique)
    name = F.col("event_name")
    return ev.groupBy("tenant", "event_date").agg(
        *[F.count_if(name == F.lit(step)).cast("bigint").alias(step) for step in FUNNEL_STEPS])


FUNNEL_RATES = [("view_to_cart_rate", "view_item", "add_to_cart"),
                ("view_to_checkout_rate", "view_item", "begin_checkout"),
                ("view_to_purchase_rate", "view_item", "purchase"),
                ("cart_to_checkout_rate", "add_to_cart", "begin_checkout"),
                ("cart_to_purchase_rate", "add_to_cart", "purchase"),
                ("checkout_to_purchase_rate", "begin_checkout", "purchase")]


def funnel_summary(daily: DataFrame) -> DataFrame:
    """Per-tenant step totals with six step-to-step rates (NULL when the
    earlier step total is 0; rates can exceed 100)."""
    t = daily.groupBy("tenant").agg(*[F.sum(s).cast("bigint").alias(s) for s in FUNNEL_STEPS])
    return t.select("tenant", *FUNNEL_STEPS, *[
        guarded_ratio(later, earlier, 100.0, None).alias(name) for name, earlier, later in FUNNEL_RATES])


# ---------------------------------------------------------------- jobs

def traffic_detail_job(spark: SparkSession, base_dir: str, start=None, end=None,
                       model: str = "last_click", sort: str = "orders", limit: int = 10_000,
                       offset: int = 0) -> DataFrame:
    return traffic_detail(read_dataset(spark, base_dir, "site_events"), start, end, model, sort,
                          limit, offset)


def traffic_summary_job(spark: SparkSession, base_dir: str, start=None, end=None,
                        model: str = "last_click") -> DataFrame:
    return traffic_summary(read_dataset(spark, base_dir, "site_events"), start, end, model)


def traffic_detail_stacked_job(spark: SparkSession, base_dir: str, start=None, end=None,
                               model: str = "last_click") -> DataFrame:
    return traffic_detail_stacked(read_dataset(spark, base_dir, "site_events"), start, end, model)


def top_landing_pages_job(spark: SparkSession, base_dir: str, start=None, end=None,
                          k: int = 10) -> DataFrame:
    return top_landing_pages(read_dataset(spark, base_dir, "site_events"), start, end, k)


def hourly_conversion_profile_job(spark: SparkSession, base_dir: str, start=None, end=None,
                                  model: str = "last_click") -> DataFrame:
    return hourly_conversion_profile(read_dataset(spark, base_dir, "site_events"), start, end, model)


def daily_funnel_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return daily_funnel(read_dataset(spark, base_dir, "site_events"), start, end)


def funnel_summary_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return funnel_summary(daily_funnel_job(spark, base_dir, start, end))


# ---------------------------------------------------------------- reference SQL

_EV = "(SELECT DISTINCT ON (event_id) * FROM site_events)"
_NET = "(value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0))"

_TRAFFIC_GROUPS_SQL = f"""
  SELECT tenant, event_date, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
    coalesce(source, '(not set)') AS source, coalesce(medium, '(not set)') AS medium,
    coalesce(campaign, '(not set)') AS campaign, coalesce(page_location, '(not set)') AS page_location,
    coalesce(content, '(not set)') AS content, coalesce(discount_code, 'Sem Cupom') AS discount_code,
    coalesce(traffic_category, '(not set)') AS traffic_category,
    count(*) FILTER (WHERE event_name = 'session') AS sessions,
    count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS orders,
    sum({_NET}) FILTER (WHERE event_name = 'purchase') AS revenue,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase' AND status IN ('paid', 'authorized')) AS paid_orders,
    sum({_NET}) FILTER (WHERE event_name = 'purchase' AND status IN ('paid', 'authorized')) AS paid_revenue
  FROM {_EV}
  GROUP BY ALL
"""


def _label(c: str, label: str) -> str:
    return f"CASE WHEN {c} = '' THEN '{label}' ELSE {c} END AS {c}"


TRAFFIC_DETAIL_SQL = f"""
WITH g AS ({_TRAFFIC_GROUPS_SQL}),
n AS (
  SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY
      orders DESC NULLS LAST, orders DESC NULLS LAST, revenue DESC NULLS LAST,
      sessions DESC NULLS LAST, add_to_carts DESC NULLS LAST, paid_orders DESC NULLS LAST,
      paid_revenue DESC NULLS LAST, event_date DESC NULLS LAST, hour DESC NULLS LAST,
      source ASC NULLS FIRST, medium ASC NULLS FIRST, campaign ASC NULLS FIRST,
      traffic_category ASC NULLS FIRST, page_location ASC NULLS FIRST, content ASC NULLS FIRST,
      discount_code ASC NULLS FIRST) AS pos,
    count(*) OVER (PARTITION BY tenant) AS total_rows
  FROM g
)
SELECT tenant, event_date, hour,
  {_label('source', '(not set)')}, {_label('medium', '(not set)')}, {_label('campaign', '(not set)')},
  {_label('page_location', '(not set)')}, {_label('content', '(not set)')},
  {_label('discount_code', 'Sem Cupom')}, {_label('traffic_category', '(not set)')},
  CAST(sessions AS BIGINT) AS sessions, CAST(add_to_carts AS BIGINT) AS add_to_carts,
  CAST(orders AS BIGINT) AS orders, coalesce(revenue, 0) AS revenue,
  CAST(paid_orders AS BIGINT) AS paid_orders, coalesce(paid_revenue, 0) AS paid_revenue,
  CAST(total_rows AS BIGINT) AS total_rows, total_rows > 10000 AS has_more
FROM n WHERE pos <= 10000
"""

TRAFFIC_SUMMARY_SQL = f"""
WITH g AS ({_TRAFFIC_GROUPS_SQL}),
t AS (
  SELECT tenant, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(add_to_carts) AS BIGINT) AS add_to_carts,
    CAST(sum(orders) AS BIGINT) AS orders, sum(coalesce(revenue, 0)) AS revenue,
    CAST(sum(paid_orders) AS BIGINT) AS paid_orders, sum(coalesce(paid_revenue, 0)) AS paid_revenue
  FROM g GROUP BY tenant
)
SELECT tenant, sessions, add_to_carts, orders, round(revenue, 2) AS revenue, paid_orders,
  round(paid_revenue, 2) AS paid_revenue,
  round(CASE WHEN sessions > 0 THEN orders / sessions * 100 ELSE 0 END, 2) AS conversion_rate,
  round(CASE WHEN sessions > 0 THEN add_to_carts / sessions * 100 ELSE 0 END, 2) AS add_to_cart_rate,
  round(CASE WHEN add_to_carts > 0 THEN orders / add_to_carts * 100 ELSE 0 END, 2) AS checkout_rate,
  round(CASE WHEN orders > 0 THEN revenue / orders ELSE 0 END, 2) AS average_order_value,
  round(CASE WHEN paid_orders > 0 THEN paid_revenue / paid_orders ELSE 0 END, 2) AS paid_average_order_value
FROM t
"""

TRAFFIC_DETAIL_STACKED_SQL = f"""
WITH e AS (
  SELECT *, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
    coalesce(discount_code, 'Sem Cupom') AS coupon
  FROM {_EV}
)
SELECT 'session' AS kind, tenant, event_date, hour, source, medium, campaign, page_location, content,
  coupon AS discount_code, traffic_category, CAST(count(*) AS BIGINT) AS sessions,
  CAST(0 AS BIGINT) AS add_to_carts, CAST(0 AS BIGINT) AS orders, CAST(0 AS DOUBLE) AS revenue
FROM e WHERE event_name = 'session'
GROUP BY tenant, event_date, hour, source, medium, campaign, page_location, content, coupon, traffic_category
UNION ALL
SELECT 'add_to_cart', tenant, event_date, hour, source, medium, campaign, page_location, content,
  coupon, traffic_category, 0, CAST(count(*) AS BIGINT), 0, 0
FROM e WHERE event_name = 'add_to_cart'
GROUP BY tenant, event_date, hour, source, medium, campaign, page_location, content, coupon, traffic_category
UNION ALL
SELECT 'purchase', tenant, event_date, hour, source, medium, campaign, page_location, content,
  coupon, traffic_category, 0, 0, CAST(count(DISTINCT transaction_id) AS BIGINT),
  sum(value + shipping_value)
FROM e WHERE event_name = 'purchase'
GROUP BY tenant, event_date, hour, source, medium, campaign, page_location, content, coupon, traffic_category
"""

TOP_LANDING_PAGES_SQL = f"""
WITH e AS (SELECT *, split_part(page_location, '?', 1) AS page FROM {_EV}),
p AS (
  SELECT tenant, page,
    CAST(count(*) FILTER (WHERE event_name = 'session') AS BIGINT) AS sessions,
    CAST(count(*) FILTER (WHERE event_name = 'add_to_cart') AS BIGINT) AS add_to_carts,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS orders,
    coalesce(sum({_NET}) FILTER (WHERE event_name = 'purchase'), 0) AS revenue
  FROM e GROUP BY tenant, page
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY sessions DESC, orders DESC,
                                page ASC NULLS FIRST) AS rank
  FROM p WHERE sessions > 0
)
SELECT tenant, CAST(rank AS INTEGER) AS rank, page, sessions, add_to_carts, orders, revenue
FROM r WHERE rank <= 10
"""

DAILY_FUNNEL_SQL = f"""
SELECT tenant, event_date,
  CAST(count(*) FILTER (WHERE event_name = 'view_item') AS BIGINT) AS view_item,
  CAST(count(*) FILTER (WHERE event_name = 'add_to_cart') AS BIGINT) AS add_to_cart,
  CAST(count(*) FILTER (WHERE event_name = 'begin_checkout') AS BIGINT) AS begin_checkout,
  CAST(count(*) FILTER (WHERE event_name = 'add_shipping_info') AS BIGINT) AS add_shipping_info,
  CAST(count(*) FILTER (WHERE event_name = 'add_payment_info') AS BIGINT) AS add_payment_info,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchase
FROM {_EV} GROUP BY tenant, event_date
"""

FUNNEL_SUMMARY_SQL = f"""
WITH d AS ({DAILY_FUNNEL_SQL}),
t AS (
  SELECT tenant, CAST(sum(view_item) AS BIGINT) AS view_item, CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
    CAST(sum(begin_checkout) AS BIGINT) AS begin_checkout,
    CAST(sum(add_shipping_info) AS BIGINT) AS add_shipping_info,
    CAST(sum(add_payment_info) AS BIGINT) AS add_payment_info, CAST(sum(purchase) AS BIGINT) AS purchase
  FROM d GROUP BY tenant
)
SELECT *,
  CASE WHEN view_item > 0 THEN add_to_cart / view_item * 100 END AS view_to_cart_rate,
  CASE WHEN view_item > 0 THEN begin_checkout / view_item * 100 END AS view_to_checkout_rate,
  CASE WHEN view_item > 0 THEN purchase / view_item * 100 END AS view_to_purchase_rate,
  CASE WHEN add_to_cart > 0 THEN begin_checkout / add_to_cart * 100 END AS cart_to_checkout_rate,
  CASE WHEN add_to_cart > 0 THEN purchase / add_to_cart * 100 END AS cart_to_purchase_rate,
  CASE WHEN begin_checkout > 0 THEN purchase / begin_checkout * 100 END AS checkout_to_purchase_rate
FROM t
"""

HOURLY_CONVERSION_PROFILE_SQL = f"""
WITH e AS (
  SELECT tenant, CAST(dayofweek(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) + 1 AS INTEGER) AS weekday,
    CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, event_name, transaction_id
  FROM {_EV} WHERE event_name IN ('session', 'purchase')
), t AS (
  SELECT tenant, weekday, hour, CAST(count(*) FILTER (WHERE event_name = 'session') AS BIGINT) AS sessions,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS orders
  FROM e GROUP BY ALL
)
SELECT *, CASE WHEN sessions > 0 THEN orders / sessions * 100 ELSE 0 END AS conversion_rate FROM t
"""
