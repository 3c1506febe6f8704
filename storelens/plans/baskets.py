"""Product reports over carts and orders: products left in the cart, products
bought together, and orders compared across the tables that record them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import instant_on_dates, nan_to_zero
from storelens.operators.dedup import distinct_events
from storelens.plans.orders import current_orders
from storelens.session import checkpoint_root
from storelens.sources.tables import read_dataset

VISIT = ["tenant", "user_pseudo_id", "ga_session_id"]


def in_visit():
    """The row names its user and session."""
    return F.col("tenant").isNotNull() & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()


def product_cart_abandonment(cart_items: DataFrame, purchase_items: DataFrame, start=None, end=None) -> DataFrame:
    """Carts that held each product, how many of them were not bought, and the
    quantity and value left behind.

    A cart is one visit's lines of one product, counted as bought when the same
    visit has a purchased line of that product on any date.  Re-delivered cart
    lines count once.  ``start`` and ``end`` bound the cart lines' UTC date."""
    cart = [*VISIT, "item_id"]
    lines = cart_items.where(in_visit() & instant_on_dates("event_timestamp", start, end)).select(
        "event_id", "line_no", *cart, "event_timestamp", "item_name", "quantity", "item_price").distinct()
    name = F.struct((-F.unix_micros("event_timestamp")).alias("t"), F.col("item_name").alias("n"))
    carts = lines.groupBy(*cart).agg(
        F.min(name).alias("name"), F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("item_price")).alias("value"))
    bought = purchase_items.where(in_visit()).select(*cart).distinct().withColumn("bought", F.lit(True))
    left = F.col("bought").isNull()
    t = carts.join(bought, cart, "left").groupBy("tenant", "item_id").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("carts"),
        F.count_if(left).cast("bigint").alias("abandoned_carts"),
        F.coalesce(F.sum(F.when(left, F.col("quantity"))), F.lit(0)).alias("abandoned_quantity"),
        F.coalesce(F.sum(F.when(left, F.col("value"))), F.lit(0.0)).alias("abandoned_value"))
    return t.select("tenant", "item_id", F.col("name.n").alias("item_name"), "carts", "abandoned_carts",
                    (F.col("abandoned_carts") / F.col("carts") * 100.0).alias("abandonment_rate"),
                    "abandoned_quantity", "abandoned_value")


def items_bought_together(purchase_items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the confidence of each
    direction and the lift over chance.

    An order holds each of its products once, whatever the repeats and
    quantities.  The distinct (order, product) table feeds the pairs and all
    three counts, so it is checkpointed once; an order is joined with itself on
    its full key, which spreads a store's orders over all tasks."""
    checkpoint_root(purchase_items.sparkSession)
    lines = purchase_items.where(F.col("transaction_id").isNotNull()) \
        .select("tenant", "transaction_id", "item_id").distinct().checkpoint()
    pairs = (lines.withColumnRenamed("item_id", "item_a")
             .join(lines.withColumnRenamed("item_id", "item_b"), ["tenant", "transaction_id"])
             .where(F.col("item_a") < F.col("item_b"))
             .groupBy("tenant", "item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = lines.groupBy("tenant", "item_id").agg(F.count(F.lit(1)).alias("n"))
    stores = lines.select("tenant", "transaction_id").distinct() \
        .groupBy("tenant").agg(F.count(F.lit(1)).alias("all_orders"))
    both = F.col("orders_together")
    return (pairs.join(sold.toDF("tenant", "item_a", "orders_a"), ["tenant", "item_a"])
            .join(sold.toDF("tenant", "item_b", "orders_b"), ["tenant", "item_b"])
            .join(stores, "tenant")
            .select("tenant", "item_a", "item_b", "orders_together", "orders_a", "orders_b",
                    (both / F.col("orders_a")).alias("confidence_a_b"),
                    (both / F.col("orders_b")).alias("confidence_b_a"),
                    (both / F.col("orders_a") * F.col("all_orders") / F.col("orders_b")).alias("lift")))


def order_reconciliation(current: DataFrame, events: DataFrame, purchase_items: DataFrame,
                         already_unique: bool = False) -> DataFrame:
    """Each order as the order table, the tracked purchase events and the
    purchased item lines record it, with the gap between tracked and ordered
    value.

    Every input is first summed per order; the three are then stacked and
    grouped once instead of being joined twice.  NULL and NaN values count 0 in
    the sums; a sum is NULL only when its input lacks the order."""
    key = ["tenant", "transaction_id"]
    known = F.col("transaction_id").isNotNull()
    tracked = distinct_events(events.where(known & (F.col("event_name") == "purchase")), [*key, "value"],
                              already_unique)
    empty = F.lit(None).cast("double")
    stacked = (
        current.where(known).select(*key, F.lit(0).alias("side"), F.col("value").alias("ordered"),
                                    empty.alias("tracked"), empty.alias("lines"))
        .unionByName(tracked.select(*key, F.lit(1).alias("side"), empty.alias("ordered"),
                                    nan_to_zero("value").alias("tracked"), empty.alias("lines")))
        .unionByName(purchase_items.where(known).distinct().select(
            *key, F.lit(2).alias("side"), empty.alias("ordered"), empty.alias("tracked"),
            nan_to_zero("item_revenue").alias("lines"))))
    side = F.col("side")
    t = stacked.groupBy(*key).agg(
        F.max(side == 0).alias("in_orders"), F.max(side == 1).alias("in_events"), F.max(side == 2).alias("in_items"),
        F.max("ordered").alias("order_value"), F.count_if(side == 1).cast("bigint").alias("event_rows"),
        F.sum("tracked").alias("event_value"), F.sum("lines").alias("items_value"))
    return t.select(*key, "in_orders", "in_events", "in_items", "order_value", "event_rows", "event_value",
                    "items_value", (F.col("event_value") - F.col("order_value")).alias("value_gap"))


# ---------------------------------------------------------------- jobs

def product_cart_abandonment_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return product_cart_abandonment(read_dataset(spark, base_dir, "cart_items"),
                                    read_dataset(spark, base_dir, "purchase_items"), start, end)


def items_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return items_bought_together(read_dataset(spark, base_dir, "purchase_items"))


def order_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_reconciliation(current_orders(read_dataset(spark, base_dir, "order_touches")),
                                read_dataset(spark, base_dir, "site_events"),
                                read_dataset(spark, base_dir, "purchase_items"))


# ---------------------------------------------------------------- reference SQL

PRODUCT_CART_ABANDONMENT_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (event_id, line_no) * FROM cart_items
  WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM purchase_items p WHERE p.tenant = l.tenant AND p.item_id = l.item_id
    AND p.user_pseudo_id = l.user_pseudo_id AND p.ga_session_id = l.ga_session_id) AS bought
  FROM lines l)
SELECT tenant, item_id, first(item_name ORDER BY event_timestamp DESC, item_name) AS item_name,
  count(DISTINCT (user_pseudo_id, ga_session_id)) AS carts,
  count(DISTINCT (user_pseudo_id, ga_session_id)) FILTER (WHERE NOT bought) AS abandoned_carts,
  abandoned_carts / carts * 100 AS abandonment_rate,
  CAST(coalesce(sum(quantity) FILTER (WHERE NOT bought), 0) AS BIGINT) AS abandoned_quantity,
  coalesce(sum(quantity * item_price) FILTER (WHERE NOT bought), 0) AS abandoned_value
FROM marked GROUP BY tenant, item_id
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT tenant, transaction_id, item_id FROM purchase_items WHERE transaction_id IS NOT NULL),
sold AS (SELECT tenant, item_id, count(*) AS n FROM baskets GROUP BY ALL),
stores AS (SELECT tenant, count(DISTINCT transaction_id) AS n FROM baskets GROUP BY ALL),
pairs AS (
  SELECT a.tenant, a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b USING (tenant, transaction_id) WHERE a.item_id < b.item_id GROUP BY ALL)
SELECT p.tenant, item_a, item_b, orders_together, a.n AS orders_a, b.n AS orders_b,
  orders_together / a.n AS confidence_a_b, orders_together / b.n AS confidence_b_a,
  orders_together * s.n / (a.n * b.n) AS lift
FROM pairs p JOIN sold a ON a.tenant = p.tenant AND a.item_id = item_a
JOIN sold b ON b.tenant = p.tenant AND b.item_id = item_b JOIN stores s ON s.tenant = p.tenant
"""

ORDER_RECONCILIATION_SQL = """
WITH o AS (
  SELECT DISTINCT ON (transaction_id) tenant, transaction_id, value FROM order_touches
  WHERE transaction_id IS NOT NULL ORDER BY transaction_id, updated_at DESC),
e AS (
  SELECT tenant, transaction_id, count(*) AS n, sum(CASE WHEN isnan(value) THEN 0 ELSE coalesce(value, 0) END) AS v
  FROM (SELECT DISTINCT ON (event_id) * FROM site_events)
  WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY ALL),
i AS (
  SELECT tenant, transaction_id, sum(CASE WHEN isnan(item_revenue) THEN 0 ELSE coalesce(item_revenue, 0) END) AS v
  FROM (SELECT DISTINCT * FROM purchase_items) WHERE transaction_id IS NOT NULL GROUP BY ALL)
SELECT tenant, transaction_id, o.tenant IS NOT NULL AS in_orders, e.tenant IS NOT NULL AS in_events,
  i.tenant IS NOT NULL AS in_items, o.value AS order_value, coalesce(e.n, 0) AS event_rows, e.v AS event_value,
  i.v AS items_value, e.v - o.value AS value_gap
FROM o FULL JOIN e USING (tenant, transaction_id) FULL JOIN i USING (tenant, transaction_id)
"""
