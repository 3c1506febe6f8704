"""Channel performance on hand-worked rows, and the shape of its plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storelens.plans.channel import channel_performance, channel_summary
from storelens.plans.traffic import traffic_groups
from storelens.sources.schemas import DDL

D = dt.date(2025, 9, 1)
T = dt.datetime(2025, 9, 1, 12, 0, tzinfo=dt.timezone.utc)
NAN = float("nan")


def ev(eid, name, cat="X", txn=None, no=None, status=None, otype=None, value=None, disc=None, ship=None,
       clicks=None):
    return (eid, "a", D, T, T, name, "u1", 1, cat, "web", "c", "r", "BR", "s", "m", "k", "ct", "p", None,
            txn, no, status, otype, value, disc, ship, clicks)


def rows():
    return [
        ev(1, "paid_media", value=100.0, clicks=10),
        ev(2, "session"), ev(2, "session"), ev(3, "session"),
        ev(4, "add_to_cart"), ev(5, "lead"), ev(6, "Session"),
        ev(7, "purchase", txn="T1", no=1, status="paid", value=50.0, disc=5.0, ship=10.0),
        ev(8, "purchase", txn="T1", no=1, status="paid", value=50.0),
        ev(9, "purchase", status="pending", value=20.0),
        ev(10, "purchase", txn="T4", no=3, status="paid", otype="first montly subscription", value=30.0),
        ev(11, "fs_purchase", txn="T3", status="paid", value=999.0),
        ev(12, "purchase", cat=None, txn="T2", no=2, status="authorized", value=NAN),
        ev(13, "purchase", cat="", txn="T5", status="refunded", value=7.0),
    ]


def frame(spark):
    return spark.createDataFrame(rows(), DDL["site_events"])


def test_hand_worked_groups(spark):
    got = {(r.traffic_category, r.revenue): r for r in channel_performance(frame(spark)).collect()}
    x = next(r for r in got.values() if r.traffic_category == "X")
    assert (x.spend, x.clicks, x.sessions, x.add_to_carts, x.leads) == (100.0, 10, 2, 1, 1)
    # Repeated T1 rows count once as an order but each adds revenue; a
    # purchase without an id adds revenue and no order.
    assert (x.orders, x.revenue) == (2, 155.0)
    assert (x.paid_orders, x.paid_revenue) == (2, 135.0)
    assert (x.new_customers, x.new_customer_revenue) == (1, 105.0)
    assert (x.first_monthly_orders, x.first_monthly_revenue) == (1, 30.0)
    assert (x.first_annual_orders, x.recurring_monthly_orders) == (0, 0)
    blank = [r for r in got.values() if r.traffic_category == "Sem Categoria"]
    # NULL and '' categories are separate groups with the same label.
    assert len(blank) == 2
    nan_group = next(r for r in blank if r.orders == 1 and r.paid_orders == 1)
    assert nan_group.revenue == 0.0 and nan_group.paid_revenue == 0.0


def test_models_pick_their_event(spark):
    first = channel_performance(frame(spark), model="first_click").where("traffic_category = 'X'").first()
    assert (first.orders, first.revenue) == (1, 999.0)
    gross = channel_performance(frame(spark), paid_revenue_basis="gross").where("traffic_category = 'X'").first()
    assert gross.paid_revenue == 130.0


def test_summary_ratios_and_empty_input(spark):
    s = channel_summary(channel_performance(frame(spark))).first()
    assert s.orders == 4 and s.spend == 100.0
    assert s.roas == s.revenue / 100.0 and s.conversion_rate == 4 / 2 * 100
    empty = channel_summary(channel_performance(frame(spark).where(F.lit(False))))
    assert empty.count() == 0


def test_plan_has_no_expand_or_python_and_pushes_dates(spark, sf001):
    from storelens.sources.tables import read_dataset
    events = read_dataset(spark, sf001, "site_events")
    for df in (channel_performance(events, "2025-10-01", "2025-10-31"),
               traffic_groups(events, "2025-10-01", "2025-10-31")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Expand" not in plan
        assert "EvalPython" not in plan
        assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date" in plan
        assert "ReadSchema" in plan and "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_repartitioning_changes_nothing(spark, odd_dir):
    from storelens.sources.tables import read_dataset
    from tests.compare import assert_same_rows, spark_rows
    events = read_dataset(spark, odd_dir, "site_events")
    base = spark_rows(channel_performance(events))[1]
    shuffled = spark_rows(channel_performance(events.repartition(13, "user_pseudo_id")))[1]
    assert_same_rows(base, shuffled, "repartitioned")


def test_two_stage_equals_direct_distinct_form(spark, odd_dir):
    from storelens.functions.expressions import PAID_STATUSES, net_revenue
    from storelens.plans.channel import CHANNEL_KEYS
    from storelens.sources.tables import read_dataset
    events = read_dataset(spark, odd_dir, "site_events").dropDuplicates(["event_id"])
    buy = F.col("event_name") == "purchase"
    paid = buy & F.col("status").isin(*PAID_STATUSES)
    direct = events.groupBy(*CHANNEL_KEYS).agg(
        F.count_distinct(F.when(buy, F.col("transaction_id"))).alias("orders"),
        F.count_distinct(F.when(paid, F.col("transaction_id"))).alias("paid_orders"),
        F.count_distinct(F.when(paid & (F.col("transaction_no") == 1), F.col("transaction_id"))).alias("new"),
        F.sum(F.when(buy, net_revenue())).alias("revenue"))
    want = {tuple(r[:7]): (r.orders, r.paid_orders, r.new) for r in direct.collect()}
    got = channel_performance(read_dataset(spark, odd_dir, "site_events"))
    # Labels merge NULL and '' keys in the output, so compare on the raw keys'
    # totals per tenant and day instead.
    per_day_got = {}
    for r in got.collect():
        k = (r.tenant, r.event_date)
        a = per_day_got.get(k, (0, 0, 0))
        per_day_got[k] = (a[0] + r.orders, a[1] + r.paid_orders, a[2] + r.new_customers)
    per_day_want = {}
    for k, v in want.items():
        day = (k[0], k[1])
        a = per_day_want.get(day, (0, 0, 0))
        per_day_want[day] = (a[0] + v[0], a[1] + v[1], a[2] + v[2])
    assert per_day_got == per_day_want
