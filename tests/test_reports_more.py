"""Reports without a reference statement: approximate counts against exact
ones, paging laws, identity clusters against union-find, and the forecast
and propensity scores against plain pandas versions of their rules."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storelens.plans import forecast, sessions, traffic
from storelens.sources.tables import read_dataset
from tests.compare import duck


def within(approx: int, exact: int, rel: float) -> bool:
    return abs(approx - exact) <= rel * max(exact, 1)


def test_approx_counts_within_bounds(spark, sf001):
    got = {(r.tenant, r.event_date): (r.events, r.visitors)
           for r in sessions.approx_daily_visitors_job(spark, sf001).collect()}
    exact = dict(((t, d), (e, v)) for t, d, e, v in duck(sf001).sql(sessions.APPROX_DAILY_VISITORS_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(got[k][0] == exact[k][0] for k in got)
    close = [within(got[k][1], exact[k][1], 0.05) for k in got]
    assert sum(close) >= 0.95 * len(close)
    assert all(within(got[k][1], exact[k][1], 0.15) for k in got)
    reach = {(r.tenant, r.campaign): (r.users, r.sessions)
             for r in sessions.approx_campaign_reach_job(spark, sf001).collect()}
    ex = {(t, c): (u, s) for t, c, u, s in duck(sf001).sql(sessions.APPROX_CAMPAIGN_REACH_SQL).fetchall()}
    assert set(reach) == set(ex)
    for i in (0, 1):
        ok = [within(reach[k][i], ex[k][i], 0.05) for k in reach]
        assert sum(ok) >= 0.95 * len(ok)
        assert all(within(reach[k][i], ex[k][i], 0.15) for k in reach)


def test_traffic_pages_concatenate_to_all_groups(spark, odd_dir):
    events = read_dataset(spark, odd_dir, "site_events").where(
        F.col("tenant").isin("bambu_home", "vento_sul", "aurora_moda"))
    whole = traffic.traffic_detail(events, limit=50_000).cache()
    biggest = whole.agg(F.max("total_rows")).first()[0]
    size = 250
    seen = []
    for off in range(0, biggest, size):
        page = traffic.traffic_detail(events, limit=size, offset=off).collect()
        assert all(r.has_more == (r.total_rows > off + size) for r in page)
        seen += page
    def key(r):
        return str(tuple(v for k, v in r.asDict().items() if k != "has_more"))
    assert sorted(map(key, seen)) == sorted(map(key, whole.collect()))


def test_revenue_forecast_matches_pandas(spark, sf001):
    got = forecast.revenue_forecast_job(spark, sf001).toPandas()
    con = duck(sf001)
    daily = con.sql("""
        SELECT tenant, event_date, sum(CASE WHEN isnan(r) THEN 0 ELSE coalesce(r, 0) END) AS revenue FROM (
          SELECT tenant, event_date, value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0) AS r
          FROM (SELECT DISTINCT ON (event_id) * FROM site_events) WHERE event_name = 'purchase')
        GROUP BY ALL""").df()
    last = con.sql("SELECT max(event_date) FROM site_events").fetchall()[0][0]
    tenants = con.sql("SELECT tenant, min(event_date) FROM site_events GROUP BY tenant").fetchall()
    hist = pd.DataFrame([(t, first + dt.timedelta(days=i)) for t, first in tenants for i in range((last - first).days + 1)],
                        columns=["tenant", "event_date"])
    daily["event_date"] = pd.to_datetime(daily.event_date).dt.date
    hist = hist.merge(daily, on=["tenant", "event_date"], how="left").fillna({"revenue": 0.0})
    hist["wd"] = [d.isoweekday() % 7 + 1 for d in hist.event_date]
    stats = hist.groupby(["tenant", "wd"]).revenue.agg(["mean", "std"]).reset_index()
    assert len(got) == len(tenants) * 28
    for r in got.itertuples():
        s = stats[(stats.tenant == r.tenant) & (stats.wd == r.weekday)].iloc[0]
        assert abs(r.forecast_revenue - s["mean"]) < 1e-6
        assert abs(r.upper_revenue - (s["mean"] + 1.96 * s["std"])) < 1e-6
        assert r.forecast_date.isoweekday() % 7 + 1 == r.weekday


def test_propensity_matches_pandas(spark, sf001):
    got = {(r.tenant, r.email): r.propensity for r in forecast.lead_purchase_propensity_job(spark, sf001).collect()}
    df = pq.read_table(f"{sf001}/lead_orders.parquet").to_pandas()

    def norm(x):
        if x is None or pd.isna(x):
            return None
        y = re.sub(r"^\s+|\s+$", "", x).lower()
        return y or None
    df["email_id"] = df.email.map(norm)
    df = df[df.email_id.notna()]
    df["src"] = df.fsm_source.map(norm).fillna("(not set)")
    df["med"] = df.fsm_medium.map(norm).fillna("(not set)")
    df["bought"] = df.transaction_id.notna() & (df.transaction_id != "")
    leads_rows = []
    for (t, e), g in df.groupby(["tenant", "email_id"]):
        subs = g[g.subscribe_timestamp.notna()].sort_values(["subscribe_timestamp", "src", "med"])
        if subs.empty:
            continue
        f = subs.iloc[0]
        leads_rows.append((t, e, f.subscribe_timestamp, f.src, f.med, bool(g.bought.any())))
    L = pd.DataFrame(leads_rows, columns=["tenant", "email", "first", "src", "med", "bought"])
    cutoff = df.subscribe_timestamp.max() - pd.Timedelta(days=30)
    train = L[L["first"] <= cutoff]
    store = train.groupby("tenant").bought.agg(lambda b: (b.sum() + 1) / (len(b) + 2)).to_dict()
    seg = train.groupby(["tenant", "src", "med"]).bought.agg(["sum", "count"]).to_dict("index")
    for r in L[~L.bought].itertuples():
        base = store.get(r.tenant, 0.5)
        s = seg.get((r.tenant, r.src, r.med))
        want = base if s is None else (s["sum"] + 10 * base) / (s["count"] + 10)
        assert abs(got[(r.tenant, r.email)] - want) < 1e-9
    assert len(got) == int((~L.bought).sum())


def test_goal_pacing_adds_forecast_to_month_to_date(spark, sf001):
    as_of = dt.date(2025, 11, 12)
    got = {r.tenant: r for r in forecast.goal_pacing_job(spark, sf001, as_of).collect()}
    con = duck(sf001)
    mtd = dict(con.sql("""
        SELECT tenant, sum(CASE WHEN isnan(r) THEN 0 ELSE coalesce(r, 0) END) FROM (
          SELECT tenant, event_date, value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0) AS r
          FROM (SELECT DISTINCT ON (event_id) * FROM site_events)
          WHERE event_name = 'purchase' AND status IN ('paid', 'authorized')
            AND event_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-12')
        GROUP BY tenant""").fetchall())
    rest = {r.tenant: r.total for r in forecast.revenue_forecast(
        read_dataset(spark, sf001, "site_events"), as_of, 18, paid_only=True)
        .groupBy("tenant").agg(F.sum("forecast_revenue").alias("total")).collect()}
    assert got
    for tenant, row in got.items():
        assert row.days_elapsed == 12 and row.days_in_month == 30 and row.month == "2025-11"
        assert abs(row.mtd_paid_revenue - mtd.get(tenant, 0.0)) < 1e-6
        assert abs(row.projected_paid_revenue - row.mtd_paid_revenue - rest[tenant]) < 1e-6
        if row.revenue_goal:
            assert abs(row.projected_attainment - row.projected_paid_revenue / row.revenue_goal * 100) < 1e-9


def test_item_trend_counts_match_reference(spark, odd_dir):
    from storelens.plans import purchases
    from tests.compare import assert_same_rows, duck_rows, spark_rows
    cols = ["tenant", "item_id", "item_name", "purchases_week_1", "purchases_week_2", "purchases_week_3",
            "purchases_week_4", "percent_change_w1_w2", "percent_change_w2_w3", "percent_change_w3_w4"]
    trend = purchases.item_weekly_trend(read_dataset(spark, odd_dir, "purchase_items"))
    _, got = spark_rows(trend.select(*cols))
    _, want = duck_rows(duck(odd_dir), purchases.ITEM_WEEKLY_TREND_COUNTS_SQL)
    assert_same_rows(got, want, "trend")
    labels = {r.trend_status for r in trend.collect()}
    assert labels <= {"new", "stopped", "rising", "falling", "stable"}


def test_attributed_orders_without_limit_returns_every_order(spark, sf001):
    from storelens.plans import orders
    current = orders.current_orders(read_dataset(spark, sf001, "order_touches"))
    everything = orders.attributed_orders(current, limit=None)
    assert everything.count() == current.count()
    assert everything.where("has_more").count() == 0


def test_revenue_today_in_business_zone(spark):
    import datetime as dt
    from storelens.plans import orders
    # Made-up orders: 02:00 UTC on Dec 1 is still Nov 30 in Sao Paulo (UTC-3).
    rows = [("t1", "a", dt.datetime(2025, 12, 1, 2, 0, tzinfo=dt.timezone.utc), 10.0),
            ("t2", "a", dt.datetime(2025, 11, 30, 12, 0, tzinfo=dt.timezone.utc), 5.0)]
    df = spark.createDataFrame(rows, "transaction_id string, tenant string, created_at timestamp, value double")
    as_of = dt.datetime(2025, 12, 1, 1, 0, tzinfo=dt.timezone.utc)
    stored = orders.revenue_today(df, as_of).first()
    converted = orders.revenue_today(df, as_of, convert_rows=True).first()
    assert stored.business_date == dt.date(2025, 11, 30)
    assert stored.revenue == 5.0 and converted.revenue == 15.0
