"""Attribution, budgets, late events, cart recovery, experiment tests and stored
reports on small rows made up for the tests, or against a plain calculation."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.plans import catalog, growth, live
from storelens.plans.refresh import stored_report
from storelens.plans.sessions import session_summary
from storelens.sources import restate
from storelens.sources.materialize import ReportStore
from storelens.sources.store import path_exists
from storelens.sources.tables import read_dataset
from storelens.streaming import jobs
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows

UTC = dt.timezone.utc


def chance(moves: Counter, banned: str | None = None) -> float:
    """Chance to reach 'won' from 'start' when entering ``banned`` loses."""
    states = sorted({s for s, _ in moves})
    a, b = np.eye(len(states)), np.zeros(len(states))
    out = Counter()
    for (s, _), n in moves.items():
        out[s] += n
    for (s, t), n in moves.items():
        if t == "won":
            b[states.index(s)] += n / out[s]
        elif t not in ("lost", banned):
            a[states.index(s), states.index(t)] -= n / out[s]
    return float(np.linalg.solve(a, b)[states.index("start")])


def test_attribution_equals_chain_without_each_channel(spark, odd_dir):
    visits = session_summary(read_dataset(spark, odd_dir, "site_events")).collect()
    users, moves, seen = defaultdict(list), defaultdict(Counter), defaultdict(list)
    for v in visits:
        users[v.tenant, v.user_pseudo_id].append(v)
    for (tenant, _), rows in users.items():
        state, journey = "start", set()
        for v in sorted(rows, key=lambda v: (v.session_start, v.ga_session_id)):
            name = "c:" + (v.source or "(not set)")
            moves[tenant][state, name] += 1
            journey.add(name)
            state = name
            if v.orders:
                moves[tenant][name, "won"] += 1
                seen[tenant].append((journey, True))
                state, journey = "start", set()
        if journey:
            moves[tenant][state, "lost"] += 1
            seen[tenant].append((journey, False))
    want = []
    for tenant, counts in moves.items():
        if not any(won for _, won in seen[tenant]):
            continue
        mine = [v for v in visits if v.tenant == tenant]
        orders = sum(v.orders for v in mine)
        revenue = sum(0 if math.isnan(v.revenue) else v.revenue for v in mine)
        effect = {c: 1 - chance(counts, c) / chance(counts) for s, c in counts if c.startswith("c:")}
        total = sum(effect.values())
        for c, e in effect.items():
            journeys = [won for names, won in seen[tenant] if c in names]
            want.append((tenant, c[2:], len(journeys), sum(journeys), e, orders * e / total, revenue * e / total))
    got = growth.data_driven_attribution_job(spark, odd_dir)
    assert_same_rows(spark_rows(got)[1], want, "attribution")


def ad_rows(spark, campaigns, days=28):
    rows = [("meta_ads", "shop", name, dt.date(2025, 10, 1) + dt.timedelta(days=d), 50.0 + 10 * d,
             scale * (50.0 + 10 * d) ** 0.5) for name, scale in campaigns for d in range(days)]
    return spark.createDataFrame(rows, "platform string, tenant string, campaign_name string, date date, "
                                       "cost double, revenue double")


def test_budget_follows_learned_response(spark):
    rows = growth.budget_allocation(ad_rows(spark, [("a", 10.0), ("b", 20.0), ("none", 0.0)]), 900.0, trial_days=0).collect()
    got = {r.campaign_name: r for r in rows}
    assert got["a"].elasticity == pytest.approx(0.5)
    # With elasticity 1/2 the best split is in proportion to the squared scales.
    assert [got[c].proposed_budget for c in ("a", "b", "none")] == pytest.approx([180.0, 720.0, 0.0])
    assert sum(r.expected_revenue for r in rows) > sum(r.revenue_at_present_split for r in rows)
    assert growth.budget_allocation(ad_rows(spark, [])).count() == 0


def test_late_events_in_any_order_give_one_table(spark, odd_dir, scratch):
    events = read_dataset(spark, odd_dir, "site_events")
    restate.restate_days(events, f"{scratch}/whole")
    parts = [events.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) == n) for n in (2, 0, 1)]
    for part in parts:
        restate.restate_days(part, f"{scratch}/parts")
    whole = spark_rows(restate.daily_results(spark, f"{scratch}/whole"))[1]
    assert_same_rows(spark_rows(restate.daily_results(spark, f"{scratch}/parts"))[1], whole, "parts")
    assert restate.restate_days(parts[0], f"{scratch}/parts").count() == 0
    assert_same_rows(spark_rows(restate.daily_results(spark, f"{scratch}/parts"))[1], whole, "repeated load")
    assert restate.restate_days(events.limit(0), f"{scratch}/none").count() == 0


def test_cart_recovery_ignores_arrival_order_and_restarts(spark, odd_dir, scratch):
    for name in ("cart_items", "purchase_items"):
        # Written latest first, so that every batch corrects earlier ones.
        read_dataset(spark, odd_dir, name).repartitionByRange(4, F.col("event_timestamp").desc()) \
            .write.parquet(f"{scratch}/{name}")
    paths = (f"{scratch}/cart_items", f"{scratch}/purchase_items", f"{scratch}/work")
    live_list = jobs.stream_cart_recovery(spark, *paths, max_files_per_trigger=1, available_now=False)
    while not live_list.query.recentProgress:
        live_list.query.awaitTermination(1)
    live_list.stop()
    final = jobs.stream_cart_recovery(spark, *paths, max_files_per_trigger=1)
    assert len(os.listdir(f"{scratch}/work/checkpoint/commits")) > 2
    assert_matches_sql(final, odd_dir, live.STREAM_CART_RECOVERY_SQL, "cart recovery")


def test_experiment_counts_and_probability(spark, odd_dir):
    got = catalog.experiment_significance_job(spark, odd_dir)
    assert_matches_sql(got.drop("p_value", "significant"), odd_dir, catalog.EXPERIMENT_COUNTS_SQL, "experiments")
    # Made-up sessions: 30 of 200 convert in the control, 52 of 200 in the variant.
    rows = [("shop", "e", arm, dt.date(2025, 10, 1), f"{arm}{i}", 1, int(i < wins))
            for arm, wins in (("control", 30), ("b", 52)) for i in range(200)]
    one = catalog.experiment_significance(spark.createDataFrame(
        rows, "tenant string, experiment_id string, experiment_variant string, event_date date, "
              "user_pseudo_id string, ga_session_id bigint, transactions bigint")).first()
    z = 0.11 / math.sqrt(0.205 * 0.795 * 0.01)
    assert one.z_score == pytest.approx(z) and one.p_value == pytest.approx(math.erfc(z / math.sqrt(2)))
    assert one.significant and one.uplift_percent == pytest.approx(220 / 3)


def test_store_serves_fresh_reports_and_removes_its_expired_ones(spark, odd_dir, scratch):
    day = dt.datetime(2025, 12, 1, tzinfo=UTC)
    other = ReportStore(spark, scratch)
    stored_report(other, odd_dir, "daily_funnel", end="2025-10-01", now=day)
    store = ReportStore(spark, scratch)
    first = stored_report(store, odd_dir, "daily_funnel", now=day)
    again = stored_report(store, odd_dir, "daily_funnel", now=day + dt.timedelta(minutes=30))
    assert first.inputFiles() == again.inputFiles()
    stored_report(store, odd_dir, "campaign_results", now=day)
    gone = {r.report: r for r in store.remove_expired(day + dt.timedelta(hours=2)).collect()}
    assert {name: r.removed for name, r in gone.items()} == {"daily_funnel": True, "campaign_results": False}
    assert not path_exists(spark, gone["daily_funnel"].path) and path_exists(spark, gone["campaign_results"].path)
    kept = other.remove_expired(day).collect()
    assert len(kept) == 1 and not kept[0].removed and path_exists(spark, kept[0].path)


def test_stopped_restatement_is_made_up_for(spark, odd_dir, scratch, monkeypatch):
    events = read_dataset(spark, odd_dir, "site_events").where("event_id % 20 = 0")
    first, second, third = (events.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) == n) for n in range(3))
    restate.restate_days(first, f"{scratch}/stopped")
    finish = restate._bring_up_to_date
    calls = []

    def stopped(facts, results):
        calls.append(1)
        if len(calls) == 2:   # the facts are committed, their results are not
            raise RuntimeError("stopped")
        finish(facts, results)
    monkeypatch.setattr(restate, "_bring_up_to_date", stopped)
    with pytest.raises(RuntimeError):
        restate.restate_days(second, f"{scratch}/stopped")
    monkeypatch.setattr(restate, "_bring_up_to_date", finish)
    restate.restate_days(third, f"{scratch}/stopped")   # another load follows, not the stopped one
    restate.restate_days(events, f"{scratch}/whole")
    assert_same_rows(spark_rows(restate.daily_results(spark, f"{scratch}/stopped"))[1],
                     spark_rows(restate.daily_results(spark, f"{scratch}/whole"))[1], "after a stop")
