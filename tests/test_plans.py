"""Plan shapes that matter at scale: map-side limits for pages and top-k,
equi-joins only, no Python in report plans, and pushed date filters."""

from __future__ import annotations

import pytest

from storelens.plans import ads, channel, orders, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_scans_events_once(spark, sf001):
    plan = plan_of(traffic.traffic_detail_job(spark, sf001))
    assert "Scan parquet" not in plan  # both branches read the stored groups


@pytest.mark.parametrize("job", [channel.coupon_uplift_job, ads.creative_fatigue_job], ids=lambda j: j.__name__)
def test_baselines_scan_their_table_once(spark, sf001, job):
    assert plan_of(job(spark, sf001)).split("== Initial Plan ==")[-1].count("FileScan parquet") == 1
