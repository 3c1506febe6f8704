"""Dataset scans, optional columns and stored reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.plans import ads, purchases, refresh
from storelens.sources.daily import DailyReport
from storelens.sources.materialize import materialize_report, report_key
from storelens.sources.tables import optional_columns, read_dataset
from tests.compare import assert_same_rows, spark_rows


def test_missing_dataset_is_an_error(spark, sf001):
    with pytest.raises(Exception):
        read_dataset(spark, sf001, "no_such_dataset").count()


def test_tenant_scan_reads_one_store(spark, sf001):
    one = read_dataset(spark, sf001, "site_events", tenant="bambu_home")
    assert {r.tenant for r in one.select("tenant").distinct().collect()} == {"bambu_home"}


def test_optional_columns_typed_when_absent_and_cast_when_present(spark):
    df = spark.createDataFrame([("a", "3")], "item_id string, clicks_week_1 string")
    out = optional_columns(df, {"clicks_week_1": "bigint", "benchmark_week_1": "double"})
    types = dict(out.dtypes)
    assert types["clicks_week_1"] == "bigint" and types["benchmark_week_1"] == "double"
    row = out.first()
    assert row.clicks_week_1 == 3 and row.benchmark_week_1 is None


def test_product_trend_keeps_present_optional_columns(spark, sf001):
    trend = purchases.item_weekly_trend(read_dataset(spark, sf001, "purchase_items")) \
        .withColumn("clicks_week_4", F.lit(7))
    page = purchases.product_trend(trend, sort="clicks_week_4", limit=5)
    assert {r.clicks_week_4 for r in page.collect()} == {7}
    assert dict(page.dtypes)["size_score_week_1"] == "double"


def test_stored_report_reused_until_stale_or_forced(spark, sf001, scratch):
    builds = []

    def build():
        builds.append(1)
        return spark.createDataFrame([(len(builds),)], "n int")

    now = dt.datetime(2025, 12, 1, 12, tzinfo=dt.timezone.utc)
    age = dt.timedelta(hours=4)
    first, rebuilt = materialize_report(spark, "r", {"a": 1}, build, scratch, age, now=now)
    assert rebuilt and first.first().n == 1
    again, rebuilt = materialize_report(spark, "r", {"a": 1}, build, scratch, age, now=now + dt.timedelta(hours=1))
    assert not rebuilt and again.first().n == 1
    stale, rebuilt = materialize_report(spark, "r", {"a": 1}, build, scratch, age, now=now + dt.timedelta(hours=5))
    assert rebuilt and stale.first().n == 2
    forced, rebuilt = materialize_report(spark, "r", {"a": 1}, build, scratch, age, force=True,
                                         now=now + dt.timedelta(hours=5))
    assert rebuilt and forced.first().n == 3
    assert report_key("campaigns", {"a": 1}) != report_key("creatives", {"a": 1})


def test_stored_traffic_report_serves_pages(spark, sf001, scratch):
    groups, built = refresh.stored_traffic_groups(spark, sf001, scratch)
    assert built
    again, built = refresh.stored_traffic_groups(spark, sf001, scratch)
    assert not built and again.count() == groups.count()
    assert os.path.isdir(scratch)


@pytest.mark.parametrize("name", sorted(refresh.DAILY_REPORTS))
def test_new_events_rebuild_their_days_only(spark, sf0001, scratch, name):
    events = read_dataset(spark, sf0001, "site_events")
    late = F.col("loaded_at") >= F.lit(dt.datetime(2025, 11, 28, tzinfo=dt.timezone.utc))
    refresh.current_daily_report(spark, events.where(~late), name, scratch)
    report, rebuilt = refresh.current_daily_report(spark, events, name, scratch)
    assert rebuilt == sorted({r[0].isoformat() for r in events.where(late).select("event_date").distinct().collect()})
    assert 0 < len(rebuilt) < events.select("event_date").distinct().count()
    assert_same_rows(spark_rows(refresh.DAILY_REPORTS[name](events))[1], spark_rows(report)[1], name)
    assert refresh.current_daily_report(spark, events, name, scratch)[1] == []


def test_daily_report_after_failures_removals_and_merges(spark, scratch):
    """Made-up rows: two days and one row without a day."""
    rows = spark.sql("""SELECT * FROM VALUES (date'2025-01-01', 1, timestamp'2025-01-05'), (date'2025-01-02', 2, timestamp'2025-01-05'),
                        (NULL, 4, timestamp'2025-01-05') AS t(event_date, v, loaded_at)""")

    def build(df):
        return df.groupBy("event_date").agg(F.sum("v").alias("v"))

    def fail(df):
        raise RuntimeError("stopped")

    def values(result):
        return {str(r.event_date): r.v for r in result[0].collect()}, result[1]

    stored = DailyReport(spark, scratch, build, most_parts=1)
    assert values(stored.refresh(rows.limit(0))) == ({}, [])
    assert values(stored.refresh(rows)) == ({"2025-01-01": 1, "2025-01-02": 2, "None": 4}, ["", "2025-01-01", "2025-01-02"])
    more = rows.union(rows.where("v = 2"))
    with pytest.raises(RuntimeError):
        DailyReport(spark, scratch, fail).refresh(more)
    assert values(stored.refresh(more)) == ({"2025-01-01": 1, "2025-01-02": 4, "None": 4}, ["2025-01-02"])
    assert values(stored.refresh(more.where("v <> 1"))) == ({"2025-01-02": 4, "None": 4}, [])
    assert values(stored.refresh(more)) == ({"2025-01-01": 1, "2025-01-02": 4, "None": 4}, ["2025-01-01"])


def test_ad_reports_read_the_table_once(spark, odd_dir):
    current = ads.current_ad_results(read_dataset(spark, odd_dir, "ad_daily"))
    for name, report in ads.ad_reports(current, "2025-10-01", "2025-11-15").items():
        alone = getattr(ads, name)(current, "2025-10-01", "2025-11-15")
        assert report.columns == alone.columns
        assert_same_rows(spark_rows(report)[1], spark_rows(alone)[1], name, abs_tol=0.0101)
