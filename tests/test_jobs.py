"""The job registry and its text-parameter runner."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from storelens.jobs import JOBS, _parse, run_job
from storelens.plans.refresh import EVENT_REPORTS, daily_report_refresh, stored_report, unique_events
from storelens.sources.materialize import ReportStore
from storelens.sources.tables import read_dataset
from tests.compare import assert_same_rows, spark_rows

PAGED = {name for name, job in JOBS.items() if "limit" in inspect.signature(job).parameters}


def test_every_job_takes_spark_and_base_dir():
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "base_dir"], name
        assert all(p.default is not inspect.Parameter.empty
                   for p in list(inspect.signature(fn).parameters.values())[2:]), name


def test_parse_text_parameters():
    assert _parse("5") == 5 and _parse("0.5") == 0.5
    assert _parse("2025-11-30") == dt.date(2025, 11, 30)
    assert _parse("2025-11-30T15:00:00") == dt.datetime(2025, 11, 30, 15, tzinfo=dt.timezone.utc)
    assert _parse("revenue") == "revenue"


def test_run_job_checks_parameters(spark, sf001):
    top = run_job(spark, "top_products", sf001, {"k": "2", "as_of": "2025-11-15"})
    assert top.agg({"rank": "max"}).first()[0] == 2
    with pytest.raises(ValueError):
        run_job(spark, "top_products", sf001, {"limit": "3"})


def test_refresh_writes_what_each_report_returns(spark, odd_dir, scratch):
    written = daily_report_refresh(spark, odd_dir, scratch).collect()
    assert len({r.report for r in written}) == len(written) == 38
    for r in written:
        own = run_job(spark, r.report, odd_dir, {"limit": "0"} if r.report in PAGED else {})
        columns = [c for c in own.columns if c not in ("total_rows", "has_more")]   # of a page, not of the report
        got = spark.read.schema(own.schema).parquet(r.path).select(*columns)
        assert_same_rows(spark_rows(got)[1], spark_rows(own.select(*columns))[1], r.report, abs_tol=0.0101)


def test_events_without_copies_are_stored_once(spark, odd_dir):
    events = unique_events(spark, odd_dir)
    assert "Exchange" not in events._jdf.queryExecution().executedPlan().toString()
    raw = read_dataset(spark, odd_dir, "site_events")
    assert events.count() == raw.select("event_id").distinct().count() < raw.count()


@pytest.mark.parametrize("name", EVENT_REPORTS)
def test_stored_reports_from_shared_events(spark, odd_dir, scratch, name):
    shared = stored_report(ReportStore(spark, f"{scratch}/a"), odd_dir, name, events=unique_events(spark, odd_dir))
    alone = stored_report(ReportStore(spark, f"{scratch}/b"), odd_dir, name)
    assert_same_rows(spark_rows(shared)[1], spark_rows(alone)[1], name, abs_tol=0.0101)
