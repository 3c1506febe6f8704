"""Anomalies, benchmarks, experiment splits and traffic names against DuckDB and small cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from storelens.plans import watch
from tests.compare import assert_matches_sql

CASES = [(watch.daily_metric_anomalies_job, watch.DAILY_METRIC_ANOMALIES_SQL),
         (watch.store_benchmarks_job, watch.STORE_BENCHMARKS_SQL),
         (lambda s, b: watch.experiment_validity_job(s, b).drop("p_value", "split_as_intended"), watch.EXPERIMENT_SPLIT_SQL),
         (watch.traffic_name_map_job, watch.TRAFFIC_NAME_MAP_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["anomalies", "benchmarks", "experiment_split", "names"])
def test_matches_duckdb(spark, sf0001, odd_dir, job, sql):
    for base in (sf0001, odd_dir):
        assert_matches_sql(job(spark, base), base, sql, abs_tol=0.0101)


def test_uneven_split_is_found(spark):
    # Made-up visitors: 140 see only a, 60 only b, and 10 both.
    rows = [("shop", "e", arm, dt.date(2025, 10, 1), f"{arm}{i}") for arm, n in (("a", 140), ("b", 60)) for i in range(n)]
    rows += [("shop", "e", arm, dt.date(2025, 10, 2), f"both{i}") for arm in "ab" for i in range(10)]
    rows += [("shop", "one", "a", dt.date(2025, 10, 1), "x"), ("shop", "one", "a", dt.date(2025, 10, 1), None)]
    got = {r.experiment_id: r for r in watch.experiment_validity(spark.createDataFrame(
        rows, "tenant string, experiment_id string, experiment_variant string, event_date date, user_pseudo_id string")).collect()}
    assert got["e"].users == 210 and got["e"].mixed_users == 10 and got["e"].chi_square == pytest.approx(32.0)
    assert got["e"].p_value == pytest.approx(math.erfc(math.sqrt(16.0))) and got["e"].split_as_intended is False
    assert got["one"].users == 1 and got["one"].p_value is None and got["one"].split_as_intended is None
