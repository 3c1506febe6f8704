"""Customer reports equal DuckDB's answers over the same tables."""

from __future__ import annotations

import time

import pytest

from storelens.plans import customers
from tests.compare import assert_matches_sql

CASES = [(customers.customer_segments_job, customers.CUSTOMER_SEGMENTS_SQL),
         (customers.ad_click_conversions_job, customers.AD_CLICK_CONVERSIONS_SQL),
         (customers.conversion_paths_job, customers.CONVERSION_PATHS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_matches_sql(job(spark, base), base, sql, abs_tol=0.0101)


def test_paths_of_a_visitor_with_very_many_visits(spark):
    """Invented visits: one shared visitor id makes 40,000 without an order, another orders on the third."""
    spread = spark.range(40_000).selectExpr(
        "'shop' AS tenant", "'shared' AS user_pseudo_id", "id AS ga_session_id", "timestamp_seconds(1760000000 + id * 60) AS session_start",
        "if(id % 2 = 0, 'google', 'email') AS source", "0L AS orders", "0D AS revenue")
    few = spark.sql("""SELECT 'shop', 'buyer', id, timestamp_seconds(1760000000 + id * 86400), if(id = 3, 'email', 'google'),
                       if(id = 3, 1L, 0L), if(id = 3, 20D, 0D) FROM range(1, 4)""")
    began = time.monotonic()
    rows = customers.conversion_paths(spread.union(few)).collect()
    assert [tuple(r) for r in rows] == [("shop", ["google", "email"], 1, 1, 1, 20.0, 3.0, 2.0)]
    assert time.monotonic() - began < 60  # comparing all visits with each other takes minutes
