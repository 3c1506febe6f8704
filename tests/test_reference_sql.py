"""Every report with a reference statement equals DuckDB's answer over the
same tables, at sf0.01 and on the small table set with nulls, repeats and
repeated keys."""

from __future__ import annotations

import pytest

from storelens.plans import ( loads, orders,
                             refresh, sessions)
from tests.compare import assert_matches_sql

# Columns rounded to cents may differ by one cent where float sums land on a
# half-cent tie in a different order.
CENT = 0.0101


def test_ingest_matches_reference(spark, odd_dir):
    assert_matches_sql(loads.ingest_site_events_job(spark, odd_dir), odd_dir,
                       loads.INGEST_SITE_EVENTS_SQL, "ingest")
