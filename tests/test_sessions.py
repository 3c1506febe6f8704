"""Visits and the touches of orders, from events that arrive more than once."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.plans import sessions
from storelens.sources.schemas import schema_of

# Invented events: event_id, user, visit, hour of the day, name, source, order.
EVENTS = [(1, "ana", 1, 8, "session", "google", None), (2, "ana", 1, 8, "lead", "google", None),
          (3, "ana", 2, 9, "session", None, None), (4, "ana", 2, 10, "purchase", "email", "t1"),
          (5, "ana", 3, 11, "session", "late", None), (6, "bea", None, 9, "purchase", "google", "t2"),
          (7, None, 4, 9, "purchase", "google", "t3"), (8, "eva", 5, 9, "session", "google", None)]


def invented_events(spark):
    rows = spark.createDataFrame(EVENTS, "event_id long, user string, visit long, hour int, name string, source string, txn string")
    known = {"event_id": "event_id", "tenant": "'shop'", "created_at": "timestamp_seconds(1760000400 + hour * 3600 + event_id)",
             "event_name": "name", "user_pseudo_id": "user", "ga_session_id": "visit", "source": "source",
             "transaction_id": "txn", "value": "10D"}
    return rows.selectExpr(*[f"CAST({known.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
                             for f in schema_of("site_events")])


def test_touches_ignore_repeated_events(spark):
    events = invented_events(spark)
    for given in (events, events.union(events)):
        found = sessions.order_touch_attribution(given).select("transaction_id", "last_source", "first_source", "lead_source")
        assert sorted(map(tuple, found.collect())) == [("t1", "google", "google", "google"), ("t2", None, None, None)]


def test_touches_store_only_the_columns_they_need(spark):
    found = sessions.order_touch_attribution(invented_events(spark))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "session_start" in plan and "landing_page" not in plan


def test_visits_of_repeated_events_and_of_no_store(spark):
    events = invented_events(spark)
    nowhere = events.withColumn("tenant", F.lit(None).cast("string"))
    found = sessions.session_summary(events.union(nowhere).union(nowhere)).select(
        "tenant", "ga_session_id", "events", "source", "orders", "revenue").collect()
    visits = [(1, 2, "google", 0, 0.0), (2, 2, None, 1, 10.0), (3, 1, "late", 0, 0.0), (5, 1, "google", 0, 0.0)]
    assert sorted(map(tuple, found), key=str) == sorted([(t, *v) for t in (None, "shop") for v in visits], key=str)


def test_entries_of_visits_take_one_shuffle(spark):
    entries = sessions.session_summary(invented_events(spark)).select(*sessions.SESSION_KEY, "session_start", "source")
    assert entries._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
