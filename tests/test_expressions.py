"""Scalar expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from storelens.functions.expressions import (
    blank_to, guarded_ratio, nan_to_zero, net_revenue, round_cents, session_key, text_after,
    text_before, trimmed_lower, utc_date, utc_hour, week_index)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_net_revenue_null_only_when_value_null(spark):
    got = one(spark, net_revenue(), [(10.0, 2.0, 5.0), (10.0, None, None), (None, 1.0, 1.0)],
              "value double, total_discounts double, shipping_value double")
    assert got == [13.0, 10.0, None]


def test_nan_to_zero_keeps_infinity(spark):
    got = one(spark, nan_to_zero("x"), [(float("nan"),), (None,), (float("inf"),), (2.5,)], "x double")
    assert got == [0.0, 0.0, float("inf"), 2.5]


def test_guarded_ratio_needs_positive_non_nan_denominator(spark):
    got = one(spark, guarded_ratio("n", "d", 100.0),
              [(1.0, 4.0), (1.0, 0.0), (1.0, -2.0), (1.0, float("nan")), (1.0, None)],
              "n double, d double")
    assert got == [25.0, 0.0, 0.0, 0.0, 0.0]


def test_round_cents_half_up(spark):
    got = one(spark, round_cents("x"), [(2.675,), (0.125,), (248.955,), (-2.675,)], "x double")
    assert got == [2.68, 0.13, 248.96, -2.68]


def test_session_key_collides_and_propagates_null(spark):
    got = one(spark, session_key("a", "b"), [(1, "23"), (12, "3"), (None, "x"), (5, None)],
              "a bigint, b string")
    assert got == ["123", "123", None, None]


def test_utc_parts_ignore_session_zone(spark):
    ts = dt.datetime(2025, 9, 1, 2, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t"), utc_hour("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == dt.date(2025, 9, 1) and row[1] == 2


def test_text_around_question_mark(spark):
    rows = [("https://x/a?b=1?c",), ("https://x/a",), (None,), ("?q",)]
    assert one(spark, text_before("u", "?"), rows, "u string") == ["https://x/a", "https://x/a", None, ""]
    assert one(spark, text_after("u", "?"), rows, "u string") == ["b=1?c", None, None, "q"]


def test_blank_labels_and_trimmed_lower(spark):
    assert one(spark, blank_to("s", "X"), [("",), (None,), ("a",)], "s string") == ["X", "X", "a"]
    # Made-up addresses for the test.
    got = one(spark, trimmed_lower("e"), [("  Ana@Mail.Example\t",), ("   ",), (None,), ("ÉRICA@X",)], "e string")
    assert got == ["ana@mail.example", None, None, "érica@x"]


def test_week_index_blocks(spark):
    as_of = dt.date(2025, 11, 30)
    days = [(as_of,), (as_of - dt.timedelta(days=6),), (as_of - dt.timedelta(days=7),),
            (as_of - dt.timedelta(days=27),), (as_of - dt.timedelta(days=28),), (as_of + dt.timedelta(days=1),)]
    assert one(spark, week_index("d", as_of), days, "d date") == [4, 4, 3, 1, None, None]


def test_nan_detection_in_python_matches():
    assert math.isnan(float("nan"))
