"""Streams end equal to their batch reports, also when stopped and resumed
from their checkpoint with more input arriving in between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.plans.live import STREAM_DAILY_REVENUE_SQL, STREAM_HOURLY_CATEGORY_SALES_SQL
from storelens.plans.purchases import purchases_summary, recent_purchases
from storelens.sources import epochs
from storelens.sources.tables import read_dataset
from storelens.streaming import jobs
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows


def split_files(spark, df, order_col, folder, parts=3):
    """Write ``df`` as ``parts`` files in ``order_col`` order, returning the paths."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed_into(paths, source):
    """Move prepared parts into the watched folder one by one."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))
                yield


def test_purchase_feed_resumes_exactly_once(spark, odd_dir, scratch):
    items = read_dataset(spark, odd_dir, "purchase_items")
    parts = split_files(spark, items, "loaded_at", os.path.join(scratch, "parts"))
    source, sink, ckpt = (os.path.join(scratch, x) for x in ("src", "sink", "ckpt"))
    feeder = feed_into(parts, source)
    next(feeder)
    jobs.stream_purchases(spark, source, sink, ckpt)
    for _ in feeder:
        pass
    final = jobs.stream_purchases(spark, source, sink, ckpt)
    assert_same_rows(spark_rows(final)[1], spark_rows(recent_purchases(items))[1], "feed")
    assert_same_rows(spark_rows(jobs.feed_summary(spark, sink))[1],
                     spark_rows(purchases_summary(recent_purchases(items)))[1], "summary")


def test_daily_revenue_resumes_without_double_counting(spark, odd_dir, scratch):
    touches = read_dataset(spark, odd_dir, "order_touches")
    parts = split_files(spark, touches, "updated_at", os.path.join(scratch, "parts"))
    source, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    feeder = feed_into(parts, source)
    next(feeder)
    jobs.stream_daily_revenue(spark, source, work)
    next(feeder)
    jobs.stream_daily_revenue(spark, source, work, max_files_per_trigger=1)
    for _ in feeder:
        pass
    final = jobs.stream_daily_revenue(spark, source, work)
    assert_matches_sql(final, odd_dir, STREAM_DAILY_REVENUE_SQL, "daily revenue")


def test_hourly_sales_resume(spark, odd_dir, scratch):
    items = read_dataset(spark, odd_dir, "purchase_items")
    parts = split_files(spark, items, "loaded_at", os.path.join(scratch, "parts"))
    source, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    feeder = feed_into(parts, source)
    next(feeder)
    jobs.stream_hourly_category_sales(spark, source, work)
    for _ in feeder:
        pass
    final = jobs.stream_hourly_category_sales(spark, source, work, max_files_per_trigger=1)
    assert_matches_sql(final, odd_dir, STREAM_HOURLY_CATEGORY_SALES_SQL, "hourly")


def test_live_stream_keeps_feed_and_summary_current(spark, odd_dir, scratch):
    items = read_dataset(spark, odd_dir, "purchase_items")
    parts = split_files(spark, items, "loaded_at", os.path.join(scratch, "parts"))
    source, sink, ckpt = (os.path.join(scratch, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(source)
    feed = jobs.stream_purchases(spark, source, sink, ckpt, available_now=False)
    assert feed.query.isActive and feed.read().count() == 0
    for _ in feed_into(parts, source):
        feed.query.processAllAvailable()
        assert feed.query.isActive
    feed.stop()
    assert_same_rows(spark_rows(feed.read())[1], spark_rows(recent_purchases(items))[1], "feed")
    assert_same_rows(spark_rows(jobs.feed_summary(spark, sink))[1],
                     spark_rows(purchases_summary(recent_purchases(items)))[1], "summary")


def test_empty_tables_give_empty_results(spark, odd_dir, scratch):
    for name in ("purchase_items", "order_touches", "cart_items"):
        read_dataset(spark, odd_dir, name).limit(0).write.parquet(f"{scratch}/{name}")
    items = f"{scratch}/purchase_items"
    assert jobs.stream_purchases(spark, items, f"{scratch}/sink", f"{scratch}/ckpt").count() == 0
    assert jobs.feed_summary(spark, f"{scratch}/sink").count() == 0
    assert jobs.stream_daily_revenue(spark, f"{scratch}/order_touches", f"{scratch}/daily").count() == 0
    assert jobs.stream_hourly_category_sales(spark, items, f"{scratch}/hourly").count() == 0
    assert jobs.stream_cart_recovery(spark, f"{scratch}/cart_items", items, f"{scratch}/carts").count() == 0


def sum_log(spark, root):
    """A log of sums per key that merges three parts at a time."""
    return epochs.EpochLog(spark, root, "key string, n bigint",
                           lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")), fan=3)


def sums_of(log):
    return {r.key: r.n for r in log.merge(log.read()).collect()}


def test_many_batches_leave_few_parts(spark, scratch):
    log = sum_log(spark, f"{scratch}/log")
    assert log.read().count() == 0
    for epoch in range(40):
        log = log if epoch % 9 else sum_log(spark, f"{scratch}/log")   # the writer starts anew now and then
        log.append(spark.createDataFrame([("a", 1), (f"b{epoch % 2}", epoch)], log.schema), epoch)
        log.append(spark.createDataFrame([("a", 100)], log.schema), epoch)   # the batch is run again
    assert sums_of(log) == {"a": 40, "b0": sum(range(0, 40, 2)), "b1": sum(range(1, 40, 2))}
    assert len(log._manifest()[1]["parts"]) <= 2 * 4   # two on each of log3(40) levels
    assert len(os.listdir(f"{scratch}/log/parts")) < 40


def test_stopped_merge_loses_nothing(spark, scratch, monkeypatch):
    log, one = sum_log(spark, f"{scratch}/log"), spark.createDataFrame([("a", 1)], "key string, n bigint")
    log.append(one, 0)
    log.append(one, 1)
    commit = epochs.EpochLog._commit

    def stopped(self, number, manifest):
        if any(p["level"] for p in manifest["parts"]):
            raise RuntimeError("stopped")
        commit(self, number, manifest)
    monkeypatch.setattr(epochs.EpochLog, "_commit", stopped)
    with pytest.raises(RuntimeError):
        log.append(one, 2)
    assert sums_of(log) == {"a": 3}
    monkeypatch.setattr(epochs.EpochLog, "_commit", commit)
    again = sum_log(spark, f"{scratch}/log")
    again.append(one, 2)   # it was committed; the next batch makes up for the merge
    again.append(one, 3)
    assert sums_of(again) == {"a": 4} and {p["level"] for p in again._manifest()[1]["parts"]} == {1}
