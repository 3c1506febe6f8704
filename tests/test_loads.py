"""Loads are re-runnable: repeated or overlapping input adds nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.plans import ads, orders
from storelens.sources import loads, whole_loads
from storelens.sources.tables import read_dataset
from tests.compare import assert_same_rows, spark_rows

# A few stores keep the partitioned test tables small; their rows still hold
# the nulls, repeats and wrong dates of the odd table set.
STORES = ("bambu_home", "vento_sul", "xadrez_games")


def small_events(spark, odd_dir, scratch):
    path = os.path.join(scratch, "raw_events")
    read_dataset(spark, odd_dir, "site_events").where(F.col("tenant").isin(*STORES)).write.parquet(path)
    return path


def test_ingest_twice_changes_nothing(spark, odd_dir, scratch):
    table, quarantine = os.path.join(scratch, "events"), os.path.join(scratch, "q")
    src = small_events(spark, odd_dir, scratch)
    first = loads.ingest_site_events(spark, src, table, quarantine)
    n1, ids1 = first.count(), first.select("event_id").distinct().count()
    second = loads.ingest_site_events(spark, src, table, quarantine)
    assert second.count() == n1 == ids1
    reasons = {r.reject_reason for r in spark.read.parquet(quarantine).collect()}
    assert "event_date is not the UTC date of created_at" in reasons


def test_ingest_resumes_after_partial_load(spark, odd_dir, scratch):
    table, quarantine = os.path.join(scratch, "events"), os.path.join(scratch, "q")
    src = small_events(spark, odd_dir, scratch)
    raw = spark.read.parquet(src)
    cut = raw.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.5)")).first()[0]
    early = os.path.join(scratch, "early")
    raw.where(F.unix_micros("loaded_at") <= cut).write.parquet(early)
    loads.ingest_site_events(spark, early, table, quarantine)
    full = loads.ingest_site_events(spark, src, table, quarantine)
    once = loads.ingest_site_events(spark, src, os.path.join(scratch, "one_run"), os.path.join(scratch, "q2"))
    assert_same_rows(spark_rows(full)[1], spark_rows(once)[1], "resume")
    assert full.count() == full.select("event_id").distinct().count()


def test_ingest_takes_files_in_any_order(spark, odd_dir, scratch):
    raw = spark.read.parquet(small_events(spark, odd_dir, scratch))
    src, order = os.path.join(scratch, "drop"), (1, 0)
    for part in order:  # load times of the two files interleave
        raw.where(F.abs(F.hash("event_id")) % 2 == part).coalesce(1).write.mode("append").parquet(src)
        got = loads.ingest_site_events(spark, src, os.path.join(scratch, "e"), os.path.join(scratch, "q"))
    once = loads.ingest_site_events(spark, src, os.path.join(scratch, "one"), os.path.join(scratch, "q1"))
    assert_same_rows(spark_rows(got)[1], spark_rows(once)[1], "two files")
    quarantined = [spark.read.parquet(os.path.join(scratch, q)).count() for q in ("q", "q1")]
    assert quarantined[0] == quarantined[1] > 0


@pytest.mark.parametrize("change", [lambda df: df.drop("status"), lambda df: df.withColumn("clicks", F.col("clicks").cast("int"))])
def test_ingest_rejects_other_columns(spark, odd_dir, scratch, change):
    src = os.path.join(scratch, "wrong")
    change(read_dataset(spark, odd_dir, "site_events").limit(5)).write.parquet(src)
    with pytest.raises(ValueError, match="columns missing or of another type"):
        loads.ingest_site_events(spark, src, os.path.join(scratch, "e"), os.path.join(scratch, "q"))


def test_appends_read_only_touched_days(spark, odd_dir, scratch):
    table = os.path.join(scratch, "sales")
    items = read_dataset(spark, odd_dir, "purchase_items").where(F.col("tenant").isin(*STORES))
    sales = loads.append_purchase_items(spark, items, table)
    day = sales.agg(F.max("sale_date")).first()[0]
    near = loads.stored_near(loads.sales_table(spark, table).read(), sales.where(F.col("sale_date") == day), "sale_date")
    assert {r.sale_date for r in near.select("sale_date").distinct().collect()} == {day}
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan


def test_stopped_append_leaves_the_table_as_it_was(spark, odd_dir, scratch, monkeypatch):
    items = read_dataset(spark, odd_dir, "purchase_items").where(F.col("tenant").isin(*STORES))
    early = items.where(F.hash("item_id") % 2 == 0)
    before = spark_rows(loads.append_purchase_items(spark, early, scratch))[1]

    def stopped(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(whole_loads, "create_file", stopped)  # all rows are written, the commit is not
        with pytest.raises(RuntimeError):
            loads.append_purchase_items(spark, items, scratch)
    table = loads.sales_table(spark, scratch)
    assert_same_rows(spark_rows(table.read())[1], before, "after a stop")
    loads.append_purchase_items(spark, items, scratch)
    assert table.read().count() == items.distinct().count()


def test_tied_ad_loads_keep_different_rows(spark, odd_dir, scratch):
    one = read_dataset(spark, odd_dir, "ad_daily").limit(1)
    other = one.withColumn("cost", F.lit(987.5))
    root = os.path.join(scratch, "ties")
    for load in (one, other, one, other):
        current = ads.upsert_ad_results(spark, load, root)
    assert sorted(map(str, current.collect())) == sorted(map(str, one.union(other).collect()))


def test_purchase_append_halves_and_reruns(spark, odd_dir, scratch):
    items = read_dataset(spark, odd_dir, "purchase_items")
    a = items.where(F.hash("item_id", "event_timestamp") % 2 == 0)
    b = items.where(F.hash("item_id", "event_timestamp") % 2 != 0)
    whole = loads.append_purchase_items(spark, items, os.path.join(scratch, "w")).collect()
    ab = os.path.join(scratch, "ab")
    loads.append_purchase_items(spark, a, ab)
    ab_rows = loads.append_purchase_items(spark, b, ab).collect()
    ba = os.path.join(scratch, "ba")
    loads.append_purchase_items(spark, b, ba)
    loads.append_purchase_items(spark, a, ba)
    ba_rows = loads.append_purchase_items(spark, items, ba).collect()
    assert sorted(map(str, whole)) == sorted(map(str, ab_rows)) == sorted(map(str, ba_rows))
    assert len(whole) == items.distinct().count()


def test_export_fails_on_missing_dataset(spark, odd_dir, scratch):
    with pytest.raises(Exception):
        loads.export_by_tenant(spark, odd_dir, scratch, datasets=("no_such_table",))


def test_current_tables_are_idempotent(spark, odd_dir, scratch):
    root = os.path.join(scratch, "ads")
    loads_df = read_dataset(spark, odd_dir, "ad_daily")
    first = spark_rows(ads.upsert_ad_results(spark, loads_df, root))[1]
    again = spark_rows(ads.upsert_ad_results(spark, loads_df, root))[1]
    assert_same_rows(first, again, "ads upsert")
    newest = F.max("loaded_at").over(Window.partitionBy("platform", "ad_id", "date"))
    older = loads_df.withColumn("m", newest).where(F.col("loaded_at") < F.col("m")).drop("m")
    mixed = spark_rows(ads.current_ad_results(ads.current_ad_results(loads_df).unionByName(older)))[1]
    assert_same_rows(first, mixed, "ads with older loads")
    cur = orders.current_orders(read_dataset(spark, odd_dir, "order_touches"))
    assert_same_rows(spark_rows(cur)[1], spark_rows(orders.current_orders(cur))[1], "orders")


def test_copies_and_folders_take_one_shuffle(spark):
    events = spark.range(3000).selectExpr("id % 1000 AS event_id", "if(id % 1000 < 900, 'large', 'small') AS tenant",
                                          "date_add(DATE '2025-11-01', int(id % 2)) AS event_date")
    unique = loads.unique_by_store_day(events, rows_per_task=1000)
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the rows, and their number per store and day
    tasks = unique.select("tenant", "event_id", F.spark_partition_id().alias("task"))
    assert sorted(r.event_id for r in tasks.collect()) == list(range(1000))
    counted = {r.tenant: r.n for r in loads.unique_by_store_day(events, 100).groupBy("tenant").agg(F.count("*").alias("n")).collect()}
    assert counted == {"large": 900, "small": 100}


def test_checked_events_keep_equal_rejected_rows(spark):
    """Invented rows: two equal ones without a store, one without a day, and valid ones."""
    checked = spark.sql("""SELECT * FROM VALUES (1, NULL, DATE '2025-11-01', 'missing tenant'), (1, NULL, DATE '2025-11-01', 'missing tenant'),
        (2, 'shop', NULL, 'no date'), (3, 'shop', DATE '2025-11-01', NULL), (3, 'shop', DATE '2025-11-01', NULL),
        (4, 'shop', DATE '2025-11-02', NULL) AS t(event_id, tenant, event_date, reject_reason)""")
    found = loads.rejects_and_days(checked)
    rejected = found.where(F.col("number").isNotNull()).select("rejected.*").orderBy("event_id")
    assert rejected.columns == checked.columns
    assert [(r.event_id, r.reject_reason) for r in rejected.collect()] == [(1, "missing tenant"), (1, "missing tenant"), (2, "no date")]
    days = found.where(F.col("number").isNull()).orderBy("event_date").collect()
    assert [(r.tenant, r.event_date.day, r.rows) for r in days] == [("shop", 1, 2), ("shop", 2, 1)]


def test_load_scans_checked_events_once(spark, odd_dir, scratch, monkeypatch):
    plans, gather = [], loads.unique_by_store_day

    def watched(*args, **kwargs):
        rows = gather(*args, **kwargs)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(loads, "unique_by_store_day", watched)
    loads.ingest_site_events(spark, small_events(spark, odd_dir, scratch), os.path.join(scratch, "e"), os.path.join(scratch, "q"))
    assert [p.count("FileScan parquet [event_id") for p in plans] == [1]
