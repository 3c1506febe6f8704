"""Operators: latest versions, paging, top-k, numbering and connected
components, checked against brute force on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from storelens.operators.dedup import latest_rows, latest_version
from storelens.operators.graph import connected_components
from storelens.operators.page_index import PageIndex
from storelens.operators.paging import clamp_page, page_per_group, top_k_per_group
from storelens.operators.sequence import number_within


def test_latest_version_idempotent(spark):
    rows = [("t1", 1, "a"), ("t1", 3, "b"), ("t1", 3, "b"), ("t2", 2, "c"), (None, 9, "z")]
    df = spark.createDataFrame(rows, "k string, v int, x string")
    once = latest_version(df, "k", "v")
    assert sorted(once.collect()) == sorted([("t1", 3, "b"), ("t2", 2, "c")])
    twice = latest_version(once.unionByName(df), "k", "v")
    assert sorted(twice.collect()) == sorted(once.collect())


def test_latest_rows_keeps_ties(spark):
    rows = [("p", 1, 10, "x"), ("p", 1, 10, "y"), ("p", 1, 5, "old"), ("q", 2, 1, "z")]
    df = spark.createDataFrame(rows, "a string, b int, t int, v string")
    got = sorted(r.v for r in latest_rows(df, ["a", "b"], "t").collect())
    assert got == ["x", "y", "z"]


def test_pages_concatenate_to_whole(spark):
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else f"s{i % 5}", rnd.randint(0, 20), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    order = [F.col("score").desc(), F.col("id").asc()]
    seen = []
    for off in range(0, 300, 37):
        page = page_per_group(df, ["g"], order, 37, off).collect()
        for r in page:
            total = sum(1 for x in rows if x[0] == r.g)
            assert r.total_rows == total
            assert r.has_more == (total > off + 37)
        seen += [(r.g, r.score, r.id) for r in page]
    assert sorted(seen) == sorted(rows)
    first = page_per_group(df, ["g"], order, 5, 0).where("g = 'hot'").orderBy(*order).collect()
    want = sorted([r for r in rows if r[0] == "hot"], key=lambda r: (-r[1], r[2]))[:5]
    assert [(r.g, r.score, r.id) for r in first] == want


def test_deep_pages_read_only_their_ranges(spark):
    """A store with most rows, and many rows that the order does not tell apart."""
    df = spark.range(120_000).selectExpr("if(id % 10 < 8, 'hot', concat('s', id % 10)) AS g", "id", "if(id % 3 = 0, 7, id % 1000) AS score")
    order = [F.col("score").desc(), F.col("id").asc()]
    want = sorted((-(7 if i % 3 == 0 else i % 1000), i) for i in range(120_000) if i % 10 < 8)
    index = PageIndex(df, ["g"], order, ranges=12)
    for limit, offset in ((10, 0), (500, 60_000), (100, 95_950), (None, 95_990), (5, 96_000)):
        end = None if limit is None else offset + limit
        got = index.page(limit, offset).where("g = 'hot'").orderBy("__pos").collect()
        assert [(-r.score, r.id) for r in got] == want[offset:end]
        assert [r["__pos"] for r in got] == list(range(offset + 1, offset + 1 + len(got)))
        assert all(r.total_rows == 96_000 and r.has_more == (end is not None and end < 96_000) for r in got)
        assert offset == 0 or index.holding(limit, offset).count() <= 2
    assert index.counts.agg(F.max("__n")).first()[0] < 30_000
    same = PageIndex(df, ["g"], [F.col("g").asc()], ranges=12)  # no order inside a store
    pages = [same.page(40_000, offset).where("g = 'hot'") for offset in (0, 40_000, 80_000)]
    assert pages[0].union(pages[1]).union(pages[2]).select("id").distinct().count() == 96_000
    assert same.counts.where("g = 'hot'").count() > 6
    through = page_per_group(df, ["g"], order, 3, 70_000).orderBy("__pos").collect()
    assert [(-r.score, r.id) for r in through] == want[70_000:70_003]
    assert PageIndex(df.limit(0), ["g"], order).page(5).count() == 0


def test_clamp_page():
    assert clamp_page(0, -5, 100, 1000) == (100, 0)
    assert clamp_page(5000, 3, 100, 1000) == (1000, 3)
    assert clamp_page(None, None, 10) == (10, 0)


def test_top_k(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 1)], "g string, v int")
    got = sorted(top_k_per_group(df, ["g"], [F.col("v").desc()], 2).select("g", "v", "rank").collect())
    assert got == [("a", 2, 2), ("a", 3, 1), ("b", 1, 1)]


def test_number_within_hot_group_matches_row_number(spark):
    base = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    rnd = random.Random(3)
    rows = [("hot", base + dt.timedelta(hours=rnd.randint(0, 24 * 40)), f"t{i:04d}") for i in range(400)]
    rows += [("cold", base + dt.timedelta(days=i), f"c{i}") for i in range(5)]
    rows += [("hot", rows[0][1], "t0000x")]  # same instant, ordered by id
    df = spark.createDataFrame(rows, "u string, ts timestamp, id string")
    got = {(r.u, r.id): r.n for r in number_within(
        df, ["u"], [F.col("ts").asc(), F.col("id").asc()],
        F.to_date("ts"), "n").collect()}
    want = {}
    for user in ("hot", "cold"):
        ordered = sorted([r for r in rows if r[0] == user], key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered, 1):
            want[(user, r[2])] = i
    assert got == want


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_long_chain_and_hub(spark):
    chain = [f"n{i:03d}" for i in range(60)]
    rnd = random.Random(11)
    rnd.shuffle(chain)
    edges = [(chain[i], chain[i + 1]) for i in range(len(chain) - 1)]
    hub = [("hub", f"h{i:03d}") for i in range(50)]
    nodes = chain + ["hub"] + [b for _, b in hub] + ["alone"]
    all_edges = edges + hub
    e = spark.createDataFrame([("t", a, b) for a, b in all_edges], "tenant string, src string, dst string")
    n = spark.createDataFrame([("t", x) for x in nodes], "tenant string, node string")
    got = {r.node: r.component for r in connected_components(e, n, ["tenant"]).collect()}
    assert got == _union_find(nodes, all_edges)


def test_connected_components_respect_scope(spark):
    e = spark.createDataFrame([("a", "x", "y"), ("b", "y", "z")], "tenant string, src string, dst string")
    n = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), ("b", "z")], "tenant string, node string")
    got = sorted(connected_components(e, n, ["tenant"]).collect())
    assert got == [("a", "x", "x"), ("a", "y", "x"), ("b", "y", "y"), ("b", "z", "y")]
