from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from xxhash import xxh64_intdigest

from storelens.llm import bloom, exact_dedup, simhash


def test_exact_groups_match_sql(spark, odd_dir):
    got = {tuple(r) for r in exact_dedup.exact_dedup_job(spark, odd_dir).collect()}
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{odd_dir}/documents.parquet'")
    assert got == set(con.sql(exact_dedup.EXACT_DEDUP_SQL).fetchall())


def test_exact_dedup_of_odd_rows(odd_docs, no_docs):
    rows = exact_dedup.duplicate_groups(odd_docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == odd_docs.count()
    assert by_id[0].keep_id == by_id[None].keep_id == 1   # the widest spacing has the most code points
    assert by_id[0].group_size == 5 and not by_id[None].kept
    assert {by_id[i].keep_id for i in (3, 4, 5)} == {5}    # null, empty and blank are equal
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 5, 6, 7, 8, 9, 10}
    assert exact_dedup.duplicate_groups(no_docs).count() == exact_dedup.drop_duplicates(no_docs).count() == 0


def test_filter_never_misses_a_repeat(spark):
    keys = [(k,) for k in range(3000)] + [(k,) for k in range(0, 3000, 7)]
    df = spark.createDataFrame(keys, "key bigint").repartition(5)
    possibly = bloom.bloom_test(df, len(keys), repeated=True)
    named = {r.key for r in df.where(possibly(df.key)).collect()}
    assert named >= set(range(0, 3000, 7)) and len(named) < 600


def brute_fingerprint(text: str) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "two words", "A b C d E\tf\x0bg a b c", "é É x y z " * 9])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == brute_fingerprint(text)


def components(codes: list[int], most: int) -> dict[int, int]:
    label = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            low = min(label[b] for b in codes if (a ^ b).bit_count() <= most)
            if low < label[a]:
                label[a], changed = low, True
    return label


@pytest.mark.parametrize("dense", [2048, 3])
def test_links_connect_what_brute_force_connects(spark, dense):
    rng = random.Random(3)
    codes = [rng.getrandbits(63) for _ in range(40)]
    for base in codes[:12]:       # chains and clouds of near codes
        for _ in range(10):
            base ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
            codes.append(base)
    codes = sorted(set(codes))
    df = spark.createDataFrame([(c,) for c in codes], "code bigint")
    parent = {c: c for c in codes}

    def root(c):
        parent.setdefault(c, c)
        while parent[c] != c:
            c = parent[c]
        return c
    for r in simhash.near_links(df, 2, dense).collect():
        low, high = sorted((root(r.src), root(r.dst)))
        parent[high] = low
    assert {c: root(c) for c in codes} == components(codes, 2)


def test_odd_distance_among_crowded_keys_is_refused(spark):
    df = spark.createDataFrame([(c,) for c in range(40)], "code bigint")
    with pytest.raises(ValueError, match="odd distance"):
        simhash.near_links(df, 1, dense=3)


def test_thresholds_cover_every_link():
    cost, chosen = simhash.allocate([[0, 5, 50, 500], [0, 1, 2, 900], [0, 9, 90, 900]], 2)
    assert sum(t + 1 for t in chosen) == 3 and (cost, chosen) == (7, [0, 1, -1])


def test_near_dedup_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == odd_docs.count()
    assert by_id[3].fingerprint == "0" * 16 and by_id[5].component_id == 3
    assert by_id[1].component_id == by_id[2].component_id == by_id[None].component_id == 0
    kept = {r.doc_id for r in simhash.drop_near_duplicates(odd_docs).collect()}
    assert 0 in kept and not kept & {1, 2, 4, 5, 11}
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_forest_keeps_what_is_connected():
    src, dst = simhash.forest(np.array([5, 3, 9], np.uint64), np.array([3, 1, 8], np.uint64))
    assert dict(zip(src.tolist(), dst.tolist())) == {3: 1, 5: 1, 9: 8}
