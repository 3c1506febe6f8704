from __future__ import annotations

import random

import numpy as np
import pytest

from storelens.llm import periodic


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(24, 3 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[int]:
    size, kinds = rng.choice([0, 1, 23, 24, 25, 60, 200, 400]), rng.choice([1, 2, 3, 50])
    words = [rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randrange(4) if size else 0):
        start, period = rng.randrange(size), rng.randrange(1, 40)
        for i in range(start + period, rng.randrange(start, size)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [made_up(rng) for _ in range(rng.choice([1, 3, 12]))]
    got = periodic.find_runs([np.array(t, np.int64) for t in texts])
    assert [[tuple(r) for r in runs.tolist()] for runs in got] == [brute_runs(t) for t in texts]


def test_extensions_equal_brute_force():
    rng = np.random.default_rng(3)
    words, _ = periodic.joined([rng.integers(0, 2, 150), np.zeros(90, np.int64)])
    inner = np.arange(len(words) - periodic.STEP)
    i, j = (side.ravel() for side in np.meshgrid(inner, inner))
    i, j = i[i < j], j[i < j]
    assert np.array_equal(periodic.Extensions(words).ahead(i, j), periodic.agreeing(words, i, j, len(words)))


def test_odd_rows(spark, odd_docs, no_docs):
    found = periodic.collapse_runs(odd_docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == odd_docs.count() and rows[7].runs == [(0, 60_000, 1)] and rows[7].collapsed == "word"
    assert all(rows[i].n_words == 0 and rows[i].collapsed == "" and rows[i].runs == [] for i in (3, 4, 5))
    assert rows[1].collapsed == rows[0].collapsed == rows[None].collapsed
    short = {r.doc_id: r for r in periodic.summarise_runs(found).collect()}
    assert short[7][1:6] == (1, 0, 60_000, 1, 60_000_000) and short[3][1:6] == (0, None, None, None, None)
    assert periodic.summarise_runs(periodic.collapse_runs(no_docs)).count() == 0


def test_repeats_are_cut_after_one_period(spark):
    refrain = "la li lu le lo na ni nu".split()
    text = " ".join(["intro", *refrain * 4, "la", "end"])   # the last period is not whole
    row = periodic.collapse_runs(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row.runs == [(1, 33, 8)] and row.collapsed == " ".join(["intro", *refrain, "end"])
