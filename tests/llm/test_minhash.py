from __future__ import annotations

import random

import numpy as np
import pytest

from storelens.llm import minhash


def shingle_set(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    return frozenset([" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else [])


def brute_groups(texts: dict[int, str], percent: int = 85) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[b] < label[a] and 100 * len(x & y) >= percent * len(x | y) > 0:
                    label[a], changed = label[b], True
    return label


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: copies edited at few or many places, around a common passage."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage, texts = rng.choices(words, k=60), []
    for size in (3, 5, 30, 80, 300):
        base = rng.choices(words, k=size)
        for edits in range(14):
            own = list(base)
            for _ in range(edits // 3):
                own[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(own + (passage if edits % 2 else [])))
    rng.shuffle(texts)
    return dict(enumerate(texts))


# The second case compares no list by sketches, the third cuts groups into blocks.
@pytest.mark.parametrize("limits", [{}, {"long": 1}, {"long": 1, "block": 7}])
def test_groups_equal_brute_force(spark, copies, limits):
    docs = spark.createDataFrame(list(copies.items()), "doc_id bigint, text string")
    got = {r.doc_id: r for r in minhash.similar_groups(docs, **limits).collect()}
    assert {i: r.component_id for i, r in got.items()} == brute_groups(copies)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingle_set(t)) for i, t in copies.items()}


def test_odd_rows(odd_docs, no_docs):
    rows = minhash.similar_groups(odd_docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == odd_docs.count()
    assert {i for i, r in by_id.items() if r.component_id == 0} == {0, 1, 2, 10, 11, None}
    assert all(by_id[i].n_shingles == 0 and by_id[i].component_id == i and by_id[i].kept for i in (3, 4, 5))
    assert by_id[7].n_shingles == 1 and by_id[6].kept and not by_id[None].kept
    assert minhash.similar_groups(no_docs).count() == 0


def test_overlaps_are_intersection_sizes():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 90, n)) for n in (0, 1, 40, 60, 80)]
    assert minhash.overlaps(sets, columns=16).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_sketches_estimate_similarity():
    sets = [np.arange(0, 1000), np.arange(100, 1000), np.arange(2000, 2040)]
    mixed = [np.sort((s * 0x9E3779B97F4A7C15 % 2**63).astype(np.int64)) for s in (s.astype(object) for s in sets)]
    sketch = np.full((3, 64), minhash.NONE)
    for row, values in zip(sketch, mixed):
        row[:min(64, len(values))] = values[:64]
    same, near, far = minhash.union_similarity(sketch[[0, 0, 0]], sketch[[0, 1, 2]])
    assert same == 1 and 0.75 < near < 1 and far == 0
