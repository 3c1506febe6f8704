from __future__ import annotations

import duckdb
import numpy as np
import pytest

from storelens.llm import divergence


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(scope="module")
def expected(odd_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{odd_dir}/documents.parquet'")
    return set(con.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


# The second case cuts the sources into tiles and writes stripes out often.
@pytest.mark.parametrize("limits", [{}, {"tile": 3, "held": 500}])
def test_divergence_matches_sql(documents, expected, limits):
    assert {tuple(r) for r in divergence.source_divergence(documents, **limits).collect()} == expected


def test_odd_rows(odd_docs, no_docs):
    rows = divergence.source_divergence(odd_docs, least_documents=2).collect()
    assert {(r.lang, r.source, r.part) for r in rows} == set()   # one source a language: nothing to compare
    assert divergence.source_divergence(no_docs).count() == 0


def test_language_without_frequent_terms(spark):
    docs = spark.createDataFrame([("a b", "en", "x"), ("c", "en", "y"), (None, "en", None)], "text string, lang string, source string")
    rows = divergence.source_divergence(docs).collect()
    assert len(rows) == 6 and {(r.part, r.value) for r in rows} == {("pair", 0)}
    assert [(r.item, r["rank"]) for r in sorted(rows) if r.source == ""] == [("x", 1), ("y", 2)]


def test_shares_are_exact_for_large_counts():
    counts, total, terms = [0, 7, 10**12, 4 * 10**14], 5 * 10**14, 10**6
    got = divergence.shares(np.array(counts), np.int64(total), terms)
    assert got.tolist() == [1 + 10**9 * (c + 5) // (total + 5 * terms) for c in counts]
