from __future__ import annotations

import numpy as np

from storelens.llm import language, licenses, quality, sharding
from storelens.llm.common import read_table


def test_languages_of_held_out_documents(spark, sf001):
    lang = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").select("doc_id", "lang").collect()}
    rows = [r for r in language.language_job(spark, sf001).collect() if r.held_out]
    assert np.mean([lang[r.doc_id] == r.lang_pred for r in rows]) > 0.98


def test_languages_of_odd_rows(odd_docs, no_docs):
    rows = {r.doc_id: r for r in language.identify_languages(odd_docs).collect()}
    assert [rows[i].lang_pred for i in (3, 4, 5, 6)] == ["und"] * 4 and rows[3].score == 0
    assert rows[7].lang_pred == "en"
    kept = language.keep_identified(odd_docs)
    assert kept.columns == odd_docs.columns and not {3, 4, 5, 6} & {r.doc_id for r in kept.collect()}
    assert language.identify_languages(no_docs).count() == 0


def test_quality_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    rows = [r for r in quality.quality_job(spark, sf001).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([truth[r.doc_id] == r.predicted for r in rows]) > 0.95


def test_long_texts_are_measured_in_pieces(monkeypatch):
    texts = ["a b\na b\nA1!\n\nlast", "", "x\n" * 50 + "y z", "one line", "\n".join(str(i // 3) for i in range(41))]
    features, size, count = quality.line_features(texts)
    weights = np.linspace(-1, 2, features.shape[1])
    for lines in (1, 2, 7, 41, 1000):
        monkeypatch.setattr(quality, "LINES", lines)
        got = quality.line_scores(texts, weights)
        assert np.allclose(got[0], features @ weights) and (got[1] == size).all() and (got[2] == count).all()


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1), (6, 0), (8, None), (99, 1), (None, 0)], "doc_id bigint, quality int")
    rows = quality.score_quality(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.keep_good(odd_docs, labels).columns == odd_docs.columns
    assert quality.score_quality(no_docs, labels.limit(0)).count() == 0


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    emission, link, count = rng.normal(size=5), rng.normal(size=(2, 2)), np.array([3, 2])
    forward, backward = quality.steps(emission, count, link)
    for first, n in ((0, 3), (3, 2)):
        total, good = 0.0, np.zeros(n)
        for code in range(2 ** n):
            y = [code >> i & 1 for i in range(n)]
            weight = np.exp(sum(emission[first + i] * y[i] for i in range(n)) + sum(link[a, b] for a, b in zip(y, y[1:])))
            total, good = total + weight, good + weight * np.array(y)
        assert np.allclose(quality.sigmoid(forward + backward)[first:first + n], good / total)


def test_licences(spark, odd_docs, no_docs):
    lines = {"Released under the MIT License.": "mit", "Licensed under the Apache License, Version 2.0.": "apache",
             "This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under CC BY-NC 4.0.": "cc-by-nc"}
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, f"Some prose first.\n{line}") for i, line in enumerate(lines)], "doc_id bigint, text string"))
    found = licenses.find_licenses(docs).collect()
    assert {(r.text, r.family) for r in found if r.confirmed} == set(lines.items())
    assert {r.paragraph for r in found if r.confirmed} == {1}
    assert licenses.find_licenses(no_docs).count() == 0


def test_shards_fit_and_split_only_where_needed(spark, odd_docs, no_docs):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('x', int(id % 90)) AS text")
    rows = sharding.assign_shards(docs, 4000).collect()
    size: dict[str, int] = {}
    for r in rows:
        size[r.shard] = size.get(r.shard, 0) + r.n_bytes
    assert len(rows) == 2000 and max(size.values()) <= 4000
    for shard in size:   # the bucket above each shard did not fit
        assert sum(n for s, n in size.items() if s.startswith(shard[:-1])) > 4000
    same = spark.range(10).selectExpr("5L AS doc_id", "'abc' AS text")
    assert max(r.shard_bytes for r in sharding.assign_shards(same, 7).collect()) == 6
    assert sharding.assign_shards(odd_docs, 1000).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs).count() == 0


def test_whole_licences(spark):
    texts = {"mit": 3, "isc": 2, "bsd": 2, "apache": 20}   # paragraphs that must be named at least
    rows = [(i, next(licenses.TEXTS.glob(f"{family}.*")).read_text()) for i, family in enumerate(texts)]
    rows += [(50 + i, f"Words of a story, number {i}.") for i in range(40)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    for i, (family, least) in enumerate(texts.items()):
        named = [r.family for r in found if r.doc_id == i and r.confirmed]
        assert set(named) == {family} and len(named) >= least, (family, named)


def test_unlisted_licences_are_unknown(spark):
    unlisted = ["Licensed under the Eclipse Public License, Version 2.0.", "Released under the Open Software License, version 3.0."]
    rows = [(i, text) for i, text in enumerate(unlisted)] + [(50 + i, f"Words of a story, number {i}.") for i in range(40)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(0, "unknown"), (1, "unknown")]
