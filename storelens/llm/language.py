"""Language identification with sparse multinomial logistic regression.

Features are character bigrams and trigrams of the lower-cased letters, hashed
to ``BUCKETS`` columns and weighted by TF-IDF; document frequencies are counted
over every document that may be learned from.  Weights are trained with
follow-the-regularised-leader and elastic-net penalties on a bounded sample of
labelled documents, then a temperature fitted on a part of the sample that the
weights have not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import held_out, read_table, slices

BITS = 15
BUCKETS = 1 << BITS
PER_LANGUAGE = 600     # documents of each language to learn from, by hash
CHARACTERS = 1 << 20   # characters whose features are held at once
SCALE = 30.0           # brings relative frequencies near one
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """Code points below 65,536: letters stay, all else is a blank."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint32)


LETTERS = letter_table()


def windows(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (text number, piece), each at most about ``CHARACTERS`` long."""
    owners, pieces, size = [], [], 0
    for owner, text in enumerate(texts):
        for start in range(0, max(1, len(text)), CHARACTERS):
            piece = text[start:start + CHARACTERS]
            if size + len(piece) > CHARACTERS and pieces:
                yield owners, pieces
                owners, pieces, size = [], [], 0
            owners.append(owner)
            pieces.append(piece)
            size += len(piece) + 2
    if pieces:
        yield owners, pieces


def ngrams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed bigrams and trigrams at every place, and where each piece starts."""
    lowered = [p.lower() for p in pieces]
    points = np.frombuffer((" " + "  ".join(lowered) + "   ").encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(points < 1 << 16, LETTERS[points & 0xFFFF], points)
    first, second, third = points[:-2], points[1:-1], points[2:]
    two = first * np.uint32(0x9E3779B1) ^ second * np.uint32(0x85EBCA77)
    three = (two ^ third * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    starts = np.cumsum([0, *(len(p) + 2 for p in lowered[:-1])])
    return (two * np.uint32(0x165667B1)) >> np.uint32(32 - BITS), three >> np.uint32(32 - BITS), starts


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray   # (BUCKETS, languages), document frequencies folded in
    bias: np.ndarray
    temperature: float

    def scores(self, texts: list[str]) -> np.ndarray:
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owners, pieces in windows(texts):
            two, three, starts = ngrams(pieces)
            sums = np.add.reduceat(self.weights[two] + self.weights[three], starts, axis=0)
            np.add.at(total, owners, sums)
            np.add.at(count, owners, np.diff(np.append(starts, len(two))) * 2)
        return total / np.maximum(count, 1)[:, None] + self.bias

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        chance = softmax(self.scores(texts) / self.temperature)
        best = chance.argmax(axis=1)
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        return ([self.languages[b] if some else UNDETERMINED for b, some in zip(best, lettered)],
                np.where(lettered, chance.max(axis=1), 0.0))


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-Proximal for softmax regression on (columns, values, class) rows."""
    gradient, squares = (np.zeros((BUCKETS + 1, classes)) for _ in range(2))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradient[at]
        held = -(z - np.sign(z) * l1) / ((beta + np.sqrt(squares[at])) / alpha + l2)
        return np.where(np.abs(z) <= l1, 0.0, held)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            columns, values, truth = rows[i]
            at, x = np.append(columns, BUCKETS), np.append(values, 1.0)
            now = weights(at)
            error = softmax(x @ now)
            error[truth] -= 1
            step = x[:, None] * error
            grown = squares[at] + step ** 2
            gradient[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * now
            squares[at] = grown
    final = weights(slice(None))
    return final[:BUCKETS], final[BUCKETS]


def fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the least log loss, between 0.05 and 20."""
    if not len(truth):
        return 1.0
    options = np.geomspace(0.05, 20, 120)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the task each bucket occurs."""
    seen, documents = np.zeros(BUCKETS + 1, np.int64), 0
    for whole in batches:
        for batch in slices(whole):
            texts = batch.column("text").to_pylist()
            marks = np.zeros((len(texts), BUCKETS), bool)
            for owners, pieces in windows(texts):
                two, three, starts = ngrams(pieces)
                rows = np.repeat(owners, np.diff(np.append(starts, len(two))))
                marks[rows, two] = marks[rows, three] = True
            seen[:BUCKETS] += marks.sum(axis=0)
            documents += len(texts)
    seen[BUCKETS] = documents
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(seen)], names=["bucket", "n"])


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relative frequencies of the buckets of each document."""
    for whole in batches:
        for batch in slices(whole, 64):
            texts, rows = batch.column("text").to_pylist(), []
            for text in texts:
                counts = np.zeros(BUCKETS)
                for _, pieces in windows([text]):
                    for part in ngrams(pieces)[:2]:
                        counts += np.bincount(part, minlength=BUCKETS)
                some = np.flatnonzero(counts)
                rows.append((some.astype(np.int32), (counts[some] / counts.sum()).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32()))], names=["lang", "buckets", "shares"])


def train_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either are ignored.

    About ``per_language`` documents of each language, chosen by hash over the
    whole table, train the weights; frequencies count all rows."""
    known = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    counts = np.zeros(BUCKETS + 1)
    for r in known.select("text").mapInArrow(_document_counts, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[r[0]] = r[1]
    rarity = np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS])) + 1
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1.0, per_language / n) * 1_000_000))])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])
    rows = [(np.array(r.buckets), np.array(r.shares) * rarity[r.buckets] * SCALE, languages.index(r.lang))
            for r in picked.select("text", "lang").mapInArrow(_sparse, "lang string, buckets array<int>, shares array<float>").toLocalIterator()]
    rows.sort(key=lambda r: (r[2], len(r[0]), r[1].sum()))  # the same order however the rows arrive
    kept, unseen = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    weights, bias = follow_the_leader(kept or rows, len(languages))
    scores = np.array([x @ weights[at] + bias for at, x, _ in unseen]).reshape(len(unseen), len(languages))
    temperature = fit_temperature(scores, np.array([r[2] for r in unseen], int))
    return LanguageModel(languages, (weights * rarity[:, None] * SCALE).astype(np.float32), bias, temperature)


def language_of(model: LanguageModel):
    """A function from a text column to a struct ``lang_pred, score``."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(text: pa.Array) -> pa.Array:
        names, chances = [], []
        for start in range(0, len(text), 512):
            found, chance = model.predict(pc.fill_null(text[start:start + 512], "").to_pylist())
            names += found
            chances.append(chance)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*chances, np.zeros(0)]))],
                                          names=["lang_pred", "score"])

    return lambda column: predict(F.col(column).cast("string"))


def identify_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id, held_out, lang_pred, score``.  Documents that are held
    out are not learned from, and a prediction uses nothing but the text.  A
    text that is null or has no letter is ``und`` with score 0, and so is every
    text where no labelled row exists.  Equal texts get equal results.
    """
    model = train_language_model(docs.where(~held_out()), per_language)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"),
                        language_of(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` whose language is identified with a probability of at least ``least``."""
    found: Column = language_of(train_language_model(docs.where(~held_out())))("text")
    return docs.where(found["score"] >= least)


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(read_table(spark, base_dir, "documents"))
