"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features are counts of character classes,
repetition and length, and those of the lines before and after it; the chain
adds how likely a good line follows a good one.  Training treats the lines of a
labelled document as labelled alike.  A document's quality is the mean of its
lines' probabilities of being good, from the forward-backward recursions,
weighted by line length, and calibrated to the labels.

With two labels the recursions need one number per line: the log-odds of good
against bad given all lines so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import held_out, read_table, slices

SAMPLE = 3_000      # labelled documents to learn from, by hash
CHAIN = 64          # lines of a document that one training chain holds
ACCEPT = 0.3        # quality from which a document is predicted good
MARKS = ".,;:?!'\"()-"
OWN = 14            # features of a line itself
LINES = 1 << 15     # lines whose features are held at once while scoring
POINTS = 1 << 22    # characters of texts that are measured together


def class_table() -> np.ndarray:
    """Class of each code point below 65,536: 0 small letter or caseless, 1 capital, 2 digit, 3 blank, 4 mark, 5 other."""
    def kind(c: str) -> int:
        return (1 if c.isupper() else 0) if c.isalpha() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in MARKS else 5
    return np.array([kind(chr(c)) for c in range(1 << 16)], np.uint8)


CLASSES = class_table()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and how many lines each text has."""
    cut = [t.split("\n") for t in texts]
    lines = [line for own in cut for line in own]
    count = np.array([len(own) for own in cut])
    points = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.where(points < 1 << 16, CLASSES[points & 0xFFFF], 0)
    size = np.array([len(line) for line in lines])
    starts = np.cumsum(size + 1) - size - 1
    each = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)], axis=1)
    each[:, 3] -= 1  # the line break
    share = each / np.maximum(size, 1)[:, None]
    words = [line.split() for line in lines]
    number = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    fresh = distinct / np.maximum(np.minimum(number, 20 + 0.4 * number), 1)  # long prose repeats its common words
    letters = share[:, 0] + share[:, 1]
    own = np.column_stack([
        np.log1p(size) / 5, share[:, 1], share[:, 2], share[:, 4], share[:, 5] * 3, np.minimum(fresh, 1),
        np.minimum((each[:, 0] + each[:, 1]) / np.maximum(number, 1), 20) / 10, number < 4, share[:, 1] > 0.5 * letters,
        share[:, 5] > 0.05, share[:, 4] > 0.12, fresh < 0.5, size == 0,
        np.r_[False, [a == b for a, b in zip(lines[1:], lines)]]]).astype(np.float64)
    first = np.cumsum(count) - count
    own[first, OWN - 1] = 0  # nothing comes before a text's first line
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = after[first + count - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(lines))]), size, count


def line_scores(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of good by its features alone and length of every line, and how
    many lines each text has.  A text of very many lines is measured in pieces."""
    count = np.array([t.count("\n") + 1 for t in texts])
    odds, sizes = [], []
    start = 0
    while start < len(texts):
        end, lines, points = start + 1, count[start], len(texts[start])
        while end < len(texts) and lines + count[end] <= LINES and points + len(texts[end]) <= POINTS:
            lines, points, end = lines + count[end], points + len(texts[end]), end + 1
        if lines <= LINES:
            features, size, _ = line_features(texts[start:end])
            odds.append(features @ weights)
            sizes.append(size)
        else:
            own = texts[start].split("\n")
            for at in range(0, len(own), LINES):
                # Features look one line ahead and, for repeated lines, two back.
                back, here = min(at, 2), len(own[at:at + LINES])
                features, size, _ = line_features(["\n".join(own[at - back:at + LINES + 1])])
                odds.append(features[back:back + here] @ weights)
                sizes.append(size[back:back + here])
        start = end
    return np.concatenate(odds), np.concatenate(sizes), count


def steps(emission: np.ndarray, count: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of good, per line of chains laid end to end.

    ``link[i, j]`` is the weight of label j after label i."""
    first = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    first, left = first[order], count[order]
    forward, backward = emission.copy(), np.zeros_like(emission)
    for t in range(1, int(left.max(initial=0))):
        at = first[:np.searchsorted(-left, -t, side="left")] + t
        a = forward[at - 1]
        forward[at] += np.logaddexp(link[0, 1], link[1, 1] + a) - np.logaddexp(link[0, 0], link[1, 0] + a)
    last = first + left - 1
    for t in range(1, int(left.max(initial=0))):
        at = last[:np.searchsorted(-left, -t, side="left")] - t
        b = emission[at + 1] + backward[at + 1]
        backward[at] = np.logaddexp(link[1, 0], link[1, 1] + b) - np.logaddexp(link[0, 0], link[0, 1] + b)
    return forward, backward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    weights: np.ndarray
    link: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, emission: np.ndarray, size: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Log-odds of each text's length-weighted mean probability of good lines."""
        forward, backward = steps(emission, count, self.link)
        weight, first = size + 1.0, np.cumsum(count) - count
        good = np.add.reduceat(sigmoid(forward + backward) * weight, first) / np.add.reduceat(weight, first)
        good = np.clip(good, 1e-4, 1 - 1e-4)
        return np.log(good / (1 - good))

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.slope * self.raw(*line_scores(texts, self.weights)) + self.shift) if texts else np.zeros(0)


def fit_chain(features: np.ndarray, truth: np.ndarray, count: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> QualityModel:
    """Maximum likelihood with an L2 penalty, by Adam; ``truth`` is one label per line."""
    parameters = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    first = np.cumsum(count) - count
    inner = np.ones(len(features), bool)
    inner[first] = False
    later = np.flatnonzero(inner)  # lines with one before them in their chain
    seen = np.bincount(truth[later - 1] * 2 + truth[later], minlength=4)
    for step in range(1, rounds + 1):
        weights, link = parameters[:-4], parameters[-4:].reshape(2, 2)
        emission = features @ weights
        forward, backward = steps(emission, count, link)
        slope = features.T @ (truth - sigmoid(forward + backward))
        ahead = emission[later] + backward[later]
        joint = np.stack([link[i, j] + i * forward[later - 1] + j * ahead for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0, initial=-np.inf)) if len(later) else joint
        pairs = (joint / joint.sum(axis=0)).sum(axis=1) if len(later) else np.zeros(4)
        gradient = np.append(slope, seen - pairs) / len(features) - penalty * parameters
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        parameters = parameters + 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(parameters[:-4], parameters[-4:].reshape(2, 2))


def calibrate(model: QualityModel, raw: np.ndarray, truth: np.ndarray) -> QualityModel:
    """Fit slope and shift of the score to the labels by Newton steps."""
    x, at = np.column_stack([raw, np.ones(len(raw))]), np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(x @ at)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2)
        at = at + np.linalg.solve(curve, x.T @ (truth - p) - (at - [1.0, 0.0]))
    return QualityModel(model.weights, model.link, max(float(at[0]), 0.05), float(at[1]))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``).

    About ``sample`` labelled documents are chosen by hash over all labels.
    Held-out documents and null labels are never used; without any labels all
    texts score one half."""
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    share = int(min(1.0, sample / max(1, known.count())) * 1_000_000)
    # At most about ``sample`` short rows, so they may go to every executor.
    picked = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).dropDuplicates(["doc_id"]))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 128):
                lines, size, count = line_features(batch.column("text").to_pylist())
                ends = np.cumsum(count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("quality"),
                     pa.array([lines[e - n:e].astype(np.float32).tobytes() for e, n in zip(ends, count)], pa.binary()),
                     pa.array([size[e - n:e].astype(np.int64).tobytes() for e, n in zip(ends, count)], pa.binary())],
                    names=["doc_id", "quality", "lines", "size"])

    width = 3 * OWN + 1
    rows = sorted(texts.join(picked, "doc_id").mapInArrow(features, "doc_id long, quality int, lines binary, size binary")
                  .toLocalIterator(), key=lambda r: (r.doc_id, len(r.lines)))
    if not rows:
        return QualityModel(np.zeros(width), np.zeros((2, 2)))
    lines = np.concatenate([np.frombuffer(r.lines, np.float32) for r in rows]).astype(np.float64).reshape(-1, width)
    size, count = np.concatenate([np.frombuffer(r.size, np.int64) for r in rows]), np.array([len(r.size) // 8 for r in rows])
    truth = np.array([r.quality for r in rows])
    chains = np.concatenate([[CHAIN] * (n // CHAIN) + [n % CHAIN] * bool(n % CHAIN) for n in count.tolist()]).astype(int)
    model = fit_chain(lines, np.repeat(truth, count), chains)
    return calibrate(model, model.raw(lines @ model.weights, size, count), truth)


def quality_of(model: QualityModel):
    """A function from a text column to its quality between 0 and 1."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [model.score(pc.fill_null(text[i:i + 512], "").to_pylist()) for i in range(0, len(text), 512)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return lambda column: score(F.col(column).cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, accept: float = ACCEPT) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    The score is the calibrated probability that the document is good, and
    ``predicted`` is 1 from ``accept`` on.  A null text is an empty one and
    has one empty line.  Equal texts get equal scores; held-out documents are
    not learned from.
    """
    score = quality_of(train_quality_model(docs, labels, sample))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= accept).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """``docs`` that are predicted good, all columns kept."""
    return docs.where(quality_of(train_quality_model(docs, labels))("text") >= accept)


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
