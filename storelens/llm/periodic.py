"""Finds stretches of text that repeat themselves and keeps one copy of each.

A run is a stretch of words that repeats with a period: every word equals the
one a period later.  Runs must hold their period at least ``TIMES`` times and
have at least ``SHORTEST`` words, and cannot be extended on either side.

For each period, a run covers a whole step of a grid whose width grows with
the period, so testing the grid points alone finds every run; all periods
together have a harmonic sum of points.  How far the words at a grid point and
one period later agree is a longest common extension.  It is answered from the
suffixes that start at a difference cover: for any two places, both reach a
sampled suffix after the same few words.  Only sampled suffixes are sorted; the
least common prefix between two of them is a range minimum in a sparse table.
Nearly all grid points fail within those few words, so suffixes are sorted only
for texts with a point that does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import slices

SHORTEST = 24      # words in a run
TIMES = 3          # periods in a run
STEP = 13          # the cover's differences reach every number below it
COVER = (0, 1, 3, 9)
WORDS = 1 << 19    # words that are searched at once
POINTS = 1 << 18   # grid points that are extended at once


def agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: int | np.ndarray, way: int = 1) -> np.ndarray:
    """How many words from ``i`` and ``j`` on are equal, up to ``most``."""
    count = np.zeros(len(i), np.int64)
    most = np.broadcast_to(most, len(i))
    live = np.flatnonzero(most > 0)
    while len(live):
        live = live[words[i[live] + way * count[live]] == words[j[live] + way * count[live]]]
        count[live] += 1
        live = live[count[live] < most[live]]
    return count


def ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks, from 1, of the pairs in lexicographic order."""
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1] + 1


class Extensions:
    """Longest common extensions over ``words``, which must end in a word that
    occurs once and be followed by nothing that is compared."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        rank, width = ranks(words - words.min(), np.zeros(1, np.int64)), 1
        while width < STEP:   # name every block of STEP words
            ahead = min(width, STEP - width)
            rank, width = ranks(rank, np.append(rank[ahead:], np.zeros(min(ahead, len(rank)), np.int64))), width + ahead
        place = np.flatnonzero(np.isin(np.arange(len(words)) % STEP, COVER))
        self.number = np.full(len(words), len(place))
        self.number[place] = np.arange(len(place))
        levels, hops = [ranks(rank[place], np.zeros(1, np.int64))], []
        while levels[-1].max() < len(place):   # double the blocks until all suffixes differ
            ahead = place + (STEP << len(hops))
            hops.append(np.where(ahead < len(words), self.number[np.minimum(ahead, len(words) - 1)], len(place)))
            levels.append(ranks(levels[-1], np.append(levels[-1], 0)[hops[-1]]))
        self.rank = levels[-1] - 1
        order = np.argsort(self.rank)
        left, right = order[:-1], order[1:]
        length = np.zeros(len(left), np.int64)
        for k in reversed(range(len(levels) - 1)):
            a, b = (np.append(levels[k], 0)[side] for side in (left, right))
            same = (a == b) & (a > 0)
            length += np.where(same, STEP << k, 0)
            left, right = (np.where(same, np.append(hops[k], len(place))[side], side) for side in (left, right))
        at = np.append(place, len(words) - 1)
        self.least = [length + agreeing(words, at[left], at[right], STEP)]
        while 2 << len(self.least) - 1 <= len(length):
            before, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(before[:-half], before[half:]))
        offsets = np.arange(STEP)
        sampled = np.isin(offsets, COVER)
        both = sampled[(offsets[:, None, None] + offsets) % STEP] & sampled[(offsets[None, :, None] + offsets) % STEP]
        self.reach = both.argmax(axis=2)

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from ``i`` and from ``j`` on are equal, for ``i`` < ``j``."""
        near = self.reach[i % STEP, j % STEP]
        count = agreeing(self.words, i, j, near)
        far = np.flatnonzero(count == near)
        a, b = self.rank[self.number[i[far] + near[far]]], self.rank[self.number[j[far] + near[far]]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            some = level == k
            table = self.least[k]
            count[far[some]] += np.minimum(table[low[some]], table[high[some] - (1 << k)])
        return count


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array with a word of its own around each, and their starts."""
    marks = iter(range(-1, -2 - len(texts) - 2 * STEP, -1))
    parts: list = [[next(marks) for _ in range(STEP)]]
    for text in texts:
        parts += [text, [next(marks)]]
    starts = STEP + np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    return np.concatenate([*parts, [next(marks) for _ in range(STEP)]]).astype(np.int64), starts


def grid_points(words: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Grid points, periods and grid widths that the nearest words do not rule
    out.  Texts come longest first, so those that can hold a period come first."""
    found, total = [], 0
    for period in range(1, int(sizes[0]) // TIMES + 1):
        length = max(SHORTEST, TIMES * period)
        fit = np.searchsorted(-sizes, -length, side="right")
        if not fit:
            break
        width, end = length - period, starts[fit - 1] + sizes[fit - 1]
        hit = np.flatnonzero(words[STEP:end - period:width] == words[STEP + period:end:width]) * width + STEP
        found.append(np.stack([hit, np.full(len(hit), period), np.full(len(hit), width)]))
        total += len(hit)
        if total > POINTS:
            yield _not_ruled_out(words, found)
            found, total = [], 0
    if found:
        yield _not_ruled_out(words, found)


def _not_ruled_out(words: np.ndarray, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, period, width = np.concatenate(found, axis=1)
    after = agreeing(words, at, at + period, STEP)
    before = agreeing(words, at - 1, at + period - 1, STEP, -1)
    open_ended = (after == STEP) | (before == STEP) | (after + before >= width)
    return at[open_ended], period[open_ended], width[open_ended]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Rows (start, length, smallest period) of all runs of each text, a text
    being an array of word numbers; sorted by start, then period."""
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= SHORTEST), key=lambda i: -len(texts[i]))
    for indexed in (False, True):
        if not order:
            return out
        words, starts = joined([texts[i] for i in order])
        sizes = np.array([len(texts[i]) for i in order])
        if not indexed:   # first pass: which texts need their suffixes sorted?
            suspects = [np.unique(np.searchsorted(starts, at, side="right") - 1) for at, _, _ in grid_points(words, sizes, starts)]
            order = [order[k] for k in np.unique(np.concatenate([*suspects, np.zeros(0, np.int64)])).astype(int)]
    extensions, runs = Extensions(words), []
    for at, period, width in grid_points(words, sizes, starts):
        # Only the first grid point of a run counts.
        low = np.maximum(at - width, 0)
        new = low + extensions.ahead(low, low + period) < at
        at, period, low = at[new], period[new], low[new] + 1
        stop = at + extensions.ahead(at, at + period) + period
        high = at.copy()
        while (open_ := low < high).any():   # where the run starts
            middle = (low + high) // 2
            inside = middle + extensions.ahead(middle, middle + period) >= at
            high = np.where(open_ & inside, middle, high)
            low = np.where(open_ & ~inside, middle + 1, low)
        long = stop - low >= np.maximum(SHORTEST, TIMES * period)
        runs.append(np.stack([low, stop - low, period])[:, long])
    start, length, period = np.concatenate(runs, axis=1)
    by = np.lexsort([period, length, start])
    first = np.r_[True, (np.diff(start[by]) != 0) | (np.diff(length[by]) != 0)][:len(by)]
    start, length, period = start[by][first], length[by][first], period[by][first]
    owner = np.searchsorted(starts, start, side="right") - 1
    for k in np.unique(owner):
        own = owner == k
        rows = np.stack([start[own] - starts[k], length[own], period[own]], axis=1)
        out[order[k]] = rows[np.lexsort([rows[:, 2], rows[:, 0]])]
    return out


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without what runs repeat after their first period."""
    if not len(runs):
        return b" ".join(words)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)])


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def search() -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        runs = find_runs([np.array([numbers.setdefault(w, len(numbers)) for w in t], np.int64) for t in texts])
        flat = np.concatenate(runs)
        lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, runs)]).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(_RUN)))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), lists,
             pa.array(map(collapsed, texts, runs), pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    ids, texts, size = [], [], 0
    for whole in batches:
        for batch in slices(whole, 64):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()):
                words = text.split()
                ids.append(doc_id)
                texts.append(words)
                size += len(words)
                if size >= WORDS:
                    yield search()
                    ids, texts, size = [], [], 0
    if ids:
        yield search()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every whole text and the text without their repeats.

    Returns ``doc_id, n_words, runs, collapsed`` for every row of ``docs``.
    ``runs`` holds ``start`` (number of the first word, from 0), ``length`` and
    smallest ``period`` in words, by start, then period.  Words are separated by
    ASCII white space and compared as they are.  ``collapsed`` joins the words
    that no run repeats by one blank.  A null, empty or blank text has no words
    and no runs.  Rows are treated one by one, so rows without a ``doc_id`` and
    repeated rows keep their own results; other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _searched, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One short row per text of ``collapse_runs``: the number of runs, the run
    that repeats most often (then the first, then the shortest period; nulls
    without runs), and hashes of the list of runs and of the collapsed text."""
    strongest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("times"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("top"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
