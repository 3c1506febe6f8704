"""Document fingerprints from prefix polynomial hashes.

For code points c(0), c(1), ... the prefix array holds
P(i) = sum of c(j) * B^j for j < i, modulo a prime.  The hash of any span
[i, j) is (P(j) - P(i)) * B^-i, so spans of any two texts are compared in
constant time, and the longest common extension of two positions is found by
binary search.

A fingerprint holds the hash of the whole text and the smallest hashes of its
windows, from which the share of text that two documents have in common is
estimated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 754_974_721)   # two hashes together make chance matches negligible
WINDOW = 24    # code points
SKETCH = 64    # window hashes kept in a fingerprint


def modulo(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME for x < 2^63, without division."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.minimum(x, x - PRIME)   # wraps to a large number below PRIME


class Powers:
    """Powers of a base and of its inverse, extended as longer texts come."""

    def __init__(self, base: int):
        self.steps = (base, pow(base, -1, int(PRIME)))
        self.up, self.down = (np.ones(1, np.uint64) for _ in range(2))

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            self.up, self.down = (np.concatenate([p, modulo(p * np.uint64(pow(s, size, int(PRIME))))])
                                  for p, s in zip((self.up, self.down), self.steps))


POWERS = [Powers(b) for b in BASES]


class Prefixes:
    """Prefix hashes of one text."""

    def __init__(self, text: str):
        self.points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(self.points)
        self.sums = []
        for powers in POWERS:
            powers.reach(self.n + 1)
            terms = modulo(self.points * powers.up[:self.n])
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), modulo(np.cumsum(terms, dtype=np.uint64))]))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of code points [start, end), equal for equal spans of any text."""
        return tuple((int(s[end]) - int(s[start])) * int(p.down[start]) % int(PRIME) for s, p in zip(self.sums, POWERS))

    def windows(self, start: int, end: int, size: int = WINDOW) -> np.ndarray:
        """Hashes of all windows inside [start, end), as 62-bit numbers."""
        if end - start < size:
            return np.zeros(0, np.uint64)
        first, second = (modulo((s[start + size:end + 1] + PRIME - s[start:end - size + 1]) * p.down[start:end - size + 1])
                         for s, p in zip(self.sums, POWERS))
        return (first << np.uint64(31)) | second


def common_extension(a: Prefixes, i: int, b: Prefixes, j: int) -> int:
    """Length of the longest common span that starts at ``i`` in a and ``j`` in b."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def smallest(hashes: np.ndarray, keep: int = SKETCH) -> np.ndarray:
    """The ``keep`` smallest distinct values of the scrambled ``hashes``."""
    with np.errstate(over="ignore"):
        mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    if len(mixed) > 8 * keep:
        part = np.unique(np.partition(mixed, 4 * keep)[:4 * keep])
        if len(part) >= keep:
            return part[:keep]
    return np.unique(mixed)[:keep]


def likeness(a: np.ndarray, b: np.ndarray, keep: int = SKETCH) -> float:
    """Estimated share (0 to 1) of windows that two sketched texts have in common."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    times = np.unique(np.concatenate([a, b]), return_counts=True)[1][:keep]
    shared = (times == 2).mean()
    return float(2 * shared / (1 + shared))


def written(whole: tuple[int, ...], sketch: np.ndarray) -> str:
    return "".join(f"{h:08x}" for h in whole) + sketch.astype(">u4").tobytes().hex()


def sketch_in(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint[8 * len(BASES):]), ">u4")


def all_windows(text: Prefixes) -> np.ndarray:
    """Hashes of all windows; a text shorter than a window is a window of its own."""
    if 0 < text.n < WINDOW:
        first, second = text.span(0, text.n)
        return np.array([first << 31 | second], np.uint64)
    return text.windows(0, text.n)


def compared(own: str, other: str) -> tuple[str, str, float, int]:
    """Fingerprints of two texts, their likeness and the length of their common start."""
    a, b = Prefixes(own), Prefixes(other)
    start = common_extension(a, 0, b, 0)
    first = all_windows(a)
    if start > WINDOW:   # windows of the common start are known
        second = np.concatenate([first[:start - WINDOW + 1], b.windows(start - WINDOW + 1, b.n)])
    else:
        second = all_windows(b)
    first, second = smallest(first), smallest(second)
    return (written(a.span(0, a.n), first), written(b.span(0, b.n), second), likeness(first, second), start)


COMPARISON = "fingerprint string, other_fingerprint string, likeness double, shared_start long"


def compare_texts(own: Column, other: Column) -> Column:
    """Compare two text columns: a struct of ``fingerprint, other_fingerprint,
    likeness, shared_start``.

    Fingerprints of equal texts are equal.  ``likeness`` (0 to 1) estimates the
    share of windows that both texts have in common, ``shared_start`` is the
    length of their longest common start in code points.  A null text is an
    empty one; two empty texts are alike (1), an empty one and another are not
    (0).  Whole texts are hashed, whatever their length.
    """
    @F.arrow_udf(COMPARISON)
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = [compared(a.as_py(), b.as_py()) for a, b in zip(left, right)]
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.string(), pa.string(), pa.float64(), pa.int64()]
        names = ["fingerprint", "other_fingerprint", "likeness", "shared_start"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return compare(*[F.coalesce(c.cast("string"), F.lit("")) for c in (own, other)])


def fingerprint_likeness(own: Column, other: Column) -> Column:
    """Likeness (0 to 1) of the texts behind two fingerprints; NULL if either is missing."""
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array([None if a is None or b is None else likeness(sketch_in(a), sketch_in(b)) for a, b in pairs], pa.float64())

    return compare(own, other)
