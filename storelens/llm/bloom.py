"""A Bloom filter over 64-bit keys with two planes: cells hit at least once,
and cells hit at least twice.

Each task turns its keys into compressed pieces of both planes, which are
merged piece by piece; a task's pieces are never larger than its keys, however
large the filter is.  A key that occurs twice always hits its cells twice, so
the second plane never misses a repeated key.  It may name a key that does not
repeat, which callers must allow for.

The finished plane is the only thing that is sent to every executor.  It has
``BITS_PER_KEY`` bits per key up to ``max_bits`` in all; beyond that number of
keys it names more keys falsely, and results built on it stay the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
PROBES = 4
PIECE = 1 << 20  # cells per merged piece


def cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """The ``PROBES`` cells of each key, as an array of shape (keys, PROBES)."""
    with np.errstate(over="ignore"):
        first = keys.astype(np.uint64)
        first = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        step = ((first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)
        hit = (first >> np.uint64(17))[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (hit >> np.uint64(9)) & np.uint64(bits - 1)


def _pieces(bits: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = [cells(b.column(0).to_numpy(zero_copy_only=False), bits).ravel() for b in batches]
        if not hits:
            return
        hit = np.sort(np.concatenate(hits))
        again = hit[1:][hit[1:] == hit[:-1]]
        number = (hit // np.uint64(PIECE)).astype(np.int64)
        for piece in np.unique(number):
            low, high = np.uint64(piece * PIECE), np.uint64((piece + 1) * PIECE)
            planes = []
            for found in (hit, again):
                plane = np.zeros(PIECE, dtype=bool)
                part = found[np.searchsorted(found, low):np.searchsorted(found, high)]
                plane[(part - low).astype(np.int64)] = True
                planes.append(zlib.compress(np.packbits(plane).tobytes(), 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece], pa.int64()), *(pa.array([p], pa.binary()) for p in planes)],
                names=["piece", "once", "twice"])
    return make


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (np.frombuffer(zlib.decompress(row[k]), np.uint8) for k in ("once", "twice"))
            if row["piece"] not in planes:
                planes[row["piece"]] = [once.copy(), twice.copy()]
            else:
                held = planes[row["piece"]]
                held[1] |= twice | (held[0] & once)
                held[0] |= once
    for piece, held in planes.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([piece], pa.int64()), *(pa.array([zlib.compress(p.tobytes(), 1)], pa.binary()) for p in held)],
            names=["piece", "once", "twice"])


def bloom_test(keys: DataFrame, count: int, repeated: bool = False, max_bits: int = 1 << 30):
    """Build a filter over the one ``bigint`` column of ``keys`` and return a
    function from a key column to a boolean column: was the key possibly there
    (``repeated``: there twice)?  ``count`` is the number of keys."""
    bits = PIECE
    while bits < min(count * BITS_PER_KEY, max_bits):
        bits *= 2
    schema = "piece long, once binary, twice binary"
    merged = (keys.mapInArrow(_pieces(bits), schema).repartition("piece").mapInArrow(_merge, schema)
              .select("piece", F.col("twice" if repeated else "once").alias("plane")))
    plane = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():   # at most ``max_bits`` in all
        start = row.piece * PIECE // 8
        plane[start:start + PIECE // 8] = np.frombuffer(zlib.decompress(row.plane), np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(plane)

    @F.arrow_udf("boolean")
    def test(key: pa.Array) -> pa.Array:
        hit = cells(key.to_numpy(zero_copy_only=False), bits).astype(np.int64)
        found = (shared.value[hit >> 3] >> (7 - (hit & 7)).astype(np.uint8)) & 1
        return pa.array(found.all(axis=1))

    def column(key: Column) -> Column:
        return test(key)

    return column


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``dropped``.  Rows that the filter
    clears pass straight through; only the few others are joined."""
    keys = dropped.select(F.xxhash64("doc_id").alias("key"))
    possibly = bloom_test(keys, dropped.count())(F.xxhash64("doc_id"))
    rest = docs.where(possibly).join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return docs.where(~possibly).unionByName(rest)
