"""Packing token sequences by minimum bin slack.

Texts are encoded and cut where they exceed a sequence; each piece is stored
with its length and its place among the task's pieces of that length.  Which
lengths go together depends only on how many pieces of each length there are,
at most one count per possible length.  For each sequence, starting from the
longest piece left, subset-sum dynamic programming on a bitset finds the
fullest combination of the lengths that are left.  The same combination stays
the fullest until one of its lengths runs out, so it is taken that many times at
once.  Pieces then find their sequence from their rank within their length; no
group of pieces ever meets in one task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.bpe import byte_symbols
from storelens.llm.common import read_table, slices, stored

CAPACITY = 1024
END = 2
# The rule by which byte-level vocabularies of this family split a text.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(file: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, from the content of a tokenizer file.

    The fast encoder gives up on very long white space; such a text is left to
    the slower library that defines the ids."""
    parsed = json.loads(file)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    slow: list[Tokenizer] = []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not slow:
                slow.append(Tokenizer.from_str(file))
                slow[0].no_truncation()
                slow[0].no_padding()
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)
    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END,
                 keep_ids: bool = False) -> DataFrame:
    """Encode each whole ``text``, append id ``end`` and cut what exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32, part, place`` (and
    ``ids`` with ``keep_ids``): all pieces of a document hold ``capacity`` ids
    but the first, which may be shorter.  ``part`` and ``place`` number the
    pieces of one length within one task.  A null or empty text is one piece
    with the end id alone.  Rows may repeat; each is packed.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(shared.value)
        part, used = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for batch in slices(whole, 256):
                rows = []
                texts = pc.fill_null(batch.column("text"), "").to_pylist()
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                    ids = np.append(encode(text), np.uint32(end)).astype("<u4")
                    start, piece = 0, 0
                    while start < len(ids):
                        length = (len(ids) - start) % capacity or capacity
                        own = ids[start:start + length].tobytes()
                        rows.append((doc_id, piece, start, length, crc32(own), part, int(used[length]), own))
                        used[length] += 1
                        start, piece = start + length, piece + 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)]
                if keep_ids:
                    columns[-1] = pa.array([np.frombuffer(r[-1], "<u4").astype(np.int32) for r in rows], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(columns if keep_ids else columns[:-1], names=_NAMES[:len(columns) - (not keep_ids)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(make, schema + ", ids array<int>" * keep_ids)


_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place", "ids"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``capacity``.

    Bit s of ``reach`` is set when some combination sums to s."""
    reach, full, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        if length > capacity:
            continue
        steps.append((length, reach))
        for _ in range(min(counts[length], capacity // length)):
            wider = reach | (reach << length) & full
            if wider == reach:
                break
            reach = wider
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def combinations_of(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Every combination of lengths with how often it is packed."""
    left, out = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({k: v for k, v in left.items() if v}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        out.append((chosen, times))
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return out


def _spans(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """For each length, which ranks go to which run of sequences, sorted by (length, first rank)."""
    taken, sequence, rows = dict.fromkeys(counts, 0), 0, []
    for chosen, times in combinations_of(counts, capacity):
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "each", "sequence", "offset"), columns))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece of a stored ``token_pieces`` table its sequence and offset.

    Adds ``sequence_id`` (0, 1, ...) and ``offset`` (place of the piece's first
    id in its sequence, without gaps) and keeps every other column but ``part``
    and ``place``.  An empty table gives an empty result.
    """
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    spans = _spans(counts, capacity)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, at = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        i = np.searchsorted((spans["length"] << 48) | spans["rank"], (size << 48) | at, side="right") - 1
        times, slot = np.divmod(at - spans["rank"][i], spans["each"][i])
        return pa.StructArray.from_arrays([pa.array(spans["sequence"][i] + times), pa.array(spans["offset"][i] + slot * size)],
                                          names=["sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("part", "place")]
    return (pieces.join(before, ["part", "length"]).withColumn("__at", place("length", F.col("place") + F.col("before")))
            .select(*kept, "__at.sequence_id", "__at.offset"))


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END,
               keep_ids: bool = False) -> DataFrame:
    """Encode, cut and pack whole texts into sequences of at most ``capacity`` ids."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, end, keep_ids), "token-pieces"), capacity)


def packing_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a packed sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_texts(read_table(spark, base_dir, "documents"), path)
