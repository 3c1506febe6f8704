"""SimHash near-duplicates found with the generalised pigeonhole principle.

A text's fingerprint has 64 bits; two fingerprints link when they differ in at
most ``max_distance`` bits.  To find links without comparing all pairs:

1. Bits that are correlated over all fingerprints are grouped, so that each
   group carries as little shared information as possible with the others.
2. Each group gets its own threshold t >= -1 (-1: not probed).  When the sum
   of t + 1 over the groups is ``max_distance`` + 1, every link differs in at
   most t bits in at least one group.  Dynamic programming picks the cheapest
   thresholds from the estimated number of candidates of each group.
3. Fingerprints are probed by (group, bits of the group with up to t flips).
   Those that meet are compared in full; only a spanning forest of the links
   that hold leaves a task, never all pairs.

A probe key that very many fingerprints share is not compared pair by pair.
Its fingerprints are linked through one-bit neighbours instead: two of them
differ in at most two bits exactly when they share such a neighbour, and those
keys spread over the whole cluster.  Connected components of the links, by
smallest ``doc_id``, are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storelens.llm.bloom import without_ids
from storelens.llm.common import read_table, slices, stored
from storelens.operators.graph import connected_components

BITS = 64
SEED = 42
WORDS = 3           # words in a shingle
MAX_DISTANCE = 2
DENSE = 2048        # fingerprints under one probe key that are still compared pair by pair
BLOCK = 65_536      # shingles whose bits are held at once


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """SimHash of UTF-8 ``text``: a bit is set if over half the shingles set it."""
    found = text.lower().split()
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    total = np.zeros(BITS, np.int64)
    for start in range(0, count, BLOCK):
        part = found[start:start + BLOCK + words - 1]
        grams = zip(*(part[i:] for i in range(words))) if len(part) >= words else [part]
        hashes = np.array([xxh64_intdigest(b" ".join(g), SEED) for g in grams], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > count).tobytes(), "big")


def _fingerprints(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
                codes = np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes)], names=["doc_id", "code"])
    return make


def unpack(codes: np.ndarray) -> np.ndarray:
    """Bits of each code, bit 0 first."""
    return np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = np.zeros((BITS, BITS))
    for batch in batches:
        for part in slices(batch, 65_536):
            bits = unpack(part.column(0).to_numpy()).astype(np.float32)
            both += bits.T @ bits
    i, j = np.triu_indices(BITS)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(both[i, j])], names=["i", "j", "n"])


def bit_statistics(codes: DataFrame) -> np.ndarray:
    """How many codes set bits i and j together, over all codes."""
    both = np.zeros((BITS, BITS))
    for r in codes.select("code").mapInArrow(_bit_counts, "i long, j long, n double").groupBy("i", "j").sum("n").collect():
        both[r[0], r[1]] = both[r[1], r[0]] = r[2]
    return both


def correlated_groups(both: np.ndarray, count: int, groups: int) -> list[list[int]]:
    """Split the bits into ``groups`` of like size, each grown from one bit by
    the bits most correlated with those it has."""
    mean = np.diag(both) / max(count, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    like = np.abs(both / max(count, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(like, 0)
    left, out = set(range(BITS)), []
    for g in range(groups):
        width = (len(left) + groups - g - 1) // (groups - g)
        first = max(left, key=lambda b: (like[b, sorted(left)].sum(), -b))
        own = [first]
        left.remove(first)
        while len(own) < width:
            best = max(left, key=lambda b: (like[b, own].sum(), -b))
            own.append(best)
            left.remove(best)
        out.append(sorted(own))
    return out


def candidate_costs(same: float, count: int, mean: np.ndarray, bits: list[int], most: int) -> list[float]:
    """Estimated cost of probing a group at thresholds -1, 0 .. ``most``: probes
    sent plus pairs compared.  ``same`` is the number of pairs that agree on the
    whole group; each tolerated flip of a bit adds pairs by that bit's odds."""
    p = mean[bits]
    odds = 2 * p * (1 - p) / np.maximum(p ** 2 + (1 - p) ** 2, 1e-9)
    ways = np.zeros(most + 1)
    ways[0] = 1
    for odd in odds:
        ways[1:] += ways[:-1] * odd
    return [0.0] + [count * sum(comb(len(bits), i) for i in range(t + 1)) + same * ways[:t + 1].sum()
                    for t in range(most + 1)]


def allocate(costs: list[list[float]], max_distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds with sum(t + 1) = ``max_distance`` + 1."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for share in range(max_distance + 2 - used):
                option = (total + cost[share], [*chosen, share - 1])
                step[used + share] = min(step.get(used + share, option), option)
        best = step
    return best[max_distance + 1]


def group_keys(codes: np.ndarray, bits: list[int]) -> np.ndarray:
    """The bits of one group of each code, packed to the low end."""
    key = np.zeros(len(codes), np.uint64)
    for place, bit in enumerate(bits):
        key |= ((codes >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return key


def _probes(plan: list[tuple[int, list[int], int]]):
    """Rows (part, key, code) for each (number, bits, threshold) of ``plan``."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 16_384):
                codes = batch.column(0).to_numpy().view(np.uint64)
                for number, bits, most in plan:
                    keys = group_keys(codes, bits)
                    for flips in range(most + 1):
                        for places in combinations(range(len(bits)), flips):
                            mask = np.uint64(sum(1 << p for p in places))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(codes), number, np.int32)), pa.array((keys ^ mask).view(np.int64)),
                                 pa.array(codes.view(np.int64))], names=["part", "key", "code"])
    return make


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each code to the smallest code that it reaches."""
    codes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(codes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(codes))
    return codes[linked], codes[label[linked]]


def _links(max_distance: int, dense: int):
    """Compare the codes under each key; the rows come sorted by (part, key)."""
    schema = ["src", "dst", "crowded"]

    def out(src: np.ndarray, dst: np.ndarray, crowded: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(src.view(np.int64)), pa.array(dst.view(np.int64)), pa.array(np.full(len(src), crowded))], names=schema)

    def compare(run: np.ndarray, code: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Within runs of equal ``run``: row i against i + 1, then i + 2, ..."""
        start = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        size = np.repeat(np.diff(np.r_[start, len(run)]), np.diff(np.r_[start, len(run)]))
        if (crowd := size > dense).any():
            members = np.unique(code[crowd])
            yield out(members, members, True)
            run, code = run[~crowd], code[~crowd]
        at, gap, found = np.arange(len(run) - 1), 1, []
        while len(at := at[at + gap < len(run)]) and len(at := at[run[at] == run[at + gap]]):
            differ = code[at] ^ code[at + gap]
            near = at[(np.bitwise_count(differ) <= max_distance) & (differ != 0)]
            found.append((code[near], code[near + gap]))
            gap += 1
            if sum(len(f[0]) for f in found) > 1_000_000:
                found = [forest(*(np.concatenate(side) for side in zip(*found)))]
        if found and (sides := [np.concatenate(side) for side in zip(*found)])[0].size:
            yield out(*forest(*sides), False)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            part, key, code = (batch.column(i).to_numpy() for i in range(3))
            now = np.stack([part.astype(np.int64), key, code])
            held = now if held is None else np.concatenate([held, now], axis=1)
            last = (held[0] == held[0, -1]) & (held[1] == held[1, -1])
            if last.all() and held.shape[1] > 4 * dense:
                yield out(np.unique(held[2]), np.unique(held[2]), True)
                held = held[:, :dense + 1]   # what follows of this key is crowded too
            elif not last.all():
                done, held = held[:, ~last], held[:, last]
                if done.shape[1]:
                    change = np.any(done[:2, 1:] != done[:2, :-1], axis=0)
                    yield from compare(np.r_[0, np.cumsum(change)], done[2].view(np.uint64))
        if held is not None and held.shape[1] > 1:
            change = np.any(held[:2, 1:] != held[:2, :-1], axis=0)
            yield from compare(np.r_[0, np.cumsum(change)], np.ascontiguousarray(held[2]).view(np.uint64))
    return make


def _plan(codes: DataFrame, max_distance: int) -> list[tuple[int, list[int], int]]:
    """The bit groups to probe with their thresholds, cheapest by estimate."""
    count = codes.count()
    both = bit_statistics(codes)
    layouts = [correlated_groups(both, count, n) for n in sorted({max(1, max_distance), max_distance + 1})]
    every = [(i, bits, 0) for i, bits in enumerate(g for layout in layouts for g in layout)]
    same = {r.part: float(r.pairs) for r in
            codes.select("code").mapInArrow(_probes(every), "part int, key long, code long")
            .groupBy("part", "key").count().groupBy("part")
            .agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs")).collect()}
    mean = np.diag(both) / max(count, 1)
    options, first = [], 0
    for layout in layouts:
        costs = [candidate_costs(same.get(first + i, 0.0), count, mean, bits, max_distance) for i, bits in enumerate(layout)]
        cost, chosen = allocate(costs, max_distance)
        options.append((cost, [(i, bits, t) for i, (bits, t) in enumerate(zip(layout, chosen)) if t >= 0]))
        first += len(layout)
    return min(options, key=lambda o: o[0])[1]


def near_links(codes: DataFrame, max_distance: int = MAX_DISTANCE, dense: int = DENSE) -> DataFrame:
    """Links ``src, dst`` that connect exactly the codes (column ``code``,
    distinct) that are connected by steps of at most ``max_distance`` bits."""
    found = stored(codes.select("code").mapInArrow(_probes(_plan(codes, max_distance)), "part int, key long, code long")
                   .repartition("part", "key").sortWithinPartitions("part", "key", "code")
                   .mapInArrow(_links(max_distance, dense), "src long, dst long, crowded boolean"), "simhash-links")
    links = found.where("not crowded").select("src", "dst")
    crowded = found.where("crowded").select(F.col("src").alias("code")).distinct()
    if max_distance % 2 and not crowded.isEmpty():
        raise ValueError("an odd distance is not supported where more than `dense` fingerprints share a probe key")
    # Half the distance each: balls of that radius meet exactly when the codes are near.
    flips = [0, *(1 << i for i in range(BITS))]
    for _ in range(1, max_distance // 2):
        flips = sorted({a ^ b for a in flips for b in (0, *(1 << i for i in range(BITS)))})
    signed = [f - (1 << BITS) if f >= 1 << (BITS - 1) else f for f in flips]
    around = crowded.select("code", F.explode(F.array(*[F.lit(f).cast("long") for f in signed])).alias("flip"))
    around = around.select("code", F.col("code").bitwiseXOR(F.col("flip")).alias("near"))
    lowest = around.groupBy("near").agg(F.min("code").alias("dst"), F.max("code").alias("most")).where("dst <> most")
    return links.unionByName(around.join(lowest, "near").where("code <> dst")
                             .select(F.col("code").alias("src"), "dst").distinct())


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, max_distance: int = MAX_DISTANCE,
                          dense: int = DENSE) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``:
    the fingerprint in hexadecimal and the smallest ``doc_id`` that links
    reach, the document itself included.  Texts are lower-cased in A-Z and cut
    at ASCII white space; a text with fewer words than a shingle is one
    shingle, and a null, empty or blank text has fingerprint zero.  Rows with
    a null ``doc_id`` are grouped but never name a group; rows that repeat a
    ``doc_id`` are grouped like any others.  ``max_distance`` must be even
    where more than ``dense`` fingerprints can share a probe key.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = stored(ids.mapInArrow(_fingerprints(words), "doc_id long, code long"), "simhash-codes")
    codes = stored(marked.groupBy("code").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    links = stored(near_links(codes, max_distance, dense), "simhash-forest")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    reached = connected_components(links, nodes)
    linked = codes.join(reached, codes.code == reached.node).select("code", "first", "component")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "component").select("code", "component_id")
    labels = stored(codes.join(named, "code", "left")
                    .select("code", F.coalesce("component_id", "first").alias("component_id")), "simhash-labels")
    return marked.join(labels, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group, all columns kept."""
    groups = near_duplicate_groups(docs, words, max_distance)
    return without_ids(docs, stored(groups.where("doc_id <> component_id").select("doc_id"), "dropped-near-copies"))


def simhash_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near-duplicates."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
