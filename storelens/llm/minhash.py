"""Near-duplicates by Jaccard similarity, found with bottom-k sketches.

Every text is a set of word shingles, hashed once.  The ``KEPT`` smallest hashes
of a set are its sketch: a random sample that two similar sets mostly share.

1. Texts with equal sets are one class; only one of each goes on.
2. Inverted lists of the retained hashes bring classes together.  Two linked
   sketches share at least ``sure_overlap`` hashes, so each class is listed only
   under its rarest ones: leaving out one less than that many of the commonest
   cannot hide a link.  A class whose hashes are nearly all its own is in no list.
3. Within a list, the sketch of the union of two sets estimates their
   similarity.  Lists of more than ``LONG`` classes are not compared here; their
   classes all go on.
4. Classes that may be linked form groups, and the full sets of a group are
   compared exactly.  Large groups are cut into blocks and every pair of blocks
   is a task of its own.

The work of step 4 grows with the square of a group of *different* texts that
are all alike; equal texts never add to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from storelens.llm.bloom import bloom_test
from storelens.llm.common import read_table, slices, stored
from storelens.llm.simhash import forest
from storelens.operators.graph import connected_components

WORDS = 5              # words in a shingle
PERCENT = 85           # least similarity of linked texts
KEPT = 64              # hashes in a sketch
LONG = 256             # classes in a list that are still compared by their sketches
BLOCK = 256            # classes of a group that are compared in one task ...
BLOCK_HASHES = 1 << 22  # ... and the hashes of their sets
NONE = np.int64(2**63 - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of UTF-8 ``text``, as sorted 63-bit hashes."""
    found = np.array([xxh64_intdigest(w) for w in text.lower().split()], np.uint64)
    if not len(found):
        return np.zeros(0, np.int64)
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ found[i:len(found) - width + 1 + i]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(1)).view(np.int64))


def sure_overlap(kept: int = KEPT, percent: int = PERCENT, missed: float = 1e-7) -> int:
    """How many of ``kept`` sampled hashes two linked sets share, but for a
    chance of ``missed`` for sets that are only just similar enough."""
    share, tail = percent / 100, 0.0
    for n in range(kept + 1):
        tail += comb(kept, n) * share ** n * (1 - share) ** (kept - n)
        if tail > missed:
            return max(n, 1)
    return kept


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for whole in batches:
        for batch in slices(whole, 256):
            yield batch, pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()


def _sketches(words: int, kept: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            sets = [shingles(t, words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([s[:kept] for s in sets], pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "same", "sketch"])
    return make


def union_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of the sets behind rows of ``a`` and ``b``: the
    shared part of their union's smallest hashes.  Short sketches are complete
    sets and end in ``NONE``."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    shared = ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] != NONE)).sum(axis=1)
    covered = np.minimum(np.minimum(a[:, -1], b[:, -1]), NONE - 1)[:, None]
    return shared / np.maximum((a <= covered).sum(axis=1) + (b <= covered).sum(axis=1) - shared, 1)


def _likely_links(kept: int, least: float):
    """Pairs under each value whose sketches look alike; rows come sorted by value."""
    def pairs(value: np.ndarray, node: np.ndarray, sketch: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, at, gap = [], np.arange(len(value)), 1
        while len(at := at[at + gap < len(value)]) and len(at := at[value[at] == value[at + gap]]):
            found.append(np.stack([at, at + gap]))
            gap += 1
        if not found:
            return
        rows = np.concatenate(found, axis=1)
        ends = np.sort(node[rows], axis=0)
        rows = rows[:, np.unique(ends, axis=1, return_index=True)[1]]
        near = [part[:, union_similarity(sketch[part[0]], sketch[part[1]]) >= least]
                for part in np.array_split(rows, rows.shape[1] // 16_384 + 1, axis=1)]
        src, dst = forest(*node[np.concatenate(near, axis=1)])
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            lists = batch.column("sketch")
            size = np.diff(lists.offsets.to_numpy())
            sketch = np.full((len(size), kept), NONE)
            sketch[np.arange(kept) < size[:, None]] = lists.flatten().to_numpy()
            now = [batch.column("value").to_numpy(), batch.column("node").to_numpy(), sketch]
            held = now if held is None else [np.concatenate(p) for p in zip(held, now)]
            done = np.searchsorted(held[0], held[0][-1])
            if done:
                yield from pairs(*(h[:done] for h in held))
                held = [h[done:] for h in held]
        if held is not None:
            yield from pairs(*held)
    return make


def overlaps(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """Sizes of the intersections of all ``sets`` with each other."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    column = np.cumsum(np.r_[False, np.diff(values[order]) != 0])
    often = np.bincount(column)[column] > 1
    owner, column = owner[order][often], np.unique(column[often], return_inverse=True)[1]
    shared = np.diag([float(len(s)) for s in sets])
    for start in range(0, int(column.max(initial=-1)) + 1, columns):
        low, high = np.searchsorted(column, [start, start + columns])
        holds = np.zeros((len(sets), columns), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        shared += np.where(np.eye(len(sets), dtype=bool), 0, holds @ holds.T)
    return shared


def _sets(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "part", "blocks")),
                 pa.array([shingles(t, words) for t in texts], pa.list_(pa.int64()))], names=["node", "part", "blocks", "hashes"])
    return make


def _links(percent: int):
    """Exact links among the sets of each task's groups; rows come sorted by group."""
    def compare(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        node, size = np.array([r[0] for r in rows]), np.array([len(r[1]) for r in rows])
        shared = overlaps([r[1] for r in rows])
        linked = 100 * shared >= percent * (size[:, None] + size - shared)
        src, dst = forest(*node[np.stack(np.nonzero(np.triu(linked, 1)))])
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            sets, nodes = batch.column("hashes"), batch.column("node").to_pylist()
            keys = zip(*(batch.column(c).to_pylist() for c in ("part", "low", "high")))
            for i, now in enumerate(keys):
                if now != key:
                    if len(held) > 1:
                        yield compare(held)
                    key, held = now, []
                held.append((nodes[i], sets[i].values.to_numpy()))
        if len(held) > 1:
            yield compare(held)
    return make


def likely_groups(classes: DataFrame, kept: int = KEPT, percent: int = PERCENT, long: int = LONG) -> DataFrame:
    """``node, component`` of the classes (``node, n_shingles, sketch``) that may
    be linked with another; no link crosses two components."""
    sure = sure_overlap(kept, percent)
    needed = F.least(F.lit(sure), F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    values = classes.select("node", needed.alias("needed"), F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = (values.join(counts, "value").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("held"), F.max("needed").alias("needed"))
              .select("node", F.explode(F.expr("slice(held, 1, greatest(size(held) - needed + 1, 0))")).alias("at")))
    listed = rarest.select("node", "at.value", "at.n")
    compared = (listed.where(F.col("n") <= long).join(classes.select("node", "sketch"), "node")
                .repartition("value").sortWithinPartitions("value")
                .select("value", "node", "sketch").mapInArrow(_likely_links(kept, sure / kept), "src long, dst long"))
    crowded = listed.where(F.col("n") > long)
    lowest = crowded.groupBy("value").agg(F.min("node").alias("dst"))
    links = stored(compared.unionByName(crowded.join(lowest, "value").where("node <> dst")
                                        .select(F.col("node").alias("src"), "dst")), "minhash-likely")
    return connected_components(links)


def exact_links(docs: DataFrame, groups: DataFrame, words: int = WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """Links ``src, dst`` that connect what the full sets of each group connect.
    ``groups`` names the documents by ``node`` and their ``component``."""
    total = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block), F.ceil(F.sum("n_shingles") / BLOCK_HASHES)).cast("int").alias("blocks"))
    members = stored(groups.join(total, "component")
                     .select(F.col("node").alias("doc_id"), F.col("component").alias("part"), "blocks"), "minhash-members")
    possibly = bloom_test(members.select(F.xxhash64("doc_id").alias("key")), members.count())(F.xxhash64("doc_id"))
    sets = (docs.where(possibly).join(members, "doc_id").select("doc_id", "part", "blocks", "text")
            .mapInArrow(_sets(words), "node long, part long, blocks int, hashes array<long>"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array(own))))
    placed = sets.withColumn("own", own).withColumn("other", other).select(
        "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "hashes")
    return (placed.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")
            .mapInArrow(_links(percent), "src long, dst long"))


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, kept: int = KEPT,
                   long: int = LONG, block: int = BLOCK) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs``: the size of its set, the smallest ``doc_id`` that links reach, and
    whether that is the document itself.  Texts are lower-cased in A-Z and cut at
    ASCII white space; a text with fewer words than a shingle is one shingle.  A
    null, empty or blank text has no shingle and is linked with nothing.  A row
    without a ``doc_id`` belongs to the documents with the same set, or to none
    (null).  Rows that repeat a ``doc_id`` are linked with each other.  Other
    columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = stored(texts.mapInArrow(_sketches(words, kept), "doc_id long, n_shingles long, same binary, sketch array<long>"),
                    "minhash-sketches")
    first = (marked.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("rows"))
             .where("node is not null"))
    classes = stored(marked.withColumnRenamed("doc_id", "node").join(first, ["node", "same"])
                     .dropDuplicates(["node", "same"]), "minhash-classes")
    groups = likely_groups(classes, kept, percent, long)
    sized = groups.join(classes.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node")
    reached = connected_components(exact_links(texts, sized, words, percent, block))
    # Only texts with a copy or a link belong to anything but themselves.
    named = stored(classes.join(reached, "node", "left").where("rows > 1 or component is not null")
                   .select("same", F.coalesce("component", "node").alias("component")), "minhash-labels")
    component = F.coalesce("component", "doc_id")
    return marked.drop("sketch").join(named, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def similar_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of texts that share nearly all shingles."""
    return similar_groups(read_table(spark, base_dir, "documents"))
