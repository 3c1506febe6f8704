"""Audits how far the vocabularies of a language's sources lie apart.

Each task folds its whole documents into stripes: a hash table from a term to
the number of documents that hold it and its count per source.  A table that
grows too large is written out and begun anew, so memory stays bounded, and a
frequent term leaves a task as one stripe however often it occurs.  Stripes are
merged by term, and every merged stripe adds its share to the distance of each
pair of sources, and names the sources that use the term more than others do.

Shares are whole billionths, smoothed so that a term that a source never uses
counts as ``SMOOTHING`` occurrences; all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table, slices, stored

LEAST_DOCUMENTS = 30   # of a language that hold a term
SMOOTHING = 5
TOP = 50               # terms reported for each source
HELD = 500_000         # source counts in one task's stripes
TILE = 1024            # sources whose distances are summed in one task
CELLS = 1 << 20        # shares held at once
# A-Z become a-z; every other ASCII character but a-z parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

_ENTRY = pa.struct([("source", pa.string()), ("n", pa.int64())])


def _stripes(held: int):
    def written(stripes: dict[str, dict[bytes, list]]) -> Iterator[pa.RecordBatch]:
        rows = [(lang, term, docs, counts) for lang, terms in stripes.items() for term, (docs, counts) in terms.items()]
        for start in range(0, len(rows), 50_000):
            langs, terms, docs, counts = zip(*rows[start:start + 50_000])
            entries = pa.StructArray.from_arrays(
                [pa.array([s for c in counts for s in c], pa.string()), pa.array([n for c in counts for n in c.values()], pa.int64())],
                fields=list(_ENTRY))
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(docs, pa.int64()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, counts)]).astype(np.int32), entries)],
                names=["lang", "term", "docs", "entries"])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict[str, dict[bytes, list]] = {}
        size = 0
        for whole in batches:
            for batch in slices(whole, 256):
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                    terms = stripes.setdefault(lang, {})
                    for term, n in Counter(text.translate(TERM_BYTES).split()).items():
                        stripe = terms.get(term)
                        if stripe is None:
                            terms[term] = [1, {source: n}]
                            size += 1
                        else:
                            counts = stripe[1]
                            stripe[0] += 1
                            if source in counts:
                                counts[source] += n
                            else:
                                counts[source] = n
                                size += 1
                    if size > held:
                        yield from written(stripes)
                        stripes, size = {}, 0
        yield from written(stripes)
    return make


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(1e9 * (count + SMOOTHING) / (total + SMOOTHING * terms)), by long
    division in steps of a thousand, so that no product overflows."""
    rest, divisor = counts + SMOOTHING, totals + SMOOTHING * terms
    out = rest // divisor
    for _ in range(3):
        rest = rest % divisor * 1000
        out = out * 1000 + rest // divisor
    return out + 1


class Tile:
    """The running distances between one language's sources in one task."""

    def __init__(self, row: dict) -> None:
        other = row["others"] or []
        self.sources = [e["source"] for e in row["entries"] + other]
        self.totals = np.array([e["n"] for e in row["entries"] + other], np.int64)
        self.slots = {s: i for i, s in enumerate(self.sources)}
        self.row, self.own, self.alone = row, len(row["entries"]), not other
        self.sums = np.zeros((len(self.sources), len(self.sources)), np.int64)

    def add(self, stripes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Add merged stripes; yields the sources that favour a term."""
        step = max(1, CELLS // len(self.sources))
        for start in range(0, stripes.num_rows, step):
            part = stripes.slice(start, step)
            lists = part.column("entries")
            entries = lists.flatten()
            slot = np.array([self.slots.get(s, -1) for s in entries.field(0).to_pylist()], np.int64)
            term = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            counts = np.zeros((part.num_rows, len(self.sources)), np.int64)
            here = slot >= 0
            counts[term[here], slot[here]] = entries.field(1).to_numpy()[here]
            share = shares(counts, self.totals, self.row["terms"])
            for s in range(self.own):
                self.sums[s] += np.abs(share - share[:, s:s + 1]).sum(axis=0)
            if self.alone:
                usual = shares(part.column("n").to_numpy(), np.int64(self.row["n"]), self.row["terms"])[:, None]
                term, slot = np.nonzero((counts > 0) & (share > usual))
                names = part.column("term").take(pa.array(term))
                yield self.rows("term", slot, names, (share - usual)[term, slot])

    def finished(self) -> pa.RecordBatch:
        """The distances that all stripes of this task add up to, both ways."""
        first, second = np.nonzero(np.ones_like(self.sums))
        use = (first < self.own) & (first != second) & (self.alone | (second >= self.own))
        first, second = first[use], second[use]
        value = self.sums[first, second]
        if not self.alone:
            first, second, value = np.r_[first, second], np.r_[second, first], np.r_[value, value]
        return self.rows("pair", first, pa.array(self.sources, pa.string()).take(pa.array(second)), value)

    def rows(self, part: str, source: np.ndarray, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([self.row["lang"]] * len(source), pa.string()), pa.array(self.sources, pa.string()).take(pa.array(source)),
             pa.array([part] * len(source), pa.string()), item, pa.array(value)], names=["lang", "source", "part", "item", "value"])


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's tiles begin with a row that lists their sources; stripes follow."""
    tile = None
    for batch in batches:
        heads = np.flatnonzero(batch.column("head").to_numpy(zero_copy_only=False))
        for start, end in zip([0, *heads], [*heads, batch.num_rows]):
            if start in heads:
                if tile:
                    yield tile.finished()
                tile = Tile(batch.slice(start, 1).to_pylist()[0])
                start += 1
            if end > start:
                yield from tile.add(batch.slice(start, end - start))
    if tile:
        yield tile.finished()


def merged_stripes(texts: DataFrame, least_documents: int = LEAST_DOCUMENTS, held: int = HELD) -> DataFrame:
    """``lang, term, n, entries`` of every term in enough documents of its
    language: its occurrences in all and for each source."""
    parts = texts.mapInArrow(_stripes(held), "lang string, term string, docs long, entries array<struct<source: string, n: long>>")
    # The documents of a stripe are counted with its first source.
    counts = (parts.select("lang", "term", "docs", F.posexplode("entries").alias("at", "entry"))
              .groupBy("lang", "term", "entry.source")
              .agg(F.sum("entry.n").alias("n"), F.sum(F.when(F.col("at") == 0, F.col("docs")).otherwise(0)).alias("docs")))
    return (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                               F.collect_list(F.struct("source", "n")).alias("entries"))
            .where(F.col("docs") >= least_documents).drop("docs"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP, tile: int = TILE,
                      held: int = HELD) -> DataFrame:
    """How far each source's use of words lies from the other sources of its
    language, and the terms that it favours most.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` every
    other source of the language is an item, with the sum of the differences in
    the shares of all terms; in part ``term`` the items are the ``top`` terms
    whose share is most above the language's.  Ranks go by falling value, then by
    item.  Terms are runs of letters A-Z, in lower case, and of characters beyond
    ASCII.  A null ``text``, ``lang`` or ``source`` is an empty one.  Sources
    without terms count as well; a language in which no term is frequent enough
    has distances of 0.  Repeated rows count as often as they occur; other
    columns are not read.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    stripes = stored(merged_stripes(texts, least_documents, held), "divergence-stripes")
    by_lang = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("whole"))
    by_source = stripes.select("lang", F.explode("entries").alias("entry")).groupBy("lang", "entry.source").agg(F.sum("entry.n").alias("n"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (texts.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
              .na.fill(0).withColumn("tile", F.floor(number / tile).cast("int")))
    tiles = stored(groups.groupBy("lang", "tile").agg(F.collect_list(F.struct("source", "n")).alias("entries"),
                                                      F.max("terms").alias("terms"), F.max("whole").alias("n")), "divergence-sources")
    later = tiles.select("lang", F.col("tile").alias("high"), F.col("entries").alias("others"))
    pairs = tiles.withColumnRenamed("tile", "low").join(later, "lang").where("low <= high")
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = pairs.select("lang", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"), F.lit(True).alias("head"),
                         F.lit(None).cast("string").alias("term"), "n", "entries",
                         F.when(F.col("low") < F.col("high"), F.col("others")).alias("others"), "terms")
    rows = stripes.join(pairs.select("lang", "low", "high"), "lang").select(
        "lang", "low", "high", F.pmod(F.xxhash64("term"), F.lit(slots)).cast("int").alias("slot"), F.lit(False).alias("head"),
        "term", "n", "entries", F.lit(None).cast(heads.schema["others"].dataType).alias("others"), F.lit(None).cast("long").alias("terms"))
    found = stored(heads.unionByName(rows).repartition("lang", "low", "high", "slot")
                   .sortWithinPartitions("lang", "low", "high", "slot", F.desc("head"))
                   .mapInArrow(_distances, "lang string, source string, part string, item string, value long"), "divergence-parts")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    distances = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    favoured = found.where("part = 'term'").withColumn("rank", ranked).where(F.col("rank") <= top)
    return distances.withColumn("rank", ranked).unionByName(favoured)


def source_divergence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of each language of ``documents``, with their favoured terms."""
    return source_divergence(read_table(spark, base_dir, "documents"))


# The same result in DuckDB's SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(text, '[a-z\x{80}-\x{10FFFF}]+')) AS term FROM texts
), kept AS (
  SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30
), groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), grid AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n, k.n::HUGEINT AS whole
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
  SELECT lang, source, term, n,
         1 + 1000000000 * (n + 5) // (sum(n) OVER own + 5 * count(*) OVER own) AS p,
         1 + 1000000000 * (whole + 5) // (sum(whole) OVER own + 5 * count(*) OVER own) AS q
  FROM grid WINDOW own AS (PARTITION BY lang, source)
), distances AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
