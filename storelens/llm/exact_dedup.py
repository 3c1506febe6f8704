"""Exact de-duplication with two passes over a Bloom filter.

The first pass hashes every text without its white space and builds a filter
of hashes that may occur more than once.  In the second pass only rows with
such a hash are grouped; every other row is its own group and never moves.
Texts stay where they are: what is stored and moved is one short row each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.bloom import bloom_test, without_ids
from storelens.llm.common import read_table, slices, stored

WHITE = b" \t\n\x0b\x0c\r"


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            text = pc.fill_null(batch.column("text"), "")
            digests = [hashlib.sha256(t.translate(None, WHITE)).digest()
                       for t in text.cast(pa.binary()).to_pylist()]
            key = np.frombuffer(b"".join(d[:8] for d in digests), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(pc.utf8_length(text), pa.int64()), pa.array(key),
                 pa.array(digests, pa.binary())],
                names=["doc_id", "n_chars", "key", "sha"])


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find texts that are equal apart from blanks, tabs and line breaks.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    row of ``docs``.  Of equal texts the one with the most code points in the
    original stays, then the smallest ``doc_id`` (a null one last).  A null
    text is an empty text.  Rows that repeat a ``doc_id`` with the same text
    are one document: they count as rows and stay or go together.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = stored(ids.mapInArrow(_hashed, "doc_id long, n_chars long, key long, sha binary"), "text-hashes")
    repeated = bloom_test(hashed.select("key"), hashed.count(), repeated=True)(F.col("key"))
    # Most code points first, then the smallest id.
    rank = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), "doc_id")
    groups = stored(hashed.where(repeated).groupBy("sha")
                    .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1").select("sha", F.col("best.doc_id").alias("keep_id"), "group_size"),
                    "text-groups")
    alone = hashed.where(~repeated).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha")
    grouped = hashed.where(repeated).join(groups, "sha", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "sha")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept."""
    dropped = stored(duplicate_groups(docs).where("not kept").select("doc_id"), "dropped-copies")
    return without_ids(docs, dropped)


def exact_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return duplicate_groups(read_table(spark, base_dir, "documents"))


# The same result in DuckDB's SQL.
EXACT_DEDUP_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
  FROM documents
), named AS (
  SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY bare) AS group_size, sha256(bare) AS text_sha256
  FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM named
"""
