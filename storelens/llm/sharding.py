"""Sharding by extendible hashing, in DataFrame operations only.

Documents belong to buckets named by the leading bits of a hash.  A bucket that
exceeds the byte limit splits on its next bit; all others stay as they are.  The
directory is built from sums of bytes by hash prefix, a few bits of depth per
pass, and only prefixes below a bucket that is still too large are looked at
again.  Documents then look up the bucket that one of their prefixes names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

SHARD_BYTES = 64 << 20
HASH_BITS = 64
BITS_PER_PASS = 8


def leading(depth: int) -> Column:
    """The first ``depth`` bits of column ``hash``."""
    return F.shiftrightunsigned("hash", HASH_BITS - depth) if depth else F.lit(0).cast("long")


def _sums(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Buckets ``depth, prefix, bytes, n`` for rows ``hash, n_bytes``: the
    shallowest that fit ``limit``.  A bucket of one row stays, whatever its
    size, and so does one whose rows share the whole hash."""
    large = (F.col("bytes") > limit) & (F.col("n") > 1)
    top = stored(sizes.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("n"))
                 .select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"), "bytes", "n"), "shard-level")
    found, open_buckets, depth = top.where(~large), top.where(large), 0
    while depth < HASH_BITS and open_buckets.limit(1).count():
        deepest = depth + BITS_PER_PASS
        # Sums at the deepest level of this pass, below open buckets only, then at the levels above it.
        below = (sizes.groupBy(leading(deepest).alias("leaf")).agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
                 .withColumn("above", F.shiftrightunsigned("leaf", BITS_PER_PASS) if depth else F.lit(0).cast("long"))
                 .join(open_buckets.select(F.col("prefix").alias("above")), "above", "left_semi"))
        levels = F.explode(F.array(*[
            F.struct(F.lit(d).alias("depth"), (F.shiftrightunsigned("leaf", deepest - d) if d < deepest else F.col("leaf")).alias("prefix"))
            for d in range(depth + 1, deepest + 1)])).alias("at")
        level = stored(_sums(below.select(levels, "bytes", "n").select("at.depth", "at.prefix", "bytes", "n")), "shard-level")
        first = F.shiftleft("prefix", 1)
        parents = level.unionByName(open_buckets).where(large & (F.col("depth") < deepest)).select(
            (F.col("depth") + 1).alias("depth"), F.explode(F.array(first, first.bitwiseOR(F.lit(1)))).alias("prefix"))
        children = level.join(parents, ["depth", "prefix"], "left_semi")
        depth = deepest
        last = F.lit(deepest == HASH_BITS) & (F.col("depth") == HASH_BITS)
        found = found.unionByName(children.where(~large | last).select(found.columns))
        open_buckets = stored(children.where(large & (F.col("depth") == deepest)), "shard-open")
    return found


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Give every document a shard of at most ``limit`` bytes of UTF-8 text.

    Returns ``doc_id, n_bytes, shard, shard_bytes, shard_rows``; ``shard`` is
    the hash prefix in binary digits (``root`` if nothing had to split).  A
    null text has no bytes.  A document longer than the limit gets a shard of
    its own.  Rows that repeat a ``doc_id`` share their whole hash; where they
    exceed the limit together they go to overflow shards ``prefix+1``,
    ``prefix+2`` and so on.  Rows without a ``doc_id`` are spread by text.
    """
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64(F.col("doc_id").cast("long")))
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("hash"),
                               F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")), "shard-sizes")
    buckets = stored(directory(sizes, limit), "shard-directory")
    depths = sorted(r.depth for r in buckets.select("depth").distinct().collect())
    if not depths:
        depths = [0]
    own = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), leading(d).alias("prefix")) for d in depths])).alias("at")
    placed = (sizes.select("doc_id", "hash", "n_bytes", own).select("doc_id", "hash", "n_bytes", "at.depth", "at.prefix")
              .join(buckets, ["depth", "prefix"]))
    digits = F.when(F.col("depth") == 0, F.lit("root")).otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    placed = placed.withColumn("shard", digits)
    crowded = (F.col("depth") == HASH_BITS) & (F.col("bytes") > limit) & (F.col("n") > 1)
    fits = placed.where(~crowded).select("doc_id", "n_bytes", "shard", F.col("bytes").alias("shard_bytes"), F.col("n").alias("shard_rows"))
    if HASH_BITS not in depths:
        return fits
    same = Window.partitionBy("hash")
    each = F.greatest(F.floor(F.lit(limit) / F.greatest(F.max("n_bytes").over(same), F.lit(1))), F.lit(1))
    page = F.floor((F.row_number().over(same.orderBy("n_bytes")) - 1) / each)
    over = placed.where(crowded).withColumn("shard", F.concat_ws("+", "shard", (page + 1).cast("string")))
    whole = Window.partitionBy("shard")
    return fits.unionByName(over.select("doc_id", "n_bytes", "shard", F.sum("n_bytes").over(whole).alias("shard_bytes"),
                                        F.count(F.lit(1)).over(whole).alias("shard_rows")))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` (unique ``doc_id``) below ``path``, one folder and file per shard.

    Folders are named ``s`` and the shard's digits: read back as numbers, shards
    that differ in leading zeros would become one."""
    shards = assign_shards(docs, limit).select("doc_id", F.concat(F.lit("s"), "shard").alias("shard"))
    docs.join(shards, "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)


def sharding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, base_dir, "documents"))
