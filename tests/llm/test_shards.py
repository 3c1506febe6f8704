"""Written shards hold every document once and respect the size limit."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.llm.sharding import write_shards


def test_written_shards_read_back_whole(spark, scratch):
    # Made-up texts of 0 to 299 letters, one longer than a shard, one missing.
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") != 7, F.expr(
        "repeat('x', if(id = 9, 5000, int(id * 37 % 300)))")).alias("text"), F.lit("kept").alias("source"))
    write_shards(docs, f"{scratch}/shards", limit=2000)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 400 and back.select(docs.columns).exceptAll(docs).isEmpty()
    sizes = back.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("n")).collect()
    assert len(sizes) > 20 and all(r.bytes is None or r.bytes <= 2000 or r.n == 1 for r in sizes)
