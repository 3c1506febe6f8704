"""Table access, learning split and bounded-memory text helpers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import new_work_dir

FOLDS = 5


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % FOLDS == 0, F.lit(False))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, so later passes
    neither recompute it nor depend on the executors that made it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch, so that only few texts are Python objects at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
