"""Numbering rows within a group without sorting the whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], bucket: Column,
                  out: str) -> DataFrame:
    """Number rows 1, 2, ... within ``group`` in ``order``.

    ``bucket`` must be monotone in ``order`` (for example the hour of the
    ordering timestamp).  Rows are numbered within (group, bucket), and each
    bucket is offset by the row count of the group's earlier buckets, taken
    from a running sum over the small per-bucket count table.  A group that
    holds a third of all rows is therefore spread over as many tasks as it
    has buckets instead of being sorted in one.
    """
    group = list(group)
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy(*group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "__bucket",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    w = Window.partitionBy(*group, "__bucket").orderBy(*order)
    numbered = with_bucket.withColumn("__local", F.row_number().over(w))
    return (numbered.join(offsets, [*group, "__bucket"])
            .withColumn(out, (F.col("__local") + F.col("__offset")).cast("bigint"))
            .drop("__bucket", "__local", "__offset"))
