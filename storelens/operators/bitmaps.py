"""Exact distinct counts over any range of days, from one bitmap per day.

Distinct counts of single days cannot be added up.  Bitmaps can be combined: each
member gets a number once, and a day's members are the bits set in bitmaps of
32,768 numbers each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import new_work_dir


def daily_bitmaps(rows: DataFrame, group: Sequence[str], day: str, member: Column) -> DataFrame:
    """Bitmaps ``group, day, bucket, members`` of the non-null ``member`` values
    of each group and day.

    Members are numbered in the order of their first ``group`` column, so those
    of one store share few bitmaps.  The numbers are written before use, since a
    task that runs again could number them differently."""
    spark, scope = rows.sparkSession, group[0]
    seen = rows.select(*group, day, member.alias("__member")).where(F.col("__member").isNotNull()).distinct()
    path = new_work_dir(spark, "member-numbers")
    (seen.select(scope, "__member").distinct().repartitionByRange(scope, "__member").sortWithinPartitions(scope, "__member")
     .withColumn("__number", F.monotonically_increasing_id()).write.parquet(path))
    number = F.col("__number")
    return (seen.join(spark.read.parquet(path), [scope, "__member"])
            .groupBy(*group, day, F.bitmap_bucket_number(number).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("members")))


def count_members(bitmaps: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    """Distinct members of each ``group`` of bitmaps, as column ``name``."""
    whole = bitmaps.groupBy(*group, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("__n"))
    return whole.groupBy(*group).agg(F.sum("__n").alias(name))
