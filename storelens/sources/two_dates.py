"""Tables that are searched by either of two dates.

Sorting by one date leaves the other scattered over all files.  Here the bits of
both day numbers are interleaved and rows are cut into files along that order, so
a file covers a short span of either date.  The spans are kept beside the files,
and a search opens only files that can hold a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import as_date, utc_date


def _spread(day: Column) -> Column:
    """The lower 16 bits of a day number, with a free bit between each two."""
    bits = F.coalesce(F.unix_date(day), F.lit(0)).cast("bigint").bitwiseAND(F.lit(0xFFFF))
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
    return bits


def interleaved_days(first: Column, second: Column) -> Column:
    """Bits of two dates in turn; a missing date counts as day 0."""
    return F.shiftleft(_spread(first), 1).bitwiseOR(_spread(second))


class TwoDateTable:
    """Rows under ``root`` laid out by the UTC dates of timestamps ``first`` and ``second``."""

    def __init__(self, spark: SparkSession, root: str, first: str, second: str):
        self.spark, self.root, self.instants = spark, root.rstrip("/"), (first, second)

    def write(self, rows: DataFrame, files: int | None = None) -> None:
        """Store ``rows`` in about ``files`` files (the session's shuffle
        partitions by default).  Rows of one pair of days are spread by their
        times and content, so a busy day needs no file of its own."""
        place = [interleaved_days(*[utc_date(c) for c in self.instants]), *[F.col(c) for c in self.instants],
                 F.xxhash64(*rows.columns)]
        count = files or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartitionByRange(count, *place).sortWithinPartitions(*place).write.parquet(f"{self.root}/rows")
        spans = [f(utc_date(c)).alias(f"{name}_{i}") for i, c in enumerate(self.instants)
                 for f, name in ((F.min, "first"), (F.max, "last"))]
        stored = self.spark.read.schema(rows.schema).parquet(f"{self.root}/rows")
        stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*spans).write.parquet(f"{self.root}/spans")

    def files_near(self, start=None, end=None) -> list[str]:
        """Files that can hold a row with either date in [start, end]."""
        spans = self.spark.read.parquet(f"{self.root}/spans")
        meets = F.lit(False)
        for i in range(2):
            hit = F.col(f"first_{i}").isNotNull()
            hit = hit & (F.col(f"last_{i}") >= F.lit(as_date(start))) if start is not None else hit
            hit = hit & (F.col(f"first_{i}") <= F.lit(as_date(end))) if end is not None else hit
            meets = meets | hit
        wanted = spans if start is None and end is None else spans.where(meets)
        return sorted(r.file for r in wanted.select("file").collect())

    def near(self, start=None, end=None) -> DataFrame:
        """All rows with either date in [start, end], among others of the same files."""
        schema = self.spark.read.parquet(f"{self.root}/rows").schema
        files = self.files_near(start, end)
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)
