"""Pages at any depth of large groups, without sorting a group in one task.

All rows are stored once in page order, cut into ranges of about equal size, with
the number of rows that each range holds of each group.  The counts tell which
ranges hold a page; only those are read and numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import new_work_dir


class PageIndex:
    """Rows of ``df`` by ``group``, each group in ``order``.

    ``ranges`` (the session's shuffle partitions by default) should leave each
    range small enough for one task.  Rows that ``order`` does not tell apart
    keep one order for the life of the index, so pages never overlap, and any
    number of them may share a group.  Everything is stored below
    ``spark.checkpoint.dir``.
    """

    def __init__(self, df: DataFrame, group: Sequence[str], order: Sequence[Column], ranges: int | None = None):
        spark = df.sparkSession
        self.group, self.order = list(group), [*order, F.col("__row").asc()]
        self.ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keys = [*[F.col(c).asc() for c in self.group], *self.order]
        placed = (df.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(self.ranges, *keys)
                  .withColumn("__range", F.spark_partition_id()).sortWithinPartitions("__range", *keys))
        path = new_work_dir(spark, "page-index")
        placed.write.partitionBy("__range").parquet(f"{path}/rows")
        self.rows = spark.read.schema(placed.schema).parquet(f"{path}/rows")
        counts = self.rows.groupBy(*self.group, "__range").agg(F.count(F.lit(1)).alias("__n"))
        counts.write.parquet(f"{path}/counts")
        self.counts = spark.read.schema(counts.schema).parquet(f"{path}/counts")

    def holding(self, limit: int | None, offset: int = 0) -> DataFrame:
        """Ranges that hold rows ``offset+1 .. offset+limit`` of a group, with the
        rows of the group before the range (``__before``) and in all (``total_rows``)."""
        whole = Window.partitionBy(*self.group)
        earlier = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
        placed = self.counts.select(*self.group, "__range", "__n", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
                                    F.sum("__n").over(whole).alias("total_rows"))
        hits = placed.where(F.col("__before") + F.col("__n") > offset)
        if limit is not None:
            hits = hits.where(F.col("__before") < offset + limit)
        return hits.drop("__n")

    def page(self, limit: int | None, offset: int = 0) -> DataFrame:
        """Rows ``offset+1 .. offset+limit`` of each group (all after ``offset``
        without a limit), with their position ``__pos``, ``total_rows`` of the
        group and ``has_more``."""
        hits = self.holding(limit, offset)
        # Range numbers as literals prune folders; there are at most ``ranges`` of them.
        wanted = [r["__range"] for r in hits.select("__range").distinct().collect()]
        inside = Window.partitionBy(*self.group, "__range").orderBy(*self.order)
        numbered = (self.rows.where(F.col("__range").isin(wanted)).join(hits, [*self.group, "__range"])
                    .withColumn("__pos", F.col("__before") + F.row_number().over(inside)))
        page = numbered.where(F.col("__pos") > offset)
        more = F.lit(False)
        if limit is not None:
            page = page.where(F.col("__pos") <= offset + limit)
            more = F.col("total_rows") > offset + limit
        return page.drop("__row", "__range", "__before").withColumn("has_more", more)
