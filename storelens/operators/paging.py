"""Sorting, per-tenant paging and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.page_index import PageIndex

# Pages that end after this many rows of a group are read through an index.
DEEP_PAGE = 50_000


def choose_sort(choice: str | None, allowed: Sequence[str], default: str) -> str:
    """The requested sort column if allowed, else the default."""
    return choice if choice in allowed else default


def clamp_page(limit: int | None, offset: int | None, default: int,
               cap: int | None = None) -> tuple[int, int]:
    """A limit of None or 0 means the default; a cap bounds it; a negative
    offset means 0."""
    lim = default if not limit else int(limit)
    if cap is not None:
        lim = min(lim, cap)
    off = max(int(offset or 0), 0)
    return lim, off


def page_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                   limit: int | None, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of each group in ``order``, with
    ``total_rows`` (rows of the group) and ``has_more`` (rows after the page).

    The row number filter lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle (for pages up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which the session
    defaults set to the largest page), so each map task forwards at most ``offset+limit``
    rows per group: a store holding a third of the rows does not land whole
    in one task.  Group sizes come from a separate partial aggregation joined
    back on the group key.  ``limit=None`` keeps every row after ``offset``.

    A page that ends beyond ``DEEP_PAGE`` would need most of a group in one
    task; the rows are then stored in order once and the page is read from the
    ranges that hold it.  Keep a ``PageIndex`` to read several such pages.
    """
    if limit is None and not offset:
        # Every row is wanted: nothing to number or sort.
        sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("total_rows"))
        return df.withColumn("__pos", F.lit(None).cast("int")).join(sizes, on=list(group)).withColumn("has_more", F.lit(False))
    if limit is None or offset + limit > DEEP_PAGE:
        return PageIndex(df, group, order).page(limit, offset)
    w = Window.partitionBy(*group).orderBy(*order)
    numbered = df.withColumn("__pos", F.row_number().over(w))
    last = offset + limit
    page = numbered.where((F.col("__pos") > offset) & (F.col("__pos") <= last))
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("total_rows"))
    out = page.join(counts, on=list(group), how="inner")
    return out.withColumn("has_more", F.col("total_rows") > F.lit(last))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``order`` must be total so that ranks are deterministic.  Planned with a
    map-side ``WindowGroupLimit``, so only ``k`` rows per group and task reach
    the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= F.lit(int(k))))
