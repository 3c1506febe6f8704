"""De-duplication and latest-version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_events(events: DataFrame, columns: Sequence[str] | None = None,
                    already_unique: bool = False) -> DataFrame:
    """Keep one row per ``event_id``.

    Re-delivered events are exact copies (rows sharing an event_id are equal
    in every column), so ``distinct`` over the projected columns, event_id
    included, keeps exactly one row per event.  It runs as a hash aggregate
    with a map-side partial step; ``dropDuplicates(["event_id"])`` would keep
    ``first()`` of every other column, which Spark can only run as a sort
    aggregate on both sides of the shuffle (2-3 times slower here).

    Project the columns a report needs first (``columns``): the shuffle then
    moves only those bytes.  Its hash includes the near-unique event_id, so a
    hot store or user does not skew it.  A table already cleaned by the
    ingest job passes ``already_unique=True`` and skips the shuffle.
    """
    if columns is not None:
        wanted = list(dict.fromkeys(["event_id", *columns]))
        events = events.select(*wanted)
    if already_unique:
        return events
    return events.distinct()


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals the greatest value within its key.

    Ties are all kept.  The window partitions by the full key, which is
    fine-grained (an entity and day), so no task receives a hot group.
    """
    w = Window.partitionBy(*keys)
    latest = F.max(order_col).over(w)
    return (df.withColumn("__latest", latest)
              .where(F.col(order_col) == F.col("__latest"))
              .drop("__latest"))


def latest_version(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Uses ``max_by`` over a struct of the row, an aggregate with a map-side
    partial step, so each task ships at most one version per key to the
    shuffle.  Rows tied on ``(key, order_col)`` must be identical copies.
    Rows with a NULL key are dropped.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(packed, F.col(order_col)).alias("__row"))
              .select(key, *[F.col("__row")[c].alias(c) for c in others])
              .select(*df.columns))
