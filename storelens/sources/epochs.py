"""Logs of streams and repeated loads: one part per micro-batch, merged as they grow.

A log is a folder of parts and a manifest that lists the live ones.  A
micro-batch writes a new part and then commits a manifest that includes it, so
readers see whole batches only, and a batch that is run again after a stop finds
itself committed and changes nothing.  When ``fan`` parts have come together on
one level they are merged into one part of the next level, with whatever the log
uses to combine rows (the newest per key, or a sum).  Of n batches, at most
``fan`` parts per level remain, on log(n) levels.  A merge that stops half-way
leaves the old parts in the manifest and nothing is lost.

One writer at a time appends to a log, as one stream does.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.sources.store import create_file, delete_folder, newest_json


def newest_rows(log: DataFrame, key: list[str]) -> DataFrame:
    """Each key's row of its newest ``epoch``."""
    others = [c for c in log.columns if c not in key]
    packed = F.max_by(F.struct(*others), F.col("epoch")).alias("__row")
    return log.groupBy(*key).agg(packed).select(*key, *[F.col("__row")[c].alias(c) for c in others])


class EpochLog:
    """Rows of ``schema`` under ``root``.

    ``merge`` combines rows without changing what the log says; ``order`` names
    columns by which parts are sorted, so that reads that filter on them skip
    most of a part.  Parts of the top of ``levels`` stay as they are, for logs
    that only grow.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str,
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, order: tuple[str, ...] = (),
                 fan: int = 8, levels: int | None = None):
        self.spark, self.root, self.merge, self.order = spark, root.rstrip("/"), merge, order
        self.schema = spark.createDataFrame([], schema).schema
        self.fan, self.levels = fan, levels
        self._own: set[str] = set()       # written by this object and not yet removed
        self._retired: list[str] = []     # no longer listed; a reader may still be at them

    def _manifest(self) -> tuple[int, dict]:
        number, manifest = newest_json(self.spark, f"{self.root}/manifest")
        return number, manifest or {"epoch": -1, "parts": []}

    def _commit(self, number: int, manifest: dict) -> None:
        path = f"{self.root}/manifest/{number + 1:012d}.json"
        create_file(self.spark, path, json.dumps(manifest))
        self._own.add(path)
        self._retire(f"{self.root}/manifest/{number:012d}.json")

    def _retire(self, path: str) -> None:
        """Remove what this object wrote once something newer has retired too."""
        if path in self._own:
            self._own.discard(path)
            self._retired.append(path)
        while len(self._retired) > 2 * self.fan:
            delete_folder(self.spark, self._retired.pop(0))

    def _write(self, rows: DataFrame, name: str) -> str:
        path = f"{self.root}/parts/{name}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(*self.schema.names)
        if self.order:
            rows = rows.repartitionByRange(*self.order).sortWithinPartitions(*self.order)
        else:
            rows = rows.hint("rebalance")
        rows.write.parquet(path)
        self._own.add(path)
        return path.rsplit("/", 1)[1]

    def _rows(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/parts/{p['name']}" for p in parts])

    def read(self) -> DataFrame:
        """All rows of the committed micro-batches; none before the first."""
        return self._rows(self._manifest()[1]["parts"])

    @property
    def epoch(self) -> int:
        """The newest committed micro-batch, -1 before the first."""
        return self._manifest()[1]["epoch"]

    def append(self, rows: DataFrame, epoch: int) -> None:
        """Commit the rows of micro-batch ``epoch``, unless it is committed already."""
        number, manifest = self._manifest()
        if epoch <= manifest["epoch"]:
            return
        part = {"name": self._write(rows, f"epoch-{epoch}"), "level": 0}
        self._commit(number, {"epoch": epoch, "parts": [*manifest["parts"], part]})
        self.compact()

    def compact(self) -> None:
        """Merge parts for as long as one level holds ``fan`` of them."""
        while True:
            number, manifest = self._manifest()
            parts = manifest["parts"]
            full = [level for level in {p["level"] for p in parts} if (self.levels is None or level < self.levels)
                    and sum(p["level"] == level for p in parts) >= self.fan]
            if not full:
                return
            level = min(full)
            old = [p for p in parts if p["level"] == level]
            new = {"name": self._write(self.merge(self._rows(old)), f"level-{level + 1}"), "level": level + 1}
            self._commit(number, {**manifest, "parts": [*(p for p in parts if p["level"] != level), new]})
            for part in old:
                self._retire(f"{self.root}/parts/{part['name']}")
