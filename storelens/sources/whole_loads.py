"""Partitioned tables whose readers see whole loads only.

Each load is written to a folder of its own and becomes part of the table when a
commit that lists it appears.  A load that stops half-way is in no commit, so
readers and later loads find the table as it was before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from storelens.sources.store import create_file, newest_json


class LoadedTable:
    """Rows of ``schema`` under ``root``, in folders by ``partitions``.

    Two loads at once do not mix: the one that commits second fails with
    ``FileExistsError`` and is repeated, because it has not seen the other's rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, partitions: Sequence[str]):
        self.spark, self.root, self.partitions = spark, root.rstrip("/"), list(partitions)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _commit(self) -> tuple[int, list[str]]:
        number, commit = newest_json(self.spark, f"{self.root}/commits")
        return number, commit["loads"] if commit else []

    def _rows(self, loads: list[str]) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields]).add("load", StringType())
        return (self.spark.read.schema(stored).option("basePath", f"{self.root}/rows")
                .parquet(*[f"{self.root}/rows/load={name}" for name in loads]).select(*self.schema.names))

    def read(self) -> DataFrame:
        """All rows of committed loads; none before the first."""
        return self._rows(self._commit()[1])

    def append(self, rows_to_add: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Add one load and return the table.  ``rows_to_add`` is called with
        the table before the load (None before the first) and returns the rows
        that it lacks."""
        number, loads = self._commit()
        name = uuid.uuid4().hex
        (rows_to_add(self._rows(loads) if loads else None).select(*self.schema.names).hint("rebalance", *self.partitions)
         .write.partitionBy(*self.partitions).parquet(f"{self.root}/rows/load={name}"))
        create_file(self.spark, f"{self.root}/commits/{number + 1:012d}.json", json.dumps({"loads": [*loads, name]}))
        return self._rows([*loads, name])
