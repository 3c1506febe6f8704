"""Stored daily reports that rebuild only the days whose input has changed.

A manifest records, for each day, how many input rows it had when it was last
built, when the newest of them was loaded, and which part holds its results.  A
refresh compares that with the input (two narrow columns), builds the report over
the changed days alone and commits a new manifest.  A refresh that stops half-way
leaves the last one in force.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.store import create_file, newest_json


class DailyReport:
    """The report ``build(rows)`` kept under ``root``.

    ``build`` must derive each day's results from that day's rows only, and
    return the day in column ``day`` as the input does.  ``loaded`` names the
    input's load time.  Rows without a day are treated as a day of their own.
    Once results lie in more than ``most_parts`` parts they are merged into one;
    parts that are no longer listed stay on disk.  One process at a time may
    refresh a report.
    """

    def __init__(self, spark: SparkSession, root: str, build: Callable[[DataFrame], DataFrame],
                 day: str = "event_date", loaded: str = "loaded_at", most_parts: int = 16):
        self.spark, self.root, self.build = spark, root.rstrip("/"), build
        self.day, self.loaded, self.most_parts = day, loaded, most_parts

    def _on(self, days: list[str]) -> Column:
        found = F.col(self.day).isin([dt.date.fromisoformat(d) for d in days if d])
        return found | F.col(self.day).isNull() if "" in days else found

    def _input_days(self, rows: DataFrame) -> dict[str, list]:
        """Row count and newest load of each day; one short row per day."""
        days = rows.groupBy(self.day).agg(F.count(F.lit(1)), F.max(F.unix_micros(self.loaded))).collect()
        return {"" if d is None else d.isoformat(): [n, newest] for d, n, newest in days}

    def _write(self, results: DataFrame) -> str:
        part = uuid.uuid4().hex
        results.repartitionByRange(self.day).write.parquet(f"{self.root}/parts/{part}")
        return part

    def _results(self, days: dict[str, list]) -> DataFrame:
        by_part: dict[str, list[str]] = {}
        for day, (_, _, part) in days.items():
            by_part.setdefault(part, []).append(day)
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.root}/parts/{part}").where(self._on(held))
                                              for part, held in sorted(by_part.items())])

    def refresh(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Bring the report up to date with ``rows``, its whole input.  Returns
        the whole report and the days that were built anew."""
        number, manifest = newest_json(self.spark, f"{self.root}/manifest")
        known, now = (manifest or {"days": {}})["days"], self._input_days(rows)
        changed = sorted(d for d, state in now.items() if known.get(d, [])[:2] != state)
        days = {d: state for d, state in known.items() if d in now and d not in changed}
        if changed:
            part = self._write(self.build(rows.where(self._on(changed)) if days else rows))
            days |= {d: [*now[d], part] for d in changed}
        if not days:
            return self.build(rows), []
        if len({part for *_, part in days.values()}) > self.most_parts:
            merged = self._write(self._results(days))
            days = {d: [*state[:2], merged] for d, state in days.items()}
        if days != known:
            create_file(self.spark, f"{self.root}/manifest/{number + 1:012d}.json", json.dumps({"days": days}))
        return self._results(days), changed
