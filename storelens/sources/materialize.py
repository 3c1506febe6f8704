"""Stored reports: compute a full report once, keyed by its name and
parameters, and serve pages and summaries from the stored table until it is
older than its allowed age or a refresh is forced."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.store import current_snapshot, delete_folder, path_exists, write_snapshot


def report_key(name: str, params: dict) -> str:
    """Stable folder key for a report and its parameters (the report name is
    part of the key, so two reports never share a stored result)."""
    text = json.dumps({"report": name, "params": params}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:20]


def materialize_report(spark: SparkSession, name: str, params: dict, build: Callable[[], DataFrame],
                       store_root: str, max_age: dt.timedelta, force: bool = False,
                       now: dt.datetime | None = None) -> tuple[DataFrame, bool]:
    """The stored report for (name, params), rebuilt when missing, stale or
    forced.  Returns (stored rows, whether it was rebuilt now)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    folder = f"{store_root.rstrip('/')}/{name}/{report_key(name, params)}"
    snapshot = current_snapshot(spark, folder)
    if snapshot is not None and not force and path_exists(spark, f"{snapshot}/_meta"):
        built_at = spark.read.json(f"{snapshot}/_meta").agg(F.max("built_at")).first()[0]
        built = dt.datetime.fromisoformat(built_at)
        if now - built <= max_age:
            return spark.read.parquet(snapshot), False
    path = write_snapshot(build(), folder)
    meta = spark.createDataFrame([(name, json.dumps(params, sort_keys=True, default=str), now.isoformat())],
                                 "report string, params string, built_at string")
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/_meta")
    return spark.read.parquet(path), True


class ReportStore:
    """Stored reports of one running service: serves them, and removes what has
    outlived its report's lifetime.

    Only snapshots that this object wrote are removed, so a shared store folder,
    or another process's reports in it, is never touched; each process clears
    its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._written: list[dict] = []

    def serve(self, name: str, params: dict, build: Callable[[], DataFrame], max_age: dt.timedelta,
              force: bool = False, now: dt.datetime | None = None) -> DataFrame:
        """The stored report, built first when missing, stale or forced."""
        now = now or dt.datetime.now(dt.timezone.utc)
        rows, rebuilt = materialize_report(self.spark, name, params, build, self.root, max_age, force, now)
        if rebuilt:
            folder = f"{self.root.rstrip('/')}/{name}/{report_key(name, params)}"
            self._written.append({"report": name, "path": current_snapshot(self.spark, folder), "built_at": now,
                                  "expires_at": now + max_age})
        return rows

    def remove_expired(self, now: dt.datetime | None = None) -> DataFrame:
        """Delete every snapshot past its lifetime; one row per snapshot written
        so far that still existed, with whether it was removed."""
        now = now or dt.datetime.now(dt.timezone.utc)
        rows = []
        for snapshot in self._written:
            expired = snapshot["expires_at"] < now
            if expired:
                delete_folder(self.spark, snapshot["path"])
            rows.append({**snapshot, "removed": expired})
        self._written = [s for s in self._written if s["expires_at"] >= now]
        return self.spark.createDataFrame(
            [tuple(r[c] for c in ("report", "path", "built_at", "expires_at", "removed")) for r in rows],
            "report string, path string, built_at timestamp, expires_at timestamp, removed boolean")
