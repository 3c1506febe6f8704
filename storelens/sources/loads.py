"""Loading and exporting tables: the clean event table, the purchased-items
sales table, per-store exports and load-check row counts.

Every load is safe to re-run: rows already present are found by an
anti-join against the stored partitions that the new batch touches, so a run that stopped half-way is simply repeated.
"""

from __future__ import annotations

import functools
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.expressions import utc_date
from storelens.session import new_work_dir
from storelens.sources.schemas import CONFIG, DDL, GROWING, column_names, schema_of
from storelens.sources.store import list_children, path_exists, stored_once
from storelens.sources.tables import dataset_path, read_dataset
from storelens.sources.whole_loads import LoadedTable

EVENT_COLUMNS = column_names("site_events")


def event_reject_reason(df: DataFrame):
    """Why an event row cannot be loaded, or NULL when it is valid."""
    return (F.when(F.col("event_id").isNull(), "missing event_id")
            .when(F.col("tenant").isNull(), "missing tenant")
            .when(F.col("created_at").isNull(), "missing created_at")
            .when(F.col("event_name").isNull(), "missing event_name")
            .when(F.col("event_date").isNull() | (F.col("event_date") != utc_date("created_at")),
                  "event_date is not the UTC date of created_at"))


def _load_log(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_loads"


def unseen_files(spark: SparkSession, source_path: str, log: str) -> DataFrame:
    """Files below ``source_path`` that no completed load has taken.

    A file is known by path, size and modification time, so one that is
    replaced counts as new.  Files are only listed, not opened."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path)
             .select("path", "length", "modificationTime"))
    return found.join(spark.read.parquet(log), found.columns, "left_anti") if path_exists(spark, log) else found


def check_columns(spark: SparkSession, files: list[str], dataset: str) -> None:
    """Raise unless every file has the dataset's columns with their types (only footers are read)."""
    wanted = {f.name: f.dataType for f in schema_of(dataset)}

    def check(path: str) -> None:
        own = {f.name: f.dataType for f in spark.read.parquet(path).schema}
        wrong = sorted(name for name, kind in wanted.items() if own.get(name) != kind)
        if wrong:
            raise ValueError(f"{path}: columns missing or of another type: {', '.join(wrong)}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(check, files))


def stored_near(current: DataFrame, new: DataFrame, day: str) -> DataFrame:
    """Rows of a table partitioned by tenant and ``day`` that lie in partitions
    ``new`` touches; the range of days prunes the scan before it starts."""
    touched = new.select("tenant", day).distinct()
    first, last = touched.agg(F.min(day), F.max(day)).first()
    return current.where(F.col(day).between(F.lit(first), F.lit(last))).join(touched, ["tenant", day], "left_semi")


def rejects_and_days(checked: DataFrame) -> DataFrame:
    """The number of ``rows`` without a ``reject_reason`` per store and day, and each
    row with one as a line of its own: whole in ``rejected``, with a ``number``.

    Stored, so that one scan of the batch serves both."""
    bad = F.col("reject_reason").isNotNull()
    return stored_once(
        checked.select("tenant", "event_date", F.when(bad, F.monotonically_increasing_id()).alias("number"),
                       F.when(bad, F.struct(*checked.columns)).alias("rejected"))
        .groupBy("tenant", "event_date", "number", "rejected").agg(F.count(F.lit(1)).alias("rows")), "checked-events")


def unique_by_store_day(events: DataFrame, rows_per_task: int = 1_000_000, days: DataFrame | None = None) -> DataFrame:
    """Events without copies, gathered by tenant and event_date for writing.

    Copies share their store and day, so one shuffle serves both purposes.  Days
    of more than ``rows_per_task`` rows are dealt over several tasks by event_id;
    there are few of them, so their list is small enough for every task.  ``days``
    gives the number of ``rows`` per store and day where it is known already."""
    day = ["tenant", "event_date"]
    counted = events.groupBy(*day).agg(F.count(F.lit(1)).alias("rows")) if days is None else days
    large = counted.select(*day, F.ceil(F.col("rows") / rows_per_task).alias("__parts")).where(F.col("__parts") > 1)
    part = F.coalesce(F.pmod(F.xxhash64("event_id"), "__parts"), F.lit(0))
    return (events.join(F.broadcast(large), day, "left").select(*events.columns, part.alias("__part"))
            .repartition(*day, "__part").distinct().drop("__part"))


def ingest_site_events(spark: SparkSession, source_path: str, table_path: str,
                       quarantine_path: str) -> DataFrame:
    """Load raw event files into the clean event table.

    Each run takes whole files that no completed run has logged, whatever
    their load times, so files may arrive in any order.  A file whose own
    columns differ from the declared ones fails the run.  Invalid rows go to
    ``quarantine_path`` with a reason, in a folder named by the batch that a
    repeated run overwrites.  Valid rows are de-duplicated by event_id, rows
    already in the table are skipped, and the rest are appended partitioned by
    tenant and event_date.  Files are logged only after the append commits: a
    stopped run is redone without loss, and the anti-join keeps it free of
    duplicates.
    """
    log = _load_log(table_path)
    files = unseen_files(spark, source_path, log).collect()
    if not files:
        return spark.read.schema(schema_of("site_events")).parquet(table_path).select(*EVENT_COLUMNS)
    paths = sorted(f.path for f in files)
    check_columns(spark, paths, "site_events")
    batch = spark.read.schema(schema_of("site_events")).parquet(*paths)
    # The source files do not change during a run, so they are read twice, to check
    # and to load them; that costs less than materialising a copy.
    checked = batch.withColumn("reject_reason", event_reject_reason(batch))
    name = hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]
    found = rejects_and_days(checked)
    days = found.where(F.col("number").isNull()).select("tenant", "event_date", "rows")
    (found.where(F.col("number").isNotNull()).select("rejected.*").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(f"{quarantine_path.rstrip('/')}/batch={name}"))
    valid = checked.where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)
    if any(child.startswith("tenant=") for child in list_children(spark, table_path)):
        current = spark.read.schema(schema_of("site_events")).parquet(table_path)
        known = stored_near(current, days, "event_date")
        valid = valid.join(known.select("tenant", "event_date", "event_id"),
                           ["tenant", "event_date", "event_id"], "left_anti")
    # Rows sharing an event_id are identical copies, so a hash distinct keeps one.
    (unique_by_store_day(valid.select(*EVENT_COLUMNS), days=days)
     .write.mode("append").partitionBy("tenant", "event_date").parquet(table_path))
    spark.createDataFrame(files).write.mode("append").parquet(log)
    return spark.read.schema(schema_of("site_events")).parquet(table_path).select(*EVENT_COLUMNS)


SALES_COLUMNS = column_names("purchase_items") + ["sale_date"]
SALES_SCHEMA = DDL["purchase_items"] + ", sale_date DATE"


def sales_table(spark: SparkSession, table_path: str) -> LoadedTable:
    """Purchased item lines by tenant and sale_date, the UTC date of event_timestamp."""
    return LoadedTable(spark, table_path, SALES_SCHEMA, ("tenant", "sale_date"))


def append_purchase_items(spark: SparkSession, items: DataFrame, table_path: str) -> DataFrame:
    """Append purchased item lines to the sales table, creating it if absent.

    Exact copies collapse and rows already in the table are skipped, so
    re-running with the same or overlapping input adds nothing, and loading
    two halves in either order equals loading the whole.  Readers see the
    load as a whole or not at all."""
    new = items.distinct().withColumn("sale_date", utc_date("event_timestamp"))

    def unseen(current: DataFrame | None) -> DataFrame:
        if current is None:
            return new
        # Written once, because finding their days and known rows reads them again.
        path = new_work_dir(spark, "new-sales")
        new.write.parquet(path)
        batch = spark.read.schema(new.schema).parquet(path)
        known = stored_near(current, batch, "sale_date")
        return batch.join(known, [batch[c].eqNullSafe(known[c]) for c in SALES_COLUMNS], "left_anti")

    return sales_table(spark, table_path).append(unseen)


def export_by_tenant(spark: SparkSession, base_dir: str, out_dir: str,
                     datasets=GROWING) -> DataFrame:
    """Write every dataset as one folder per store (``<out>/<dataset>/store=<tenant>``,
    rows and columns as stored) and count the rows written per store, read
    back from the written files.  The count groups by the folder column, so
    Spark answers it from folder names and Parquet footers without reading
    any column data.  A missing dataset raises."""
    counts = []
    for name in datasets:
        df = read_dataset(spark, base_dir, name)
        target = f"{out_dir.rstrip('/')}/{name}"
        (df.withColumn("store", F.col("tenant")).hint("rebalance", "store")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("store").parquet(target))
        # An explicit schema keeps folder values as text (no numeric inference).
        written = spark.read.schema(DDL[name] + ", store STRING").parquet(target)
        counts.append(written.groupBy("store").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("dataset"), F.col("store").cast("string").alias("tenant"),
                              "row_count"))
    return functools.reduce(DataFrame.unionByName, counts)


def table_row_counts(spark: SparkSession, base_dir: str, tables=GROWING + CONFIG) -> DataFrame:
    """One labelled row count per table (Parquet footers answer most of it)."""
    parts = [read_dataset(spark, base_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    return functools.reduce(DataFrame.unionByName, parts)


def dataset_exists(spark: SparkSession, base_dir: str, name: str) -> bool:
    return path_exists(spark, dataset_path(base_dir, name))
