"""Writing tables: versioned snapshots and partitioned appends.

Parquet folders cannot be updated in place, and Spark refuses to overwrite a
folder it is reading.  A changing table (current ad results, current orders,
goal documents, traffic categories) is therefore a root folder holding
numbered snapshots ``v=00000001, v=00000002, ...``; each run writes the next
snapshot and readers take the highest committed one (``_SUCCESS`` present).
A failed run leaves no committed snapshot, so readers never see half a write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storelens.session import new_work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_file(spark: SparkSession, path: str) -> str:
    """Text of a short file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def newest_json(spark: SparkSession, folder: str) -> tuple[int, dict | None]:
    """Number and content of the highest-numbered ``<number>.json`` in a folder; 0 and None without one."""
    numbers = [int(name[:-5]) for name in list_children(spark, folder) if name.endswith(".json") and name[0] != "_"]
    if not numbers:
        return 0, None
    return max(numbers), json.loads(read_file(spark, f"{folder}/{max(numbers):012d}.json"))


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file that appears as a whole; fails if it exists."""
    fs, target = _fs(spark, path)
    folder, name = path.rsplit("/", 1)
    _, draft = _fs(spark, f"{folder}/_{name}.{uuid.uuid4().hex[:8]}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder or file that the caller wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        if name.startswith("v=") and name[2:].isdigit():
            if path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
    return sorted(out)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed snapshot under ``root``, or None."""
    versions = _committed_versions(spark, root)
    if not versions:
        return None
    return f"{root.rstrip('/')}/v={versions[-1]:08d}"


def write_snapshot(df: DataFrame, root: str, partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as the next snapshot under ``root`` and return its folder."""
    spark = df.sparkSession
    versions = _committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{root.rstrip('/')}/v={nxt:08d}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    path = current_snapshot(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from a fresh work folder.

    For results that several steps read: Parquet takes a fraction of the space of
    a checkpoint, and each step reads only the columns it needs."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
