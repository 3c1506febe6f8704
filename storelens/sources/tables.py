"""Dataset scans (one location per dataset, optionally per tenant) and
optional-column handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from storelens.sources.schemas import DDL, schema_of


def dataset_path(base_dir: str, dataset: str) -> str:
    """Location of a dataset below ``base_dir``: ``<base_dir>/<dataset>.parquet``."""
    return f"{base_dir.rstrip('/')}/{dataset}.parquet"


def read_dataset(spark: SparkSession, base_dir: str, dataset: str,
                 tenant: str | None = None, path: str | None = None) -> DataFrame:
    """Read one dataset with its declared schema.

    ``tenant`` restricts the scan to one store with a literal predicate, which
    Parquet row-group statistics (or directory pruning, for a table partitioned
    by tenant) turn into skipped I/O.  A missing dataset raises, it is never an
    empty result.
    """
    location = path or dataset_path(base_dir, dataset)
    if dataset in DDL:
        df = spark.read.schema(schema_of(dataset)).parquet(location)
    else:
        df = spark.read.parquet(location)
    if tenant is not None:
        df = df.where(F.col("tenant") == F.lit(tenant))
    return df


def optional_columns(df: DataFrame, optional: dict[str, DataType | str]) -> DataFrame:
    """Add each optional column that ``df`` lacks as a typed NULL.

    Columns already present are cast to the declared type, so reports see one
    schema whether or not a store's table carries the optional fields.
    """
    present = set(df.columns)
    exprs: list[Column] = []
    for name, dtype in optional.items():
        if name in present:
            exprs.append(F.col(name).cast(dtype).alias(name))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(name))
    keep = [F.col(c) for c in df.columns if c not in optional]
    return df.select(*keep, *exprs)
