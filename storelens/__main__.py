"""Command line: run one job and write its result.

    python -m storelens channel_performance /data/marketing --out /reports/channel \
        --param start=2025-10-01 --param end=2025-10-31 --partition-by tenant
"""

from __future__ import annotations

import argparse

from storelens.jobs import JOBS, run_job
from storelens.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding <dataset>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--partition-by", action="append", default=[])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master or "local[*]", args.shuffle_partitions) if args.master \
        else build_session(shuffle_partitions=args.shuffle_partitions)
    result = run_job(spark, args.job, args.base_dir, params)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        writer = result.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if args.partition_by:
            writer = writer.partitionBy(*args.partition_by)
        writer.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
