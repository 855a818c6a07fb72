"""Run one job: ``python -m normkit <job> <data_dir> [--set NAME=VALUE] [--out PATH] [--format parquet|json|csv]``.

``--set`` gives a job's own parameter, such as a customer's name or a site to look up.

Without ``--out`` the first rows are shown. The session takes its master, resources and
``spark.checkpoint.dir`` from the usual Spark configuration (``spark-defaults.conf``,
``PYSPARK_SUBMIT_ARGS`` or the cluster launcher).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from normkit import jobs


def _job_names() -> list[str]:
    """Jobs that start from a path; others take the lines themselves."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters.values())[1].annotation == "str"
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m normkit")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs, or the raw files of a job that reads those")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args()

    job = getattr(jobs, args.job)
    kinds = {name: str(param.annotation) for name, param in inspect.signature(job).parameters.items()}
    given = dict(item.split("=", 1) for item in args.set)
    params = {name: int(value) if kinds.get(name) == "int" else value for name, value in given.items()}
    spark = SparkSession.builder.appName(f"normkit-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
