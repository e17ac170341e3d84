"""Command line: run a refresh or any job on the session ``spark-submit`` provides.

    python -m drivelake refresh --root hdfs:///lake --version v3.0 ARCHIVE.tgz ...
    python -m drivelake job detections_by_location --data hdfs:///export [--out PATH]
    python -m drivelake list

``job`` shows the result, or stores it as a new committed copy of the Parquet
table at ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from drivelake import jobs
from drivelake.plans.refresh import full_refresh
from drivelake.sources.lake import DEFAULT_VERSION, write_counted


def _jobs() -> dict:
    return {n: f for n, f in vars(jobs).items()
            if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
            and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
            and inspect.signature(f).return_annotation == "DataFrame"}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="drivelake")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild bronze, silver and gold from archives")
    r.add_argument("archives", nargs="+")
    r.add_argument("--root", required=True)
    r.add_argument("--version", default=DEFAULT_VERSION)
    j = sub.add_parser("job", help="run one job over a folder of exported tables")
    j.add_argument("name", choices=sorted(_jobs()))
    j.add_argument("--data", required=True)
    j.add_argument("--out")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, f in sorted(_jobs().items()):
            print(f"{name}: {(inspect.getdoc(f) or '').splitlines()[0]}")
        return
    spark = SparkSession.builder.appName("drivelake").getOrCreate()
    if args.command == "refresh":
        full_refresh(spark, args.archives, args.root, args.version).show(truncate=False)
    else:
        df = _jobs()[args.name](spark, args.data)
        if args.out:
            print(f"{write_counted(df, args.out)} rows written to {args.out}")
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
