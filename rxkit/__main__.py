"""Command line: run the batch job, or any ready-made job over a data folder.

    python -m rxkit run-reports CITIES_DIR CLAIMS_DIR OUTPUT_DIR [--claims-format csv]
    python -m rxkit job NAME DATA_DIR [--show 20] [--save PATH --format parquet]
    python -m rxkit list

On a cluster, submit this file with the package on the Python path, e.g.
``spark-submit --py-files rxkit.zip rxkit/__main__.py job state_claim_summary
/data/tables``.  Jobs that keep working data (checkpoints, staged versions)
need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from rxkit import plans

_MODULES = [m.name for m in pkgutil.iter_modules(plans.__path__)]


def available_jobs() -> dict:
    """Every ``*_job(spark, data_dir)`` function of the plan modules, by job name."""
    jobs = {}
    for mod_name in _MODULES:
        mod = importlib.import_module(f"rxkit.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxkit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-reports", help="clean both inputs and export both reports as gzip CSV")
    run.add_argument("cities_dir")
    run.add_argument("claims_dir")
    run.add_argument("output_dir")
    run.add_argument("--claims-format", default=None)
    job = sub.add_parser("job", help="run one ready-made job over a folder of tables")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("--show", type=int, default=20)
    job.add_argument("--save", default=None, help="write the result to this folder instead of showing it")
    job.add_argument("--format", default="parquet")
    sub.add_parser("list", help="list the ready-made jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(available_jobs()):
            print(name)
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rxkit {args.command}").getOrCreate()
    if args.command == "run-reports":
        from rxkit.plans.pipeline import run_reports

        run_reports(spark, args.cities_dir, args.claims_dir, args.output_dir, claims_format=args.claims_format).show()
        return 0
    jobs = available_jobs()
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; see 'python -m rxkit list'", file=sys.stderr)
        return 2
    result = jobs[args.name](spark, args.data_dir)
    if args.save:
        result.write.mode("errorifexists").format(args.format).save(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
