"""Run one job from the command line.

    python -m txrisk JOB DATA_DIR [--out PATH] [--show N]

JOB is a job function name from ``txrisk.plans`` (for example ``fraud_country_report``).
The result is written as Parquet to ``--out`` when given, and its first rows are shown.
Under ``spark-submit`` the cluster's session settings apply; run alone, a local session
is started.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["reports", "scoring", "explain", "ingest", "training", "card"]


def find_job(name: str):
    for mod in MODULES:
        m = importlib.import_module(f"txrisk.plans.{mod}")
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m txrisk", description="Run one txrisk job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show (0 for none)")
    args = parser.parse_args()

    from pyspark.sql import SparkSession

    from .session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
