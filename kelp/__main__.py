"""Run a job from the command line (for example under ``spark-submit``).

    python -m kelp list
    python -m kelp run account_balance /data/logs --out /data/out/balances
    python -m kelp run word_count /data/logs --show 20

``run`` builds the job's DataFrame over ``source_dir`` and either writes it
as parquet to a new location (``--out``) or prints its first rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kelp.plans import audits, balances, carried, live, processing, quality, reports, streams, tables, votes, words

MODULES = (words, votes, balances, carried, tables, processing, quality, streams, live, reports, audits)


def jobs() -> dict:
    """Every ``job(spark, source_dir)`` the plans offer, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kelp", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--out", help="write the result as parquet to this new location")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m kelp list'")
    spark = SparkSession.builder.appName(f"kelp {args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
