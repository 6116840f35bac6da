"""Run a job from the command line and write its result as Parquet.

    python -m tickflow.cli JOB TABLES_DIR OUTPUT [--checkpoint-dir DIR] [--show N]

OUTPUT must not exist yet.

JOB is a job name such as ``join_recent_ticks_to_symbol_volume``; the job's
module is found among ``tickflow.plans`` and the stream replays.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = (
    "tickflow.plans.feed",
    "tickflow.plans.tick_windows",
    "tickflow.plans.totals",
    "tickflow.plans.prices",
    "tickflow.plans.offsets",
    "tickflow.plans.codec",
    "tickflow.plans.quality",
    "tickflow.plans.sketches",
    "tickflow.plans.trades",
    "tickflow.plans.live_prices",
    "tickflow.plans.minutes",
    "tickflow.plans.backlog",
    "tickflow.streaming.replay",
)


def find_job(name: str):
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tickflow-{args.job}").config(
        "spark.sql.session.timeZone", "UTC"
    )
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
