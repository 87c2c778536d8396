"""Run one job from the command line.

    python -m articleflow <job> <table-folder> [--out PATH] [--show N] [--scale]
    spark-submit --py-files articleflow.zip -m articleflow ...

``<job>`` is a function of ``articleflow.queries`` (for example
``load_articles`` or ``crawl_schedule_gaps``).  The result is written as
Parquet to ``--out`` when given (the folder must not exist yet), otherwise the
first ``--show`` rows are printed.  ``--scale`` applies the large-run settings
of ``articleflow.runtime.SCALE_SETTINGS`` for keys not set at launch.  Spark's web
UI stays off unless ``--ui`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import queries
from .runtime import apply_scale_settings


def jobs() -> dict[str, object]:
    """Public job functions of ``articleflow.queries`` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="articleflow", description="Run one articleflow job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--scale", action="store_true", help="apply the large-run settings")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"articleflow-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    if args.scale:
        apply_scale_settings(spark)
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
