"""Run one analysis from the command line.

    python -m actimetry <analysis> <folder> [--show N] [--output PATH] [--format parquet|csv]

``<analysis>`` is the name of a function in ``actimetry.jobs.bikeshare``,
``actimetry.jobs.assessments`` or ``actimetry.jobs.game_events``; ``<folder>``
holds the tables. The result is shown, or written to ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from actimetry.jobs import assessments, bikeshare, game_events
from actimetry.session import build_session

MODULES = (bikeshare, assessments, game_events)


def find(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown analysis {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m actimetry", description=__doc__.splitlines()[0])
    parser.add_argument("analysis")
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    job = find(args.analysis)
    spark = build_session(f"actimetry-{args.analysis}")
    result = job(spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
