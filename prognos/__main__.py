"""Command line: ``python -m prognos <job> <source_dir> [--rows N]``, or this file given to ``spark-submit``.

Runs one job of ``prognos.plans`` or ``prognos.streaming`` against a source
folder and prints the first rows of its result.
"""

from __future__ import annotations

import argparse

from prognos.plans import (cleaning, evaluation, explaining, feature_store, features, ingest, labelling, pipeline, reporting, training,
                           upkeep, validation)
from prognos.session import build_session
from prognos.streaming import risk_alarms, usage_trend

MODULES = (cleaning, features, labelling, evaluation, reporting, ingest, training, explaining, pipeline, upkeep,
           feature_store, validation, usage_trend, risk_alarms)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="prognos", description=__doc__)
    parser.add_argument("job", help="job name, e.g. latest_usage_trend, train_and_evaluate, maintenance_run")
    parser.add_argument("source_dir", help="folder holding the source tables as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = build_session()
    find_job(args.job)(spark, args.source_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
