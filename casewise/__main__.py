"""Command line: run one job over a folder of clinic tables and write its result.

    python -m casewise forecast_report --data /data/clinic --out /out/forecast_report

The result is published as a new version of the output table (see
``casewise.sources.tables.write_versioned``).  Jobs named ``run_...`` write
their tables themselves and take one ``--out`` folder for each:

    python -m casewise run_integrity_audit --data /data/clinic --out /out/summary /out/failing_rows
"""

from __future__ import annotations

import argparse

from casewise.plans import counting, history, integrity, modelling, outlook, payloads, quality, reporting
from casewise.session import build_session
from casewise.sources.tables import write_versioned
from casewise.streaming import jobs as streaming
from casewise.streaming import live

MODULES = [counting, history, modelling, outlook, quality, reporting, payloads, integrity, streaming, live]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. forecast_report or build_case_counts")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", required=True, nargs="+", help="output table folder, or folders of a run_ job")
    parser.add_argument("--partition-by", nargs="*", default=None)
    args = parser.parse_args(argv)
    spark = build_session()
    job = find_job(args.job)
    if args.job.startswith("run_"):
        job(spark, args.data, *args.out)
    else:
        print(write_versioned(job(spark, args.data), args.out[0], partition_by=args.partition_by))


if __name__ == "__main__":
    main()
