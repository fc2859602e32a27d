"""Command line: run one job over a table folder and write its result as Parquet.

    python -m cohortkit cohort_features /data/tables /data/out/cohort_features
    python -m cohortkit cohort_visits /data/tables /data/out/visits --set codes=F41.0,F41.1 --set followup_end=20230831
    python -m cohortkit flowsheet_extract_range catalog:clinic /data/out/slice --slice 100000 200000
    python -m cohortkit --list

The session comes from `spark-submit` (or a local one when run directly) with
the library's SQL settings applied; the job's rows go straight from the
executors to the output folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields

from cohortkit import jobs
from cohortkit.settings import DEFAULT_COHORT, CohortSettings


def job_names() -> list[str]:
    """Every job in `cohortkit.jobs`: public functions taking (spark, tables folder)."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) [:2] == ["spark", "data_dir"]
    )


def settings_with(changes: list[str]) -> CohortSettings:
    """The study settings with `name=value` changes; values are numbers or, for the codes, a comma-separated list."""
    values = dict(change.split("=", 1) for change in changes)
    numbers = {f.name for f in fields(CohortSettings) if f.type.startswith("int")}
    unknown = set(values) - numbers - {"codes"}
    if unknown:
        raise ValueError(f"not a setting: {', '.join(sorted(unknown))}")
    return DEFAULT_COHORT.with_(**{
        name: tuple(value.split(",")) if name == "codes" else int(value) for name, value in values.items()
    })


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortkit", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for every source table, or catalog:<database>")
    parser.add_argument("output", nargs="?", help="Parquet folder to write the result to")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--set", action="append", metavar="NAME=VALUE",
                        help="codes, dates or another setting of a cohort job; may be repeated")
    parser.add_argument("--slice", nargs=2, type=int, metavar=("LOWER", "UPPER"),
                        help="document ids of a slice job: above LOWER, up to UPPER")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in names:
        parser.error(f"unknown job {args.job!r}; see --list")
    job, options = getattr(jobs, args.job), {}
    if args.set:
        options["settings"] = settings_with(args.set)
    if args.slice:
        options["bounds"] = tuple(args.slice)
    if not set(options) <= set(inspect.signature(job).parameters):
        parser.error(f"{args.job} does not take {' or '.join(options)}")
    if spark is None:
        from cohortkit.session import build_session
        spark = build_session(app_name=f"cohortkit-{args.job}")
    else:
        from cohortkit.session import apply_settings
        apply_settings(spark)
    job(spark, args.tables, **options).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
