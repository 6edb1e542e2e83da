"""Run one analysis on a course data-set folder, or import the course's CSV folder as such a data set.

Usage::

    python -m coursepulse list
    python -m coursepulse run problem_struggle --data /data/course --out /results/problem_struggle
    python -m coursepulse import --course /downloads/course --data /data/course

``--master`` sets the Spark master when not launched through spark-submit.
Results and imported tables must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coursepulse.plans import model_jobs, more_jobs, problem_jobs, stream_jobs, student_jobs
from coursepulse.session import build_session
from coursepulse.sources.course_import import import_course_folder


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules, by analysis name (the function name without ``run_``)."""
    jobs = {}
    for module in (problem_jobs, student_jobs, more_jobs, model_jobs, stream_jobs):
        for name in dir(module):
            job = getattr(module, name)
            if name.startswith("run_") and getattr(job, "__module__", None) == module.__name__:
                jobs[name[len("run_"):]] = job
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coursepulse", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the analyses")
    run = commands.add_parser("run", help="run one analysis and write its result")
    run.add_argument("analysis")
    run.add_argument("--data", required=True, help="folder holding event_log.parquet, roster.parquet, ...")
    run.add_argument("--out", required=True, help="new folder for the Parquet result")
    run.add_argument("--master", default=None)
    bring = commands.add_parser("import", help="import the course's folder of CSV files")
    bring.add_argument("--course", required=True, help="folder holding Data/MainTable.csv, Data/early.csv, ...")
    bring.add_argument("--data", required=True, help="folder for the imported Parquet tables")
    bring.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.command == "import":
        import_course_folder(build_session(master=args.master), args.course, args.data)
        return 0
    if args.analysis not in jobs:
        parser.error(f"unknown analysis {args.analysis!r}; see 'python -m coursepulse list'")
    spark = build_session(master=args.master)
    jobs[args.analysis](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
