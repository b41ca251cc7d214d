"""Run a corpus job on a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from aftertaste.llm import jobs
from aftertaste.plans.catalog import discover_jobs, summary
from aftertaste.session import build_session

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m aftertaste.llm",
        description=__doc__,
        epilog="\n".join(f"{name:24} {summary(job)}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(args.master), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=80)


if __name__ == "__main__":
    main()
