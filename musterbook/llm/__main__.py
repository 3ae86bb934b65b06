"""Run a corpus operator on a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from musterbook.llm import queries
from musterbook.session import build_session
from musterbook.workspace import scratch_space

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="musterbook.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_space(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
