"""CLI entry point for the corpus jobs: ``python -m wardline.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from wardline.llm import queries
from wardline.session import build_session
from wardline.sources.sinks import write_parquet_with_count


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wardline.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet or embeddings.parquet",
        )
        job_parser.add_argument(
            "--output", required=True, help="Parquet folder that the result replaces"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    _, n_rows = write_parquet_with_count(
        args.job(build_session(), args.data), args.output
    )
    print(f"Wrote {n_rows} rows to {args.output}")


if __name__ == "__main__":
    main()
