"""Command-line interface: ``python -m wardline``, or ``spark-submit wardline/__main__.py`` on a cluster."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wardline.errors import UsageError
from wardline.layout import Layout
from wardline.plans.inputs import REFUSE, UNUSABLE_POLICIES, FileInputs
from wardline.plans.progress import StagedRefresh
from wardline.plans.refresh import STAGES, Refresh, run_all
from wardline.session import build_session
from wardline.sources.sinks import write_parquet
from wardline.streaming import feed, landing

_JOB_PACKAGES = (
    "plans",
    "sources",
    "silver",
    "quality",
    "analytics",
    "feed",
    "streaming",
    "models",
)
_STREAMS = {
    "bronze": landing.BronzeIngest,
    "current_encounters": feed.CurrentEncounters,
    "daily_readmission": feed.DailyReadmission,
    "quality_monitor": feed.QualityMonitor,
    "patient_totals": feed.PatientTotals,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"wardline.{package}.queries")
        for package in _JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        options.command(options)
    except (UsageError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        raise SystemExit(f"wardline: {error}") from error


def _refresh(options: argparse.Namespace) -> None:
    if (options.stage or options.stop_after) and not options.run_id:
        raise UsageError("--stage and --stop-after need --run-id")
    inputs = FileInputs(
        options.extracts,
        options.mappings,
        options.encoding,
        options.multiline,
        options.unusable,
    )
    refresh = Refresh(build_session(), inputs, Layout(options.output))
    if not options.run_id:
        run_all(refresh).show(vertical=True)
        return
    run = StagedRefresh(refresh, options.run_id)
    if options.stage:
        run.run_stage(options.stage)
    else:
        run.resume(options.stop_after)
    run.finished_stages().show()


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        build_session(),
        options.data,
        **({"output_dir": options.output} if accepts_output_dir else {}),
    )
    if options.output:
        result = write_parquet(
            result, Layout(options.output).path(f"results/{options.job}")
        )
    result.show(options.show, truncate=40)


def _stream(options: argparse.Namespace) -> None:
    spark = build_session()
    if options.stream == "bronze":
        source = landing.read_landing(spark, options.source, options.encoding)
    else:
        source = feed.read_feed(spark, options.source)
    job = _STREAMS[options.stream](
        spark, Layout(options.output).path(f"live/{options.stream}")
    )
    job.start(source, options.every).awaitTermination()


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardline", description="Load, check and analyse hospital encounters."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    refresh = add_command(
        "refresh", _refresh, "Turn raw CSV files into bronze, silver and all reports."
    )
    refresh.add_argument(
        "--extracts", required=True, help="encounter CSV file, folder or glob"
    )
    refresh.add_argument(
        "--mappings",
        required=True,
        help="mapping file; of several, the last by name is used",
    )
    refresh.add_argument(
        "--output", required=True, help="folder whose tables and reports are replaced"
    )
    refresh.add_argument(
        "--encoding", default="utf-8", help="encoding of the encounter files"
    )
    refresh.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    refresh.add_argument(
        "--unusable",
        choices=UNUSABLE_POLICIES,
        default=REFUSE,
        help="what to do about files that lack needed columns",
    )
    refresh.add_argument(
        "--run-id",
        help="record finished stages under this name, and skip them when run again",
    )
    stage_group = refresh.add_mutually_exclusive_group()
    stage_group.add_argument("--stage", choices=STAGES, help="run only this stage")
    stage_group.add_argument(
        "--stop-after", choices=STAGES, help="run the unfinished stages up to this one"
    )

    run = add_command("run", _run, "Run one job over the tables of a data folder.")
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from 'wardline list'",
    )
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument("--output", help="folder for the job's tables and its result")
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )

    stream = add_command(
        "stream", _stream, "Keep a table up to date from arriving files."
    )
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--source",
        required=True,
        help="folder of CSV files for bronze, else of feed Parquet files",
    )
    stream.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    stream.add_argument("--encoding", default="utf-8", help="encoding of the CSV files")
    stream.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop once up to date"
    )

    add_command("list", _list, "List the jobs.")
    return parser
