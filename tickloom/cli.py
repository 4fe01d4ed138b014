"""Command-line interface to list and run jobs, run the streaming service, read the archive and compact tables."""

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tickloom.plans import catalog
from tickloom.session import build_session
from tickloom.sources.archive import read_archive
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.settings import service_from_settings

# Job parameters exposed as options of the "run" subcommand.
_JOB_OPTIONS = {
    "work_dir": {
        "help": "store for the job's tables and progress; give the same one again to resume"
    },
    "symbol": {"help": "the symbol to read or search for"},
    "topic": {"help": "the topic to forward to"},
    "currency": {"help": "the currency to price streamed bars in"},
    "currencies": {"help": "the currencies to convert to", "nargs": "+"},
    "threshold": {"help": "the relative move that raises an alert", "type": float},
}
_OUTPUT_HELP = (
    "new folder for the result as Parquet; by default, its first rows are shown"
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom", description="Stock and currency feeds on PySpark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default, that of spark-submit or all local cores",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run a job over a data folder")
    run.add_argument("job", choices=catalog.JOBS, metavar="JOB")
    run.add_argument("data_dir", metavar="DATA_DIR")
    run.add_argument("--output", help=_OUTPUT_HELP)
    for name, kwargs in _JOB_OPTIONS.items():
        run.add_argument(_format_flag(name), **kwargs)
    run.set_defaults(command=_run_job)

    stream = subparsers.add_parser(
        "stream", help="run the publishers and consumers that a settings file names"
    )
    stream.add_argument("settings", type=Path, metavar="SETTINGS_TOML")
    stream.set_defaults(command=_run_stream)

    archive = subparsers.add_parser(
        "archive", help="read one symbol's ticks from an archive"
    )
    archive.add_argument("archive", metavar="ARCHIVE_DIR")
    archive.add_argument("symbol", metavar="SYMBOL")
    archive.add_argument("--output", help=_OUTPUT_HELP)
    archive.set_defaults(command=_run_archive)

    compact = subparsers.add_parser(
        "compact",
        help="compact a keyed table and list the folders that it no longer needs",
    )
    compact.add_argument("table", metavar="TABLE_DIR")
    compact.set_defaults(command=_run_compaction)
    return parser


def _format_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _list_jobs(options: argparse.Namespace) -> None:
    for module in catalog.MODULES:
        print(f"\n{module.__doc__}")
        for name, job in catalog.discover_jobs(module).items():
            print(f"  {name:28} {job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = catalog.JOBS[options.job]
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in _JOB_OPTIONS and value is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} does not take {', '.join(map(_format_flag, sorted(unsupported)))}."
        )
    _write_or_show(
        job(build_session(options.master), options.data_dir, **job_kwargs),
        options.output,
    )


def _run_archive(options: argparse.Namespace) -> None:
    _write_or_show(
        read_archive(build_session(options.master), options.archive, options.symbol),
        options.output,
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _run_stream(options: argparse.Namespace) -> None:
    settings = tomllib.loads(options.settings.read_text())
    service_from_settings(build_session(options.master), settings).run()


def _run_compaction(options: argparse.Namespace) -> None:
    table = KeyedTable.open(build_session(options.master), options.table)
    table.compact()
    for folder in table.obsolete_folders():
        print(folder)
