"""Command-line interface: `python -m termloom build | run | jobs`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from termloom.plans import all_jobs
from termloom.runtime import scratch_scope
from termloom.settings import parse_settings
from termloom.standard import MAPPING_COLUMNS
from termloom.tables import Tables
from termloom.workflows.from_files import build_release


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termloom", description="Build and analyse mapping sets."
    )
    subparsers = parser.add_subparsers(required=True)

    build_parser = subparsers.add_parser(
        "build", help="publish a release from raw delimited files"
    )
    build_parser.add_argument(
        "--settings", required=True, type=Path, help="YAML or JSON file of sources"
    )
    build_parser.add_argument(
        "--registry", required=True, help="folder with the two prefix tables"
    )
    build_parser.add_argument(
        "--input", required=True, help="folder of raw files, or a table of chunks"
    )
    build_parser.add_argument(
        "--input-format", choices=["text", "chunks"], default="text"
    )
    build_parser.add_argument("--output", required=True, help="release folder")
    build_parser.add_argument(
        "--strict", action="store_true", help="stop at the first broken source"
    )
    build_parser.add_argument(
        "--sort-by", nargs="+", choices=MAPPING_COLUMNS, metavar="COLUMN"
    )
    build_parser.set_defaults(command=_build_command)

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of input tables"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument("--output", help="folder for the files that the job writes")
    run_parser.add_argument(
        "--result", help="store the returned table here instead of showing its start"
    )
    run_parser.set_defaults(command=_run_command)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(
        command=_list_jobs_command
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("termloom").getOrCreate()


def _build_command(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session()
    sources, catalogue = parse_settings(arguments.settings.read_text(encoding="utf-8"))
    summary = build_release(
        spark,
        sources,
        Tables(spark, arguments.registry).registry,
        arguments.input,
        arguments.output,
        input_format=arguments.input_format,
        strict=arguments.strict,
        catalogue=catalogue,
        set_order=arguments.sort_by,
    )
    summary.show(len(sources), truncate=False)
    return 0 if summary.where("NOT manifest_written").isEmpty() else 1


def _run_command(arguments: argparse.Namespace) -> int:
    job = all_jobs()[arguments.job]
    if arguments.output and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{arguments.job} writes no files; use --result to store its table"
        )
    options = {"out_dir": arguments.output} if arguments.output else {}
    with scratch_scope(spark := _get_spark_session()):
        result = job(spark, arguments.data, **options)
        if arguments.result:
            result.write.parquet(arguments.result)
        else:
            result.show(truncate=60)
    return 0


def _list_jobs_command(_: argparse.Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("termloom").setLevel(logging.INFO)
    return arguments.command(arguments)


if __name__ == "__main__":
    sys.exit(main())
