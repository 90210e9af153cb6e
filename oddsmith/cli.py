"""Run the study's jobs on a folder of campaign exports."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.layout import LayoutSpec
from oddsmith.plans import jobs
from oddsmith.plans.exports import ExportLoader
from oddsmith.plans.incremental_load import ExportTables
from oddsmith.plans.screening import BALANCED, CENTERED
from oddsmith.session import build_session
from oddsmith.sources.stored import read_stored
from oddsmith.streaming.exports import ExportIngest

_SCREENING_METHODS = {method.name: method for method in (CENTERED, BALANCED)}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("oddsmith").setLevel(logging.INFO)
    _run_command(build_session(args.master), args).show(args.rows, truncate=40)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "show":
        return read_stored(spark, args.table)
    job_args = spark, args.input_folder, args.output_folder
    match args.command:
        case "validate":
            return ExportLoader(*job_args, args.max_files).file_report()
        case "load":
            return ExportLoader(*job_args, args.max_files).records()
        case "features":
            return jobs.feature_table_job(*job_args, args.max_files)[0]
        case "embed":
            return jobs.embedding_job(
                *job_args,
                args.max_files,
                LayoutSpec(epochs=args.epochs, seed=args.seed),
            )
        case "pca":
            return jobs.pca_job(*job_args, args.max_files)
        case "screen":
            return jobs.screening_job(
                *job_args, args.max_files, _SCREENING_METHODS[args.method]
            )
        case "load-new":
            tables = ExportTables(*job_args)
            tables.load_new_files()
            return tables.file_report.read()
        case "watch":
            ingest = ExportIngest(*job_args)
            ingest.watch(args.every)
            return ingest.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oddsmith", description=__doc__)
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; by default spark-submit decides",
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(
        name: str, description: str, with_max_files: bool = True
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument("input_folder", help="the folder of CSV exports")
        job_parser.add_argument("output_folder", help="where results are stored")
        if with_max_files:
            job_parser.add_argument(
                "--max-files",
                type=int,
                help="read only so many CSV files, the first by name",
            )
        return job_parser

    add_job_parser("validate", "say which files load, and why the others do not")
    add_job_parser("load", "store the typed records, and set bad ones aside")
    add_job_parser("features", "store the standardized feature table")
    embed_parser = add_job_parser("embed", "map the campaigns in two dimensions")
    embed_parser.add_argument("--epochs", type=int, default=LayoutSpec.epochs)
    embed_parser.add_argument("--seed", type=int, default=LayoutSpec.seed)
    add_job_parser(
        "pca", "find principal components, then tune, train and report the classifier"
    )
    screen_parser = add_job_parser(
        "screen", "rank single features by how well they predict success"
    )
    screen_parser.add_argument(
        "--method", choices=_SCREENING_METHODS, default=CENTERED.name
    )
    add_job_parser(
        "load-new", "add the files that no earlier run has loaded", with_max_files=False
    )
    watch_parser = add_job_parser(
        "watch",
        "append the cleaned campaigns of files as they arrive",
        with_max_files=False,
    )
    watch_parser.add_argument(
        "--every",
        help="keep looking at this interval, such as '1 minute', instead of ending",
    )
    subparsers.add_parser("show", help="print a stored table").add_argument(
        "table", help="its folder"
    )
    return parser
