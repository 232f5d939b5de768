"""Command-line interface. Run ``python -m wordtide`` or ``spark-submit wordtide/__main__.py``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.ranking import REPORT_SIZE
from wordtide.plans.catalog import discover_queries, stores_output
from wordtide.plans.ingest.csv_lines import convert_csv_export
from wordtide.plans.reports.count_files import run_count_file_reports
from wordtide.plans.reports.files import (
    run_group_reports,
    run_overall_report,
    run_yearly_reports,
)
from wordtide.session import build_session
from wordtide.sinks.tables import write_table
from wordtide.streaming.arrivals import read_file_path_stream
from wordtide.streaming.ingest import FolderIngest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. On failure, the process exits with an error."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wordtide").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is _list_queries:
        command()
    else:
        command(build_session(), **options)


def _build_parser() -> ArgumentParser:
    path_args = ArgumentParser(add_help=False)
    path_args.add_argument(
        "source", help="a file, a folder, a glob or a .parquet table"
    )
    path_args.add_argument("output", help="the folder to write")

    count_args = ArgumentParser(add_help=False)
    count_args.add_argument(
        "--stop-list",
        dest="stop_lists",
        action="append",
        default=[],
        metavar="FILE",
        help="words to skip, one per line; may be given several times",
    )
    count_args.add_argument(
        "--ignore-case",
        dest="case_sensitive",
        action="store_false",
        help="lower-case the text",
    )
    count_args.add_argument(
        "-k", type=int, default=REPORT_SIZE, help="words per report"
    )

    year_args = ArgumentParser(add_help=False)
    year_args.add_argument(
        "--years",
        type=_parse_year_range,
        default=NEWS_YEARS,
        metavar="FIRST-LAST",
        help="valid years",
    )

    parser = ArgumentParser(prog="wordtide", description="Word frequencies on Spark.")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command(
        "top",
        run_overall_report,
        "report the most frequent words",
        path_args,
        count_args,
    )

    yearly_parser = add_command(
        "yearly",
        run_yearly_reports,
        "write a report per year",
        path_args,
        count_args,
        year_args,
    )
    yearly_parser.add_argument(
        "--strict", action="store_true", help="fail on words without a year"
    )
    yearly_parser.add_argument(
        "--csv", action="store_true", help="the source is a date,headline export"
    )

    grouped_parser = add_command(
        "grouped", run_group_reports, "write a report per group", path_args, count_args
    )
    grouped_parser.add_argument(
        "--group", required=True, help="the table's grouping column"
    )
    grouped_parser.add_argument(
        "--text", default="line", help="the table's text column"
    )

    rank_parser = add_command(
        "rank",
        run_count_file_reports,
        "report on SequenceFiles of counts",
        path_args,
        year_args,
    )
    rank_parser.add_argument(
        "--by-year", action="store_true", help="the keys start with a year"
    )
    rank_parser.add_argument(
        "-k", type=int, default=REPORT_SIZE, help="words per report"
    )

    add_command(
        "convert",
        convert_csv_export,
        "turn a CSV export into dated lines",
        path_args,
        year_args,
    )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "load a folder's new files into a line table",
        path_args,
        year_args,
    )
    ingest_parser.add_argument("--files-per-batch", type=int, default=10_000)

    query_parser = add_command(
        "query", _run_query, "run a named query on a folder of standard tables"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output")

    add_command("queries", _list_queries, "list the named queries")
    return parser


def _parse_year_range(text: str) -> YearRange:
    first, last = map(int, text.split("-"))
    return YearRange(first, last)


def _ingest(
    spark: SparkSession,
    source: str,
    output: str,
    years: YearRange,
    files_per_batch: int,
) -> None:
    FolderIngest(spark, output, years).catch_up(
        read_file_path_stream(spark, source, files_per_batch)
    )


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query and save its result to ``output`` as Parquet, unless it writes its own."""
    query = discover_queries()[name]
    if stores_output(query):
        query(spark, data_dir, output).show()
    else:
        write_table(query(spark, data_dir), output).show()


def _list_queries() -> None:
    for name, query in discover_queries().items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")
