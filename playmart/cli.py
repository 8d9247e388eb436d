"""Load song and log files into a star-schema warehouse, and report on it."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession

from playmart import commands
from playmart.jobs import JOBS
from playmart.plans.batch import LoadError
from playmart.scratch import clean_up
from playmart.session import build_session
from playmart.sources.datasets import MissingInput
from playmart.sources.jdbc import ExportError
from playmart.sources.warehouse import UnusableName

# Faults of the input or the arguments, which need a message rather than a traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    commands.CheckFailed,
    ExportError,
    FileNotFoundError,
    LoadError,
    MissingInput,
    UnusableName,
)


def month(text: str) -> date:
    """Read a month written as 2021-01 and return its first day."""
    return date.fromisoformat(f"{text}-01")


def _add_input_args(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--songs", required=required, help="root of the song JSON files"
    )
    parser.add_argument("--logs", required=required, help="root of the log JSON files")


def _add_layout_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--plain", action="store_true", help="no partitions or input positions"
    )
    parser.add_argument(
        "--shared-names", action="store_true", help="let titles and names repeat"
    )


def _add_strict_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="stop at the first bad file"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument("--rows", type=int, default=20, help="rows to print otherwise")


def _add_streaming_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--state", required=True, help="folder for this stream's progress"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )


def _add_months_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--months", type=month, nargs="+", help="only these, such as 2021-01"
    )


def _add_database_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="JDBC URL of the database")
    parser.add_argument(
        "--connections", type=int, default=8, help="writers to use at once"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of the warehouse"
        )
        sub.add_argument(
            "--name", default="playmart", help="database name (default: playmart)"
        )
        sub.set_defaults(action=action)
        return sub

    _add_layout_args(command(commands.reset))

    rebuild = command(commands.rebuild)
    _add_input_args(rebuild, required=True)
    _add_layout_args(rebuild)
    _add_strict_arg(rebuild)

    load = command(commands.load)
    _add_input_args(load, required=False)
    _add_strict_arg(load)
    for option in ("--song-folders", "--log-folders"):
        load.add_argument(
            option, nargs="+", help="only these below the root, one after another"
        )

    stream = command(commands.stream)
    stream.add_argument("kind", choices=commands.STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    _add_streaming_args(stream)

    live = command(commands.live, needs_warehouse=False)
    live.add_argument("table", choices=commands.LIVE_TABLES)
    live.add_argument("--logs", required=True, help="root of the log JSON files")
    _add_streaming_args(live)
    _add_output_args(live)

    command(commands.check).add_argument(
        "--logs", help="also account for every line of this tree"
    )

    sql = command(commands.sql)
    sql.add_argument("query")
    _add_output_args(sql)

    run = command(commands.run, needs_warehouse=False)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data", help="folder of Parquet tables, in place of warehouse and roots"
    )
    run.add_argument(
        "--set", action="append", default=[], help="a job's parameter, as NAME=VALUE"
    )
    run.epilog = "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    _add_input_args(run, required=False)
    _add_output_args(run)

    _add_input_args(command(commands.rematch), required=True)
    command(commands.readmit_songs)
    command(commands.remove_repeats)
    compact = command(commands.compact)
    compact.add_argument(
        "--target-mb", type=int, default=128, help="file size to aim for"
    )
    _add_months_arg(compact)
    command(commands.superseded)

    publish = command(commands.publish)
    publish.add_argument("--to", required=True, help="folder of the published table")
    publish.add_argument(
        "--table", default="play_details", help="name of the published table"
    )
    _add_months_arg(publish)

    export = command(commands.export)
    _add_database_args(export)
    tables = export.add_mutually_exclusive_group()
    tables.add_argument(
        "--existing", action="store_true", help="fill tables that already exist"
    )
    tables.add_argument(
        "--merge", action="store_true", help="bring an earlier export up to date"
    )
    tables.add_argument(
        "--rebuild",
        metavar="QUARANTINE",
        help="recreate the tables with all constraints; refused rows go to this new folder",
    )

    load_database = command(commands.load_database, needs_warehouse=False)
    _add_database_args(load_database)
    _add_input_args(load_database, required=False)
    load_database.add_argument(
        "--quarantine", required=True, help="new folder for rejected rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 if it was refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    # This logger would repeat each error of a query, which is raised anyway, with a stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").setLevel(logging.CRITICAL)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.action(spark, args)
    except _EXPECTED_ERRORS as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
    finally:
        clean_up(spark)
    return 0
