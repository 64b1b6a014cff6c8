"""Command-line interface: ``python -m canvass list`` and ``python -m canvass run JOB``."""

import argparse
import inspect
import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from canvass.election import CALENDAR, Calendar
from canvass.functions.names import CASE_ACCENT_INSENSITIVE
from canvass.jobs.catalog import JOBS, summary
from canvass.session import build_session
from canvass.sources.inputs import Inputs
from canvass.sources.schemas import SCHEMAS
from canvass.sources.storage import Folder
from canvass.sources.tables import register_outputs
from canvass.streaming.pace import AVAILABLE_NOW, Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the requested command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{summary(job)}")
        return
    try:
        _run(args)
    except FileExistsError as error:
        raise SystemExit(f"canvass: {error}") from error


def _run(args: argparse.Namespace) -> None:
    logging.basicConfig()
    logging.getLogger("canvass").setLevel(logging.INFO)
    job = JOBS[args.job]
    options = {
        "output_dir": args.output,
        "calendar": Calendar(args.opens, args.closes, args.pivot),
        "pace": Pace(args.batch_bytes, args.every, args.buckets),
        "log_old_id": args.log_old_id,
    }
    job_kwargs = {
        name: options[name]
        for name in options.keys() & inspect.signature(job).parameters
    }
    if ("output_dir" in job_kwargs or args.register) and args.output is None:
        raise SystemExit(f"canvass: {args.job} stores tables, so it needs --output")
    tables = dict(args.table)
    columns = dict(args.column)
    source = Inputs(args.source, tables, columns, args.collation)

    spark = build_session(f"canvass {args.job}")
    if args.output is None or "output_dir" in job_kwargs:
        result = job(spark, source, **job_kwargs)
    else:
        output = Folder(spark, args.output)
        if output.has(args.job):
            raise FileExistsError(
                f"{output.path_of(args.job)} exists; use a new folder"
            )
        result = output.publish(args.job, job(spark, source, **job_kwargs))
    if args.register:
        print(
            "registered", *register_outputs(Folder(spark, args.output), args.register)
        )
    result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="canvass", description="Jobs on running vote counts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    add = subparsers.add_parser(
        "run", help="run one job and show its first rows"
    ).add_argument
    add("job", choices=JOBS, metavar="JOB", help="a name from the list command")
    add(
        "--source",
        required=True,
        help="folder of NAME.parquet tables, or catalog:DATABASE",
    )
    add(
        "--output",
        help="folder for the job's tables; a report is stored under its own name",
    )
    add(
        "--register",
        metavar="DATABASE",
        help="also enter the stored tables in the catalog",
    )
    add(
        "--table",
        type=partial(_parse_assignment, "NAME=PATH", SCHEMAS),
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read one input table from another path, or from catalog:DATABASE.TABLE",
    )
    columns = sorted({column for schema in SCHEMAS.values() for column in schema.names})
    add(
        "--column",
        type=partial(_parse_assignment, "NAME=STORED", columns),
        action="append",
        default=[],
        metavar="NAME=STORED",
        help="read a column that is stored under another name",
    )
    add(
        "--collation",
        nargs="?",
        const=CASE_ACCENT_INSENSITIVE,
        help="compare names by this Spark collation; without a name, past case and accents",
    )
    parse_datetime = datetime.fromisoformat
    add(
        "--opens",
        type=parse_datetime,
        default=CALENDAR.opens,
        help="first valid time of a reading",
    )
    add(
        "--closes",
        type=parse_datetime,
        default=CALENDAR.closes,
        help="last valid time of a reading",
    )
    add(
        "--pivot",
        type=parse_datetime,
        default=CALENDAR.pivot,
        help="end of the early count",
    )
    add(
        "--batch-bytes",
        type=int,
        default=AVAILABLE_NOW.batch_bytes,
        help="size of a micro-batch",
    )
    add("--every", help="keep a stream running at this interval, such as '30 seconds'")
    add(
        "--buckets",
        type=int,
        default=AVAILABLE_NOW.buckets,
        help="parts of a stream's live tables",
    )
    add(
        "--log-old-id",
        action="store_true",
        help="log the replaced id of an updated fact",
    )
    return parser


def _parse_assignment(form: str, names: Collection[str], text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if name not in names or not value:
        raise argparse.ArgumentTypeError(
            f"expected {form} with one of: {', '.join(names)}"
        )
    return name, value
