"""The command line: list or run jobs, read a landing folder, start a stream, compact tables."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchframe.plans import jobs
from pitchframe.readers import FmReader, SwReader
from pitchframe.runtime import build_session
from pitchframe.sources.compaction import SMALL_FILE_BYTES, compact
from pitchframe.sources.folder import Manifest
from pitchframe.sources.inventory import read_inventory, stream_notifications
from pitchframe.sources.landing import (
    FILE_TABLES,
    Landing,
    as_landings,
    is_landing_folder,
    read_responses,
    stream_table,
)
from pitchframe.sources.tables import Table, write_table
from pitchframe.streaming.base import follow_notices, keep_refreshing
from pitchframe.streaming.events import ingest_events, track_marks
from pitchframe.streaming.lag import watch_event_lag
from pitchframe.streaming.payloads import maintain_store
from pitchframe.streaming.responses import extract_responses
from pitchframe.streaming.schedule import maintain_schedule
from pitchframe.streaming.standings import maintain_standings

_READERS = {"fm": FmReader, "sw": SwReader}

# Stream name -> (job function, required reader class, source tables).
_STREAMS = {
    "events": (ingest_events, SwReader, ["event_files"]),
    "marks": (track_marks, None, ["event_files"]),
    "schedule": (maintain_schedule, FmReader, ["fm_season_files"]),
    "standings": (maintain_standings, SwReader, ["sw_season_files"]),
    "responses": (extract_responses, None, ["raw_responses"]),
    "lag": (watch_event_lag, None, ["sw_season_files", "event_files"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, defaulting to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        _run_job(args, _parse_job_options(parser, args))
    elif args.command == "read":
        spark = build_session()
        landing = Landing.from_folder(
            spark,
            args.input,
            manifest_dir=args.manifests,
            inventory=_load_inventory(spark, args),
        )
        landing = _with_settings(landing, args).with_downloads(args.output)
        reader = _READERS[args.feed](
            landing, args.leagues, args.seasons, store=not args.no_store
        )
        for name, table_df in reader.store(args.output).items():
            print(f"{name}: {table_df.count()} rows")
    elif args.command == "compact":
        spark = build_session()
        for path in args.tables:
            print(
                f"{path}: {compact(Table.open(spark, path), args.small_bytes)} partitions merged"
            )
    else:
        _run_stream(build_session(), parser, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchframe", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe all batch jobs")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--registry", help="a CSV file of leagues, in place of the input's"
    )
    common_parser.add_argument(
        "--aliases", nargs="+", default=[], help="JSON files of team aliases"
    )
    common_parser.add_argument(
        "--site", help="what fm links start with, such as https://fm.example"
    )
    common_parser.add_argument(
        "--manifests", help="where to keep the lists of a folder's files"
    )
    common_parser.add_argument(
        "--inventory", help="a Parquet table of the files, in place of a listing"
    )

    batch_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    batch_parser.add_argument(
        "--no-store", action="store_true", help="show the result and write nothing"
    )

    run_parser = commands.add_parser(
        "run", parents=[batch_parser], help="run a batch job"
    )
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "--input",
        required=True,
        help="a folder of tables, a landing folder or a payload store",
    )
    run_parser.add_argument(
        "--responses", help="a Parquet table of downloads, in place of the input's"
    )
    run_parser.add_argument(
        "--complete-logs",
        action="store_true",
        help="prefer full_event_files to event_files",
    )
    run_parser.add_argument(
        "--output", help="where to store tables; without it the first rows are shown"
    )
    run_parser.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="job parameters"
    )

    read_parser = commands.add_parser(
        "read",
        parents=[batch_parser],
        help="store all tables of a feed from a landing folder",
    )
    read_parser.add_argument("feed", choices=_READERS)
    read_parser.add_argument("--input", required=True, help="the landing folder")
    read_parser.add_argument("--output", required=True)
    read_parser.add_argument("--leagues", nargs="+")
    read_parser.add_argument("--seasons", nargs="+")

    stream_parser = commands.add_parser(
        "stream",
        parents=[common_parser],
        help="keep a table current as input files arrive",
    )
    stream_parser.add_argument("stream", choices=[*_STREAMS, "store"])
    stream_parser.add_argument(
        "--input", required=True, help="a folder of tables or a landing folder"
    )
    stream_parser.add_argument("--output", required=True)
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; without it, stop when caught up'
    )
    stream_parser.add_argument(
        "--notices",
        help="a folder where notices of new files arrive; the input is never listed",
    )

    compact_parser = commands.add_parser(
        "compact", help="merge the small parts of stored tables"
    )
    compact_parser.add_argument(
        "tables", nargs="+", help="partitioned tables that no job is writing to"
    )
    compact_parser.add_argument(
        "--small-bytes",
        type=int,
        default=SMALL_FILE_BYTES,
        help="the mean size of parts to merge",
    )
    return parser


def _parse_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict:
    job_params = list(inspect.signature(jobs()[args.job]).parameters)[2:]
    options = {"out_dir": args.output} if "out_dir" in job_params else {}
    for setting in args.set:
        name, separator, text = setting.partition("=")
        if name not in job_params or not separator:
            parser.error(
                f"cannot set {setting!r}; {args.job} takes: {', '.join(job_params) or 'nothing'}"
            )
        options[name] = _parse_option_value(text)
    if args.no_store and "out_dir" in job_params:
        if "store" not in job_params:
            parser.error(
                f"{args.job} exists to store tables, so it takes no --no-store"
            )
        options["store"] = False
    if "as_of" in job_params and not isinstance(options.get("as_of"), datetime):
        parser.error(
            f"{args.job} needs the time to plan for: --set as_of=YYYY-MM-DDTHH:MM"
        )
    return options


def _parse_option_value(text: str):
    """Parse `text` as an ISO date, ISO datetime or JSON value, falling back to the raw string."""
    if re.match(r"\d{4}-\d\d-\d\d", text):
        return datetime.fromisoformat(text) if "T" in text else date.fromisoformat(text)
    try:
        return json.loads(text)
    except ValueError:
        return text


def _with_settings(landing: Landing, args: argparse.Namespace) -> Landing:
    return landing.with_settings(args.registry, args.aliases, args.site)


def _load_inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return read_inventory(spark, args.inventory) if args.inventory else None


def _run_job(args: argparse.Namespace, options: dict) -> None:
    spark = build_session()
    landing = Landing.open(
        spark, args.input, args.manifests, _load_inventory(spark, args)
    )
    landing = _with_settings(landing, args)
    if args.responses:
        landing = landing.replacing(raw_responses=read_responses(spark, args.responses))
    if args.complete_logs:
        landing = landing.with_complete_logs()
    result = jobs()[args.job](spark, landing, **options)
    if args.output and "out_dir" not in options and not args.no_store:
        write_table(result, f"{args.output}/{args.job}")
    else:
        result.show(truncate=40)


def _run_stream(
    spark: SparkSession, parser: argparse.ArgumentParser, args: argparse.Namespace
) -> None:
    landing = _with_settings(Landing.open(spark, args.input), args)
    is_landing_input = is_landing_folder(spark, args.input)
    if args.stream == ("responses" if is_landing_input else "store"):
        required_input = (
            "a folder of tables" if is_landing_input else "a landing folder"
        )
        parser.error(f"the stream {args.stream} follows only {required_input}")

    def read_stream(table: str) -> DataFrame:
        if is_landing_input:
            return as_landings(_stream_folder(spark, args, *FILE_TABLES[table]), table)
        return stream_table(spark, f"{args.input}/{table}.parquet", table)

    spark.streams.resetTerminated()
    if args.stream == "store":
        maintain_store(landing, _stream_folder(spark, args), args.output, args.every)
    else:
        job, reader_cls, tables = _STREAMS[args.stream]
        readers = [reader_cls(landing)] if reader_cls else []
        job(*readers, *map(read_stream, tables), args.output, args.every)
    spark.streams.awaitAnyTermination()


def _stream_folder(
    spark: SparkSession,
    args: argparse.Namespace,
    feed: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    manifest_dir = args.manifests or f"{args.output}/{args.stream}.manifests"
    manifest = Manifest(spark, args.input, feed, kind, manifest_dir)
    if args.inventory or not args.notices:
        manifest.refresh(inventory=_load_inventory(spark, args))
    if args.notices:
        query = follow_notices(
            manifest, stream_notifications(spark, args.notices), args.every
        )
        if not args.every:
            query.awaitTermination()
            spark.streams.resetTerminated()
    elif args.every:
        keep_refreshing(manifest, args.every)
    return manifest.stream()
