"""Command-line interface: ``python -m aerosift <command>`` or ``spark-submit aerosift/__main__.py <command>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import Period
from aerosift.operators.registry import deduplicate_registry
from aerosift.operators.selection import keep_first
from aerosift.plans import download, legacy, registry, telemetry
from aerosift.plans.backfill import run_backfill
from aerosift.plans.history import DeviceHistory
from aerosift.schema import (
    ALL_FIELDS,
    LEGACY_MODEL_PREFIX,
    REGISTRY_TYPES,
    SMALL_FIELDS,
)
from aerosift.session import build_session, small_file_settings
from aerosift.sinks.tables import write_table
from aerosift.sources.csv_files import (
    parse_calibration_csv,
    parse_country_csv,
    parse_registry_csv,
)
from aerosift.sources.files import read_files, stream_files
from aerosift.sources.legacy import find_extra_columns, model_glob
from aerosift.sources.listings import read_listing_files
from aerosift.sources.service import make_fetch_service
from aerosift.streaming.ingest import LiveLegacyHourly, PayloadIngest
from aerosift.streaming.runner import StreamOptions

_QUERY_MODULES = (
    "telemetry",
    "legacy",
    "devices",
    "health",
    "air",
    "models",
    "streams",
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`aerosift.queries`, keyed by name."""
    modules = [resolve_name(f"aerosift.queries.{name}") for name in _QUERY_MODULES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


_OPTIONS = {
    "--out": dict(required=True, help="output folder"),
    "--input": dict(required=True, help="folder of downloaded files"),
    "--format": dict(
        choices=["parquet", "csv"], default="parquet", help="format of row-level tables"
    ),
    "--listings": dict(help="folder with a <dev_email>_device_list.json per account"),
    "--account": dict(
        action="append",
        help="instead of --listings, an account to fetch; may be repeated",
    ),
    "--fetch-listing": dict(
        type=resolve_name,
        metavar="MODULE:FUNCTION",
        help="fetches one account's listing",
    ),
    "--places": dict(required=True, help="Parquet gazetteer"),
    "--registry-csv": dict(
        help="registry CSV file, or folder of them, that a new registry starts from"
    ),
    "--fetch": dict(
        required=True,
        type=resolve_name,
        metavar="MODULE:FUNCTION",
        help="answers one request",
    ),
    "--start": dict(
        required=True,
        type=_utc_time,
        help="start of the range, ISO 8601, UTC by default",
    ),
    "--end": dict(required=True, type=_utc_time, help="end of the range, not included"),
    "--max-concurrent": dict(
        type=int, default=download.MAX_CONCURRENT_REQUESTS, help="simultaneous requests"
    ),
    "--max-days": dict(
        type=_days, help="cut the range into requests of at most so many days"
    ),
    "--landing": dict(
        help="also put each distinct response into this folder, for the ingest command"
    ),
    "--extra-fields": dict(
        action="store_true",
        help="keep unknown and nested JSON fields as further columns",
    ),
    "--resume": dict(
        action="store_true", help="do not request batches again that are already stored"
    ),
    "--level1": dict(action="store_true", help="also write the Level 1 tables"),
    "--history": dict(
        action="store_true", help="also upsert the readings into the per-sensor history"
    ),
    "--every": dict(
        help='keep running and look for new files at this interval, such as "1 minute"'
    ),
    "--legacy-files": dict(
        action="store_true", help="the input is legacy files, not JSON responses"
    ),
    "--device": dict(
        action="append", help="download only this cloud device id; may be repeated"
    ),
    "--small-fields": dict(
        action="store_true", help="ask for the small field preset only"
    ),
    "--from-csv": dict(
        action="store_true",
        help="the input is per-device CSV files, not JSON responses",
    ),
    "--model-prefix": dict(
        default=LEGACY_MODEL_PREFIX, help="how the names of the files to merge start"
    ),
    "--clock-offset-minutes": dict(
        type=float, default=0, help="added to every timestamp"
    ),
    "--calibrations": dict(
        help="adds Level 2: a fitted .parquet table, or CSV with Site Name, Slope, Intercept"
    ),
    "--countries": dict(
        nargs=2,
        metavar=("CSV", "PLACES"),
        help="serial-to-country lookup, and a gazetteer",
    ),
    "--all-columns": dict(
        action="store_true",
        help="keep the files' other columns too, in the row-level tables",
    ),
    "--data": dict(required=True, help="folder of stored tables"),
    "--save": dict(
        help="write the result to this folder instead of showing its first rows"
    ),
    "name": dict(help="a name from the list command"),
}


def _load_listings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.listings:
        return read_listing_files(spark, args.listings)
    if not (args.account and args.fetch_listing):
        raise SystemExit("give either --listings, or --account and --fetch-listing")
    accounts = spark.createDataFrame(
        [(account,) for account in args.account], "dev_email string"
    )
    return download.download_listings(accounts, make_fetch_service(args.fetch_listing))


def _load_calibrations(spark: SparkSession, path: str) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    return (
        spark.read.parquet(path)
        if is_parquet
        else parse_calibration_csv(read_files(spark, path))
    )


def _load_initial_registry(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    if args.registry_csv is None:
        return None
    return deduplicate_registry(
        parse_registry_csv(read_files(spark, args.registry_csv))
    ).select(*REGISTRY_TYPES)


def _run_telemetry(args: argparse.Namespace) -> None:
    """Update the registry, download and merge readings for all devices, and write hourly means."""
    spark = build_session()
    telemetry.run_telemetry(
        _load_listings(spark, args),
        spark.read.parquet(args.places),
        make_fetch_service(args.fetch),
        Period(args.start, args.end),
        args.out,
        initial_registry=_load_initial_registry(spark, args),
        max_concurrent=args.max_concurrent,
        longest_request=args.max_days,
        resume=args.resume,
        landing=args.landing,
        keep_extra_fields=args.extra_fields,
        with_level1=args.level1,
        with_history=args.history,
        table_format=args.format,
    )


def _run_registry(args: argparse.Namespace) -> None:
    """Add newly listed devices to the registry and export it as CSV."""
    spark = build_session()
    listings = _load_listings(spark, args)
    places = spark.read.parquet(args.places)
    updated_registry = registry.update_registry(
        listings, places, args.out, _load_initial_registry(spark, args)
    )
    registry.write_registry_csv(updated_registry, args.out)


def _run_download(args: argparse.Namespace) -> None:
    """Download and archive a date range for the registered devices."""
    spark = build_session()
    devices = registry.open_registry(
        spark, args.out, _load_initial_registry(spark, args)
    ).read()
    if args.device:
        devices = devices.filter(F.col("cloud_device_id").isin(args.device))
    fields = SMALL_FIELDS if args.small_fields else ALL_FIELDS
    requests = download.plan_requests(
        devices, Period(args.start, args.end), fields, args.max_days
    )
    options = {
        "max_concurrent": args.max_concurrent,
        "resume": args.resume,
        "landing": args.landing,
    }
    outcomes = download.download_responses(
        requests, make_fetch_service(args.fetch), args.out, **options
    )
    outcomes.groupBy("outcome").count().show()


def _run_backfill(args: argparse.Namespace) -> None:
    """Backfill the days missing from the history written by earlier telemetry --history runs."""
    spark = build_session()
    period = Period(args.start, args.end)
    devices = registry.open_registry(spark, args.out)
    history = DeviceHistory(spark, f"{args.out}/history")
    run_backfill(
        devices.read(),
        history.read(),
        make_fetch_service(args.fetch),
        period,
        args.out,
        args.max_concurrent,
    )
    spark.read.parquet(f"{args.out}/backfill_outcomes").groupBy(
        "outcome"
    ).count().show()


def _run_merge(args: argparse.Namespace) -> None:
    """Merge downloaded JSON responses or per-device CSV files, and write hourly means."""
    files = read_files(
        build_session(), args.input, "*.csv" if args.from_csv else "*.json"
    )
    if args.from_csv:
        readings = telemetry.merge_csv_files(files, args.out, args.format)
    else:
        readings = telemetry.merge_payloads(
            files, args.out, args.format, keep_extra_fields=args.extra_fields
        )
    telemetry.write_levels(readings, args.out, args.level1, args.format)


def _run_legacy_download(args: argparse.Namespace) -> None:
    """Download a legacy file for each listed device into downloads/ in the output folder."""
    entries = registry.load_listings(_load_listings(build_session(), args), args.out)
    devices = entries.withColumn("serial", F.col("serial_number").cast("string"))
    files = download.download_legacy_files(
        keep_first(devices, ["cloud_device_id"], ["dev_email", "position"]),
        make_fetch_service(args.fetch),
        Period(args.start, args.end),
        f"{args.out}/downloads",
        args.max_concurrent,
    )
    files.groupBy("error").count().show(truncate=False)


def _run_legacy(args: argparse.Namespace) -> None:
    """Build the raw, Level 0, Level 1 and hourly tables from a folder of legacy files."""
    spark = build_session()
    countries = extra_columns = None
    if args.all_columns:
        extra_columns = find_extra_columns(
            read_files(spark, args.input, model_glob(args.model_prefix))
        )
    if args.countries:
        lookup, places = args.countries
        countries = legacy.CountrySources(
            parse_country_csv(read_files(spark, lookup)), spark.read.parquet(places)
        )
    legacy.run_legacy(
        spark,
        args.input,
        args.out,
        model_prefix=args.model_prefix,
        clock_offset=timedelta(minutes=args.clock_offset_minutes),
        countries=countries,
        calibrations=(
            _load_calibrations(spark, args.calibrations) if args.calibrations else None
        ),
        extra_columns=extra_columns,
        table_format=args.format,
    )


def _run_ingest(args: argparse.Namespace) -> None:
    """Incrementally ingest JSON responses into a per-device table, or legacy files into hourly Level 1 data."""
    spark = build_session()
    job, pattern = (
        (LiveLegacyHourly, model_glob(args.model_prefix))
        if args.legacy_files
        else (PayloadIngest, "*")
    )
    with small_file_settings(spark):
        files = stream_files(spark, args.input, pattern)
        job(spark, args.out).start(
            files, StreamOptions(every=args.every)
        ).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query against a folder of stored tables."""
    queries = get_builtin_queries()
    if args.name not in queries:
        raise SystemExit(
            f"there is no query {args.name!r}; the list command shows all of them"
        )
    result = queries[args.name](build_session(), args.data)
    if args.save:
        write_table(result, args.save, args.format)
    else:
        result.show(truncate=False)


def _run_list(_args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:30}{_get_docstring_summary(query)}")


_LISTING_OPTIONS = ["--listings", "--account", "--fetch-listing", "--out"]
_REGISTRY_OPTIONS = [*_LISTING_OPTIONS, "--places", "--registry-csv"]
_FETCH_OPTIONS = ["--fetch", "--start", "--end", "--max-concurrent"]
_DOWNLOAD_OPTIONS = [*_FETCH_OPTIONS, "--max-days", "--resume", "--landing"]
_LEVEL_OPTIONS = ["--extra-fields", "--level1", "--format"]
_LEGACY_OPTIONS = [
    "--model-prefix",
    "--clock-offset-minutes",
    "--countries",
    "--calibrations",
    "--all-columns",
]
_COMMANDS = {
    "telemetry": (
        _run_telemetry,
        [*_REGISTRY_OPTIONS, *_DOWNLOAD_OPTIONS, "--history", *_LEVEL_OPTIONS],
    ),
    "registry": (_run_registry, _REGISTRY_OPTIONS),
    "download": (
        _run_download,
        ["--out", "--registry-csv", *_DOWNLOAD_OPTIONS, "--device", "--small-fields"],
    ),
    "backfill": (_run_backfill, ["--out", *_FETCH_OPTIONS]),
    "merge": (_run_merge, ["--input", "--out", "--from-csv", *_LEVEL_OPTIONS]),
    "legacy-download": (_run_legacy_download, [*_LISTING_OPTIONS, *_FETCH_OPTIONS]),
    "legacy": (_run_legacy, ["--input", "--out", *_LEGACY_OPTIONS, "--format"]),
    "ingest": (
        _run_ingest,
        ["--input", "--out", "--legacy-files", "--model-prefix", "--every"],
    ),
    "query": (_run_query, ["name", "--data", "--save", "--format"]),
    "list": (_run_list, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = argparse.ArgumentParser(
        prog="aerosift", description="Air-quality sensor telemetry on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (run, options) in _COMMANDS.items():
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(args)
