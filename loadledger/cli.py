"""Ingest, audit, clean and report on daily demand data that is subject to upstream revisions."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadledger.functions.dates import TIME_GROUPS
from loadledger.jobs import (
    archive,
    audit,
    backfill,
    clean,
    daily,
    fetch,
    lifecycle,
    publish,
    report,
    series,
)
from loadledger.jobs.series_files import merge_runs
from loadledger.operators.demand import series_as_of
from loadledger.operators.provenance import figure_provenance
from loadledger.plans.catalog import all_queries
from loadledger.runtime import build_session, checkpointed, build_local_session
from loadledger.schemas import KINDS, LOOKBACK_DAYS, OUTLIER_SIGMAS, TOP_N
from loadledger.sources.outputs import save
from loadledger.sources.paging import pages_to_responses
from loadledger.sources.responses import get_observations_with_lineage
from loadledger.sources.series_export import export_series
from loadledger.sources.series_folder import read_series_table
from loadledger.sources.store import Store
from loadledger.sources.tables import (
    read_with_schema,
    read_both_series,
    read_landed_responses,
    stream_with_schema,
)
from loadledger.sources.text_files import read_csv_folder
from loadledger.sources.web import Endpoint, plan_requests, build_respondent_feeds
from loadledger.streaming import responses as response_streams
from loadledger.streaming import snapshots as snapshot_streams

Handler = Callable[[SparkSession, Namespace], None]

_FEEDS_SCHEMA = "feed_id bigint, params map<string,array<string>>"


def _start_outlier_alerts(
    snapshots: DataFrame, store: Store, interval: str | None
) -> StreamingQuery:
    return snapshot_streams.start_outlier_alerts(
        snapshots, store, store.series["respondent"].read(), interval
    )


_STREAMS = {
    "ingest": ("raw_snapshots", snapshot_streams.start_ingest),
    "revisions": ("raw_snapshots", snapshot_streams.start_revision_log),
    "latest-observations": (
        "raw_snapshots",
        snapshot_streams.start_latest_observations,
    ),
    "monthly-key-figures": (
        "raw_snapshots",
        snapshot_streams.start_monthly_key_figures,
    ),
    "outlier-alerts": ("raw_snapshots", _start_outlier_alerts),
    "land-responses": ("daily_responses", response_streams.start_landing),
    "fetch-health": ("daily_responses", response_streams.start_fetch_health),
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "store": {"help": "root folder of the store"},
    "output": {"help": "folder for the results"},
    "data": {"help": "folder that holds the input tables as <table>.parquet"},
    "url": {
        "help": "address of the web source; its key is read from LOADLEDGER_API_KEY on the executors"
    },
    "feeds": {
        "help": "Parquet table of feed_id and its respondents or a map of params; by default one feed of all"
    },
    "connections": {
        "type": int,
        "default": Endpoint.connections,
        "help": "most requests open at once",
    },
    "refetch": {
        "action": "store_true",
        "help": "ask for all pages anew, not only for those that are still owed",
    },
    "landing": {"help": "Parquet folder of landed pages"},
    "all-fields": {
        "action": "store_true",
        "help": "write to <output>/archive, with a column for every source field",
    },
    "responses": {"help": "Parquet folder of landed daily responses"},
    "history": {"help": "Parquet folder of landed history responses"},
    "snapshots": {
        "help": "Parquet table of snapshot rows; by default the store's own, imported ones included"
    },
    "series": {
        "help": "Parquet table of (<kind>, period, value); give this or --store"
    },
    "files": {
        "help": "folder of CSV files, or a table <name>.parquet of (file_path, content)"
    },
    "newer-files": {
        "nargs": "+",
        "default": [],
        "help": "further archives, oldest first",
    },
    "folder": {"help": "working folder of series files <kind>/<name>.csv"},
    "requests": {"help": "Parquet table of report requests"},
    "input": {"help": "folder in which Parquet files arrive"},
    "run-date": {**_DATE_OPTION, "help": "the run's day; today by default"},
    "run-dates": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "the runs to work on; all by default",
    },
    "first-day": _DATE_OPTION,
    "last-day": _DATE_OPTION,
    "snapshot-date": {**_DATE_OPTION, "help": "only this snapshot; all by default"},
    "as-of": {
        **_DATE_OPTION,
        "help": "let the history replace daily runs up to this date",
    },
    "dates": {**_DATE_OPTION, "nargs": "+"},
    "lookback-days": {"type": int, "default": LOOKBACK_DAYS},
    "days": {
        "type": int,
        "default": series.RETENTION_DAYS,
        "help": "calendar days to keep",
    },
    "kind": {"choices": KINDS, "default": "respondent"},
    "sigmas": {
        "type": float,
        "default": OUTLIER_SIGMAS,
        "help": "standard deviations that make an outlier",
    },
    "timezones": {"nargs": "*", "help": "all by default"},
    "respondents": {"nargs": "*", "help": "all by default"},
    "time-group": {"choices": list(TIME_GROUPS), "default": "Daily"},
    "top-n": {"type": int, "default": TOP_N},
    "job": {"choices": list(_STREAMS)},
    "interval": {
        "help": "keep running with a batch every interval, such as '5 minutes'"
    },
    "paged": {
        "action": "store_true",
        "help": "responses arrive page by page, as the fetch commands land them",
    },
    "files-per-batch": {"type": int},
    "name": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}

_COMMANDS: dict[str, tuple[Handler, list[str], list[str]]] = {}


def _command(
    name: str, required: str, optional: str = ""
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, required.split(), optional.split()
        return handler

    return register


def _read_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    feeds = (
        spark.read.parquet(args.feeds)
        if args.feeds
        else spark.createDataFrame([(0, {})], _FEEDS_SCHEMA)
    )
    return feeds if "params" in feeds.columns else build_respondent_feeds(feeds)


def _files(spark: SparkSession, path: str, table: str) -> DataFrame:
    return (
        read_with_schema(spark, path, table)
        if path.rstrip("/").endswith(".parquet")
        else read_csv_folder(spark, path)
    )


def _read_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.snapshots:
        return read_with_schema(spark, args.snapshots, "raw_snapshots")
    if not args.store:
        raise SystemExit("Give --snapshots or --store")
    return Store.existing(spark, args.store).read_snapshots()


@_command(
    "fetch-recent", "url responses", "run-date lookback-days feeds connections refetch"
)
def _fetch_recent(spark: SparkSession, args: Namespace) -> None:
    """Fetch the lookback window from the source API and land the responses."""
    endpoint = Endpoint(args.url, connections=args.connections)
    run_date = args.run_date or date.today()
    fetch.fetch_recent(
        _read_feeds(spark, args),
        endpoint,
        run_date,
        args.responses,
        args.lookback_days,
        args.refetch,
    )


@_command(
    "fetch-history", "url history first-day last-day", "feeds connections refetch"
)
def _fetch_history(spark: SparkSession, args: Namespace) -> None:
    """Fetch a date range from the source API, day by day, and land the responses."""
    endpoint = Endpoint(args.url, connections=args.connections)
    fetch.fetch_history(
        _read_feeds(spark, args),
        endpoint,
        args.first_day,
        args.last_day,
        args.history,
        args.refetch,
    )


@_command(
    "fetch-resume",
    "landing",
    "url first-day last-day run-dates lookback-days feeds connections",
)
def _fetch_resume(spark: SparkSession, args: Namespace) -> None:
    """Show the pending pages for a history range and/or daily runs; with --url, fetch them first."""
    history_range = (
        (args.first_day, args.last_day) if args.first_day and args.last_day else None
    )
    if bool(args.first_day) != bool(args.last_day) or not (
        history_range or args.run_dates
    ):
        raise SystemExit(
            "fetch-resume needs --first-day with --last-day, or --run-dates"
        )
    feeds = _read_feeds(spark, args)
    run_dates = args.run_dates or []
    if args.url:
        endpoint = Endpoint(args.url, connections=args.connections)
        pending = fetch.resume_fetch(
            feeds, endpoint, history_range, run_dates, args.landing, args.lookback_days
        )
    else:
        pending = fetch.get_pending_requests(
            plan_requests(feeds, history_range, run_dates, args.lookback_days),
            args.landing,
        )
    print(f"stretches owed: {pending.count()}")
    pending.drop("params").orderBy("end_date", "feed_id", "first_page").show()


@_command("fetch-holes", "url history store", "feeds connections")
def _fetch_gaps(spark: SparkSession, args: Namespace) -> None:
    """Refetch only the days that the backfill failed to load."""
    endpoint = Endpoint(args.url, connections=args.connections)
    fetch.fetch_holes(
        _read_feeds(spark, args),
        endpoint,
        Store.existing(spark, args.store),
        args.history,
    )


@_command("daily", "store responses", "run-dates folder")
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed responses into snapshots, the revision log and both series, optionally updating series files."""
    store = Store(spark, args.store)
    responses = read_landed_responses(spark, args.responses, "daily_responses")
    daily.run_daily_ingest(store, responses, args.run_dates, args.folder)
    store.rejected_responses.read(args.run_dates).groupBy("status").count().show()
    daily.quarantine_records(store, responses, args.run_dates).groupBy(
        "reason"
    ).count().show()


@_command("backfill", "store history first-day last-day", "as-of")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill both series from landed history responses and record the days that failed to load."""
    store = Store(spark, args.store)
    history = read_landed_responses(spark, args.history, "backfill_responses")
    backfill.run_backfill(store, history, args.first_day, args.last_day, args.as_of)
    store.backfill_holes.read().groupBy("status").count().show()


@_command("bootstrap", "store history responses output")
def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Run the backfill and every daily ingest, then write weekly demand per series."""
    history = read_landed_responses(spark, args.history, "backfill_responses")
    responses = read_landed_responses(spark, args.responses, "daily_responses")
    save(
        lifecycle.bootstrap_then_daily(Store(spark, args.store), history, responses),
        args.output,
        "weekly_demand",
    )


@_command("adopt", "store data")
def _init_store(spark: SparkSession, args: Namespace) -> None:
    """Initialise a store from the Parquet tables timezone_series and respondent_series."""
    series.init_store_from_series(
        Store(spark, args.store), read_both_series(spark, args.data)
    )


@_command("import-series", "store files", "newer-files")
def _import_series(spark: SparkSession, args: Namespace) -> None:
    """Initialise a store from CSV files timezone/<name>.csv and respondent/<name>.csv, or from an export."""
    archives = (
        _files(spark, path, "series_files") for path in (args.files, *args.newer_files)
    )
    _print_row_counts(
        archive.init_store_from_series_files(Store(spark, args.store), *archives)
    )


@_command("import-snapshots", "store files")
def _import_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Import CSV snapshots named raw_<date>.csv into the store's archive."""
    _print_row_counts(
        archive.import_snapshot_files(
            Store(spark, args.store), _files(spark, args.files, "snapshot_files")
        )
    )


@_command("archive", "files responses output")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV snapshots and daily responses into one dated CSV archive that preserves all source fields."""
    responses = read_landed_responses(spark, args.responses, "daily_responses")
    _print_row_counts(
        archive.archive_snapshots(
            _files(spark, args.files, "snapshot_files"), responses, args.output
        )
    )


def _print_row_counts(outputs: archive.ImportResult | archive.ArchiveResult) -> None:
    for name, df in outputs._asdict().items():
        print(f"{name}: {df.count()}")


@_command("upsert", "store", "snapshots")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a backlog of snapshots into both series."""
    series.upsert_snapshots(
        Store(spark, args.store), _read_snapshots(spark, args)
    ).groupBy("kind", "action").count().show()


@_command("audit", "store", "snapshots snapshot-date")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Log the values that changed between consecutive snapshots."""
    revisions = audit.audit_revisions(
        Store(spark, args.store), _read_snapshots(spark, args), args.snapshot_date
    )
    print(f"revisions: {revisions.count()}")


@_command("publish-revisions", "store output", "run-dates")
def _publish_revisions(spark: SparkSession, args: Namespace) -> None:
    """Write the revision log as dated CSV files, with the old and new values of every source field."""
    published = publish.publish_revisions(
        Store.existing(spark, args.store), args.output, args.run_dates
    )
    print(f"revisions: {published.count()}")


@_command("publish-snapshots", "output", "store snapshots snapshot-date all-fields")
def _publish_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Write the snapshots as dated CSV files."""
    snapshots = _read_snapshots(spark, args)
    if args.all_fields:
        publish.publish_full_snapshots(
            snapshots, args.output, args.snapshot_date and [args.snapshot_date]
        )
    else:
        publish.publish_snapshots(snapshots, args.output, args.snapshot_date)


@_command("provenance", "history responses output")
def _provenance(spark: SparkSession, args: Namespace) -> None:
    """Trace the lineage of every current value in both series to its source responses or pages."""
    history = read_landed_responses(spark, args.history, "backfill_responses")
    responses = read_landed_responses(spark, args.responses, "daily_responses")
    save(
        figure_provenance(get_observations_with_lineage(history, responses)),
        args.output,
        "provenance",
    )


@_command("update-files", "folder", "store snapshots run-dates")
def _update_files(spark: SparkSession, args: Namespace) -> None:
    """Merge confirmed demand from the selected runs into a folder of series files."""
    merge_runs(_read_snapshots(spark, args), args.folder, args.run_dates)


@_command("versions", "store", "snapshots")
def _versions(spark: SparkSession, args: Namespace) -> None:
    """Compact the snapshots into a versioned history of every observation."""
    print(
        f"versions: {audit.compact_history(Store(spark, args.store), _read_snapshots(spark, args)).count()}"
    )


@_command("as-of", "store dates output", "snapshots kind")
def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a point-in-time view of a series for each given date."""
    save(
        series_as_of(_read_snapshots(spark, args), args.dates, args.kind),
        args.output,
        "series_as_of",
    )


@_command("clean-series", "output", "store series kind sigmas")
def _clean_series(spark: SparkSession, args: Namespace) -> None:
    """Fill in missing dates, mask outliers and interpolate; write the cleaned series and a cleaning log."""
    if bool(args.store) == bool(args.series):
        raise SystemExit("clean-series needs either --store or --series")
    if args.series:
        df = read_with_schema(spark, args.series, f"{args.kind}_series")
    else:
        df = Store.existing(spark, args.store).series[args.kind].read()
    clean.run_clean_series(df, args.output, args.kind, args.sigmas).log.groupBy(
        "issue", "action"
    ).count().show()


@_command("clean-snapshots", "files output", "sigmas")
def _clean_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Build respondent series from CSV snapshots and clean them."""
    result = clean.run_clean_snapshots(
        _files(spark, args.files, "snapshot_files"), args.output, args.sigmas
    )
    result.log.groupBy("issue", "action").count().show()


@_command(
    "report",
    "",
    "store folder output first-day last-day timezones respondents time-group top-n",
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Show the demand report for one set of filters, and optionally write its sections to --output."""
    if bool(args.store) == bool(args.folder):
        raise SystemExit("report needs either --store or --folder")
    if args.folder:
        # The default date range is derived from all respondents, so only filter them here if a range is given.
        names_by_kind = zip(
            KINDS,
            (
                args.timezones,
                args.respondents if args.first_day and args.last_day else None,
            ),
        )
        tables = (
            checkpointed(read_series_table(spark, args.folder, kind, names))
            for kind, names in names_by_kind
        )
    else:
        tables = (
            table.read() for table in Store.existing(spark, args.store).series.values()
        )
    filters = args.first_day, args.last_day, args.timezones, args.respondents
    sections = report.run_demand_report(*tables, *filters, args.time_group, args.top_n)
    for name, df in (
        (sections.save(args.output) if args.output else sections)._asdict().items()
    ):
        print(name)
        sort_columns = [
            column
            for column in ("bucket_start", "period", "position")
            if column in df.columns
        ]
        df.orderBy(sort_columns or df.columns).show(truncate=False)


@_command("requests", "store requests output")
def _requests(spark: SparkSession, args: Namespace) -> None:
    """Generate reports in batch from a table of report requests."""
    tables = (
        table.read() for table in Store.existing(spark, args.store).series.values()
    )
    report.run_report_requests(
        read_with_schema(spark, args.requests, "report_requests"), *tables, args.output
    )


@_command("export", "store output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write one CSV file per timezone and per respondent."""
    export_series(Store.existing(spark, args.store).read_series(), args.output)


@_command("retain", "store", "kind days")
def _apply_retention(spark: SparkSession, args: Namespace) -> None:
    """Write a new version of a series table containing only the days in the retention window."""
    counts = series.apply_retention(
        Store.existing(spark, args.store), args.kind, args.days
    )
    counts.groupBy().sum("removed_rows", "kept_rows").show()


@_command("superseded", "store")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders referenced only by earlier versions of the store's tables."""
    for folder in Store.existing(spark, args.store).superseded_folders():
        print(folder)


@_command("stream", "job input store", "interval files-per-batch paged")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until its backlog is processed, or indefinitely with --interval."""
    table, start_query = _STREAMS[args.job]
    if args.paged and table != "daily_responses":
        raise SystemExit(f"Stream {args.job} reads snapshots, not pages")
    input_stream = stream_with_schema(
        spark, args.input, "source_pages" if args.paged else table, args.files_per_batch
    )
    input_stream = (
        pages_to_responses(input_stream, "run_date") if args.paged else input_stream
    )
    start_query(
        input_stream, Store(spark, args.store), args.interval
    ).awaitTermination()


@_command("query", "name data", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a predefined query, and optionally write the full result to --output."""
    df = all_queries()[args.name](spark, args.data)
    (save(df, args.output, args.name) if args.output else df).show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loadledger", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine, with settings that suit small inputs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.handler(
        build_local_session(args.local_cores) if args.local_cores else build_session(),
        args,
    )
