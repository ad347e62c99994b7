"""Maintain a folder of per-series CSV files for teams whose reports read plain files instead of a store.

The files carry no lineage, so a ledger table alongside them tracks it. The ledger stores every merged run's sums,
each with the file's original state for that day, before any run. A day's line is always recomputed from the ledger,
so late, duplicate or revised runs can be merged individually with the same result as merging them all at once.

The ledger acts as a write-ahead log: it is committed before any series file changes, and a completion marker is written
after the last one. If the marker is missing, the next merge recovers the interrupted runs from the ledger alone.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.file_names import exact_series_name, series_file_path
from loadledger.operators.demand import daily_sums_by_kind
from loadledger.operators.rows import distinct_days, stack
from loadledger.runtime import checkpointed, run_in_parallel, estimate_task_count
from loadledger.sources.archives import parse_series_files
from loadledger.sources.folders import HadoopFileSystem
from loadledger.sources.series_folder import (
    SERIES,
    look_up_files,
    read_series_folder,
    with_series_names,
)
from loadledger.sources.text_files import LEDGER_FOLDER, write_files
from loadledger.sources.versioned import VersionedTable
from loadledger.task_sizes import small_tasks

QUARANTINE_FOLDER = "_quarantine"

_DAY = [*SERIES, "period"]
_LEDGER = (
    "snapshot_date date, kind string, name string, period date, value double, "
    "original struct<has_line:boolean,value:double>, ledger_version int"
)


def run_ledger(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the ledger of each merged run's sums and each day's ``original`` state. Retracted sums are null."""
    return VersionedTable(
        spark, f"{folder}/{LEDGER_FOLDER}", _LEDGER, "snapshot_date", sort_by=["period"]
    )


def _completion_marker_path(folder: str, version: int) -> str:
    return f"{folder}/{LEDGER_FOLDER}/finished/{version:08d}"


def unfinished_runs(spark: SparkSession, folder: str) -> list[date]:
    """Return runs that are in the ledger but may be missing from some files because the last merge was interrupted."""
    ledger = run_ledger(spark, folder)
    version = ledger.version()
    if version == 0 or HadoopFileSystem(spark, folder).exists(
        _completion_marker_path(folder, version)
    ):
        return []
    return distinct_days(
        ledger.read().filter(F.col("ledger_version") == version), "snapshot_date"
    )


def unpack_series_files(files: DataFrame, folder: str) -> None:
    """Write the series files in a ``(file_path, content)`` DataFrame to ``folder`` with their content unchanged."""
    write_files(
        with_series_names(files).withColumn(
            "file_path", series_file_path(*map(F.col, SERIES))
        ),
        folder,
    )


def _sums_with_retractions(
    snapshots: DataFrame, previous_entries: DataFrame
) -> DataFrame:
    """Return the runs' daily sums, plus null-valued retractions for keys found only in their ``previous_entries``."""
    daily_sums = stack(daily_sums_by_kind(snapshots), previous_entries.drop("value"))
    return daily_sums.groupBy("snapshot_date", *_DAY).agg(F.max("value").alias("value"))


def _resolve_daily_states(
    updates: DataFrame, ledger_entries: DataFrame, lines: DataFrame, runs: list[date]
) -> DataFrame:
    """Return the incoming ``sums``, ``original`` state and ``final`` state for each series and day.

    A day without updates keeps its last line in the file. Other days take the latest non-retracted sum from these
    runs or from other runs in ``ledger_entries``, and revert to their original state if there is none.
    """
    run_sum = F.struct("snapshot_date", "value")
    active_sum = F.when(F.col("value").isNotNull(), run_sum)
    candidates = stack(
        updates.select(*_DAY, run_sum.alias("sum"), active_sum.alias("standing")),
        ledger_entries.select(
            *_DAY,
            "original",
            F.when(~F.col("snapshot_date").isin(runs), active_sum).alias("standing"),
        ),
        lines.dropna(subset="period").select(
            *_DAY, F.struct("file_path", "line_number", "value").alias("line")
        ),
    )
    file_state, run_state = (
        F.struct(
            F.max(column).isNotNull().alias("has_line"),
            F.max(column)["value"].alias("value"),
        )
        for column in ("line", "standing")
    )
    original_state = F.coalesce(F.max("original"), file_state)
    final_state = (
        F.when(F.count("sum") == 0, file_state)
        .when(run_state["has_line"], run_state)
        .otherwise(original_state)
    )
    agg_exprs = (
        F.collect_list("sum").alias("sums"),
        original_state.alias("original"),
        final_state.alias("final"),
    )
    return candidates.repartition(*SERIES).groupBy(*_DAY).agg(*agg_exprs)


def _quarantine_files(lines: DataFrame) -> DataFrame:
    """Build a JSON report of each file's undated lines, named by content hash to avoid duplicates and overwrites."""
    entries = F.sort_array(F.collect_list(F.struct("file_path", "line_number", "line")))
    content = F.concat(
        F.array_join(F.transform(entries, lambda entry: F.to_json(entry)), "\n"),
        F.lit("\n"),
    )
    reports = (
        lines.filter(F.isnull("period"))
        .groupBy("file_path")
        .agg(content.alias("content"))
    )
    return reports.withColumn(
        "file_path",
        F.format_string(f"{QUARANTINE_FOLDER}/%s.json", F.sha2("content", 224)),
    )


def _changed_files(days: DataFrame, files: DataFrame) -> DataFrame:
    """Return the content of each new or changed series file. Collected arrays are bounded at one line per day."""
    line = F.concat(
        "period",
        F.lit(","),
        F.coalesce(F.col("final.value").cast("string"), F.lit("")),
        F.lit("\n"),
    )
    lines = F.sort_array(F.collect_list(F.when(F.col("final.has_line"), line)))
    return (
        days.groupBy(*SERIES)
        .agg(
            F.concat(F.lit("period,value\n"), F.array_join(lines, "")).alias("content")
        )
        .join(
            with_series_names(files)
            .withColumnRenamed("content", "before")
            .hint("merge"),
            SERIES,
            "left",
        )
        .filter(~F.col("content").eqNullSafe(F.col("before")))
        .withColumn(
            "file_path", F.coalesce("file_path", series_file_path(*map(F.col, SERIES)))
        )
    )


def merge_runs(
    snapshots: DataFrame,
    folder: str,
    run_dates: Sequence[date] | None = None,
    empty_runs: Collection[date] = (),
) -> DataFrame:
    """Merge confirmed demand for ``run_dates`` (default: all) into ``folder``; return each affected ``(kind, name)``.

    Only the affected series' files are opened, without listing their folders. Each file is created or rewritten,
    deduplicated and sorted by period, unless it is already up to date. Lines with an invalid period are written to
    ``QUARANTINE_FOLDER`` before being dropped. A rerun retracts sums it no longer contains, and a series with no rows
    left keeps a header-only file. Run dates missing from ``snapshots`` are ignored unless listed in ``empty_runs``:
    those runs received responses with no values, so all their sums are retracted.

    Each file is replaced atomically, so an interruption loses no data and the next merge, for any runs, completes the
    work. Requires a case-sensitive file system.
    """
    if run_dates is not None:
        snapshots = snapshots.filter(F.col("snapshot_date").isin(list(run_dates)))
    with small_tasks(snapshots.sparkSession, estimate_task_count(snapshots)):
        return _merge(snapshots, folder, empty_runs)


def _merge(
    snapshots: DataFrame, folder: str, empty_runs: Collection[date]
) -> DataFrame:
    spark = snapshots.sparkSession
    ledger = run_ledger(snapshots.sparkSession, folder)
    input_runs = {*distinct_days(snapshots, "snapshot_date"), *empty_runs}
    interrupted_runs = set(unfinished_runs(spark, folder)) - input_runs
    version = ledger.version() + 1
    recovered_sums = ledger.read(interrupted_runs).select(
        "snapshot_date", *_DAY, "value"
    )
    updates = checkpointed(
        stack(
            _sums_with_retractions(snapshots, ledger.read(input_runs)), recovered_sums
        )
    )
    # Checkpoint the file contents so a retried task cannot read files that another task has already rewritten.
    files, periods = run_in_parallel(
        spark,
        lambda: checkpointed(look_up_files(updates, folder)),
        lambda: distinct_days(updates, "period"),
    )
    lines = parse_series_files(files, exact_series_name)
    ledger_entries = (
        ledger.read()
        .filter(F.col("period").isin(periods))
        .join(updates.hint("merge"), _DAY, "left_semi")
    )
    daily_states = checkpointed(
        _resolve_daily_states(
            updates, ledger_entries, lines, sorted(input_runs | interrupted_runs)
        )
    )

    new_entries = daily_states.select(
        *_DAY, "original", F.lit(version).alias("ledger_version"), F.inline("sums")
    )
    run_in_parallel(
        spark,
        lambda: ledger.replace(new_entries),
        lambda: write_files(_quarantine_files(lines), folder),
    )
    write_files(_changed_files(daily_states, files), folder)
    HadoopFileSystem(spark, folder).create_atomically(
        _completion_marker_path(folder, version), ""
    )
    return updates.select(*SERIES).distinct()


def update_series_files(
    snapshots: DataFrame, folder: str, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Run :func:`merge_runs` and read all files back. ``line_number`` is null for unaffected series."""
    affected_series = merge_runs(snapshots, folder, run_dates).withColumn(
        "is_touched", F.lit(True)
    )
    stored_df = read_series_folder(snapshots.sparkSession, folder).join(
        affected_series, SERIES, "left"
    )
    return stored_df.withColumn(
        "line_number", F.when(F.col("is_touched"), F.col("line_number"))
    ).drop("is_touched")
