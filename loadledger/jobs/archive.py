"""Import legacy snapshot and series CSV archives, and maintain a consolidated snapshot archive."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.file_names import snapshot_file_date
from loadledger.jobs.daily import build_snapshots
from loadledger.jobs.publish import publish_full_snapshots
from loadledger.jobs.series import init_store_from_series
from loadledger.operators.report import with_report_names
from loadledger.operators.rows import distinct_days, keep_latest, stack
from loadledger.operators.series import finite_values, select_kind, union_kinds
from loadledger.runtime import cached, run_in_parallel
from loadledger.schemas import KINDS
from loadledger.sources.archives import (
    parse_series_files,
    find_skipped_series_files,
    find_skipped_snapshot_files,
    parse_snapshot_files,
)
from loadledger.sources.outputs import save
from loadledger.sources.store import Store

_LINE_COLUMNS = ("file_path", "line_number", "line")


class ImportResult(NamedTuple):
    """Outputs of an import, read back from storage."""

    rows: DataFrame
    quarantined_lines: DataFrame
    skipped_files: DataFrame


def import_snapshot_files(store: Store, files: DataFrame) -> ImportResult:
    """Import CSV snapshots into the store's ``archived_snapshots``. Reimporting a file replaces only its own rows.

    Lines whose period is not a valid date are quarantined, and non-numeric values become null. Unknown columns are
    preserved in ``extras``, like the unknown fields of fetched records.
    """
    report_dir = f"{store.root}/snapshot_import"
    dates = distinct_days(files, snapshot_file_date("file_path"))
    retained_rows = store.archived_snapshots.read(dates).join(
        files.select("file_path"), "file_path", "left_anti"
    )
    with cached(parse_snapshot_files(files, keep_extras=True)) as lines:
        _, quarantined, skipped = run_in_parallel(
            store.spark,
            lambda: store.archived_snapshots.replace(
                stack(retained_rows, lines.filter(~F.col("bad_period"))), dates
            ),
            lambda: save(
                lines.filter("bad_period").select(*_LINE_COLUMNS),
                report_dir,
                "quarantined_lines",
                "json",
            ),
            lambda: save(
                find_skipped_snapshot_files(files), report_dir, "skipped_files", "json"
            ),
        )
    return ImportResult(store.archived_snapshots.read(), quarantined, skipped)


class ArchiveResult(NamedTuple):
    """All rows of an archive, read back from storage, and the inputs skipped by the latest run."""

    rows: DataFrame
    skipped_files: DataFrame
    skipped_lines: DataFrame
    skipped_responses: DataFrame


def archive_snapshots(
    files: DataFrame, responses: DataFrame, output_dir: str
) -> ArchiveResult:
    """Merge CSV snapshot ``files`` and daily ``responses`` into one dated CSV archive that preserves all source fields.

    Both inputs are first staged as snapshots in ``<output_dir>/store``. Records of any type with a finite value are
    then written to ``<output_dir>/archive``. A rerun overwrites only the dates in its input and creates no duplicates.
    Unrecognised files, lines with an invalid period and rejected responses are reported in the store.
    """
    store = Store(files.sparkSession, f"{output_dir}/store")
    imported, run_dates, file_dates = run_in_parallel(
        store.spark,
        lambda: import_snapshot_files(store, files),
        lambda: build_snapshots(store, responses),
        lambda: distinct_days(files, snapshot_file_date("file_path")),
    )
    dates = sorted({*run_dates, *file_dates})
    snapshots = finite_values(
        stack(store.archived_snapshots.read(dates), store.snapshots.read(dates))
    )
    archived = publish_full_snapshots(snapshots, output_dir, dates)
    return ArchiveResult(
        archived,
        imported.skipped_files,
        imported.quarantined_lines,
        store.rejected_responses.read(),
    )


def import_series_files(files: DataFrame, output_dir: str) -> ImportResult:
    """Import per-series CSV files into one Parquet table per kind, adding the report names.

    Lines without a valid period are quarantined. Duplicate periods are kept and distinguished by ``line_number``.
    """
    with cached(parse_series_files(files)) as lines:
        valid_rows = lines.dropna(subset="period").drop(
            "line", "bad_period", "bad_value"
        )
        quarantined, skipped, *tables = run_in_parallel(
            files.sparkSession,
            lambda: save(
                lines.filter(F.isnull("period")).select(*_LINE_COLUMNS),
                output_dir,
                "quarantined_lines",
                "json",
            ),
            lambda: save(
                find_skipped_series_files(files), output_dir, "skipped_files", "json"
            ),
            *(
                partial(
                    save,
                    with_report_names(select_kind(valid_rows, kind)),
                    output_dir,
                    f"{kind}_series",
                )
                for kind in KINDS
            ),
        )
    return ImportResult(union_kinds(dict(zip(KINDS, tables))), quarantined, skipped)


def init_store_from_series_files(store: Store, *archives: DataFrame) -> ImportResult:
    """Initialise a store from series archives or exports (oldest first), keeping the last row per series and period."""
    files = stack(
        *(
            archive.withColumn("archive", F.lit(index))
            for index, archive in enumerate(archives)
        )
    )
    imported = import_series_files(files, f"{store.root}/series_import")
    init_store_from_series(
        store,
        keep_latest(
            imported.rows,
            ["kind", "name", "period"],
            ["archive", "file_path", "line_number"],
        ),
    )
    return imported
