"""Cleaning jobs that write ``clean_series`` as Parquet and ``cleaning_log`` as JSON.

Both outputs are fully recomputed, because one new value changes the mean and standard deviation of its series.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.cleaning import clean_series, cleaning_log
from loadledger.operators.demand import current_series
from loadledger.runtime import cached, run_in_parallel
from loadledger.schemas import OUTLIER_SIGMAS
from loadledger.sources.archives import (
    find_skipped_snapshot_files,
    parse_snapshot_files,
)
from loadledger.sources.outputs import save


class CleaningResult(NamedTuple):
    """Outputs of a cleaning job, read back from storage."""

    series: DataFrame
    log: DataFrame


def run_clean_series(
    series: DataFrame,
    output_dir: str,
    key_column: str = "respondent",
    sigmas: float = OUTLIER_SIGMAS,
) -> CleaningResult:
    """Clean every series in a table. The job fails if the input has duplicate (name, period) keys."""
    # Invalid input fails while the cache is materialised, before any previous output is overwritten.
    with cached(clean_series(series, key_column, sigmas)) as cleaned:
        return CleaningResult(
            *run_in_parallel(
                series.sparkSession,
                lambda: save(cleaned.drop("action"), output_dir, "clean_series"),
                lambda: save(
                    cleaning_log(cleaned, key_column),
                    output_dir,
                    "cleaning_log",
                    "json",
                ),
            )
        )


def run_clean_snapshots(
    files: DataFrame, output_dir: str, sigmas: float = OUTLIER_SIGMAS
) -> CleaningResult:
    """Build the respondent series from an archive of CSV snapshots and clean them.

    In addition to the cleaning outputs, write ``skipped_files`` and ``unreadable_lines`` to report excluded input.
    """
    with cached(parse_snapshot_files(files)) as lines:
        reason = F.when(F.col("bad_period"), "bad_period").when(
            F.col("bad_value"), "bad_value"
        )
        invalid_lines = lines.select(
            "file_path", "line_number", reason.alias("reason"), "line"
        ).dropna(subset="reason")
        result, *_ = run_in_parallel(
            files.sparkSession,
            lambda: run_clean_series(
                current_series(lines, "respondent"), output_dir, sigmas=sigmas
            ),
            lambda: save(invalid_lines, output_dir, "unreadable_lines", "json"),
            lambda: save(
                find_skipped_snapshot_files(files), output_dir, "skipped_files", "json"
            ),
        )
    return result
