"""Table definitions for the store, which holds all batch and streaming tables under one root folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators.rows import stack
from loadledger.operators.series import union_kinds
from loadledger.operators.upsert import apply_restatements
from loadledger.runtime import new_temp_folder
from loadledger.schemas import KINDS, SERIES_STATE_SCHEMA, response_schema
from loadledger.sources.folders import HadoopFileSystem
from loadledger.sources.versioned import VersionedTable

_KEY = "period date, respondent string, timezone string, type string"


class SeriesTable(VersionedTable):
    """Daily values per ``key``, partitioned by month. The values returned by :meth:`read` are always current.

    A run that only restates unchanged values does not rewrite the partition. Later merges still depend on which load
    last reported each day, so that lineage is kept in the small ``restatements`` table until the month next changes.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        key_schema = f"{key} string, period date"
        state_type = f"struct<{SERIES_STATE_SCHEMA}>"
        super().__init__(
            spark,
            path,
            f"{key_schema}, {SERIES_STATE_SCHEMA}, month_start date",
            "month_start",
            (key, "period"),
        )
        self.key = key
        self.restatements = VersionedTable(
            spark,
            f"{path}_restatements",
            f"{key_schema}, amends {state_type}, state {state_type}, month_start date",
            "month_start",
        )

    def read_current(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the given months (default: all), applying restatements so each value has its latest lineage."""
        months = set(self.partitions() if months is None else months)
        restated_months = months.intersection(self.restatements.partitions())
        unrestated_rows = self.read(months - restated_months)
        if not restated_months:
            return unrestated_rows
        return unrestated_rows.unionByName(
            apply_restatements(
                self.read(restated_months),
                self.restatements.read(restated_months),
                self.key,
            )
        )


class Store:
    """Catalog of the tables under ``root``. Each table is created on its first write.

    Series are partitioned by month, not by name: a daily run touches every name but only a few
    months, so it rewrites only a small fraction of the history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshots = self.table(
            "snapshots",
            f"snapshot_date date, feed_id bigint, {_KEY}, value double, note string, extras map<string,string>",
            partition_by="snapshot_date",
        )
        self.archived_snapshots = self.table(
            "archived_snapshots",
            f"file_path string, snapshot_date date, {_KEY}, value double, note string, extras map<string,string>",
            partition_by="snapshot_date",
        )
        self.revisions = self.table(
            "revisions",
            f"revision_date date, previous_date date, {_KEY}, value_old double, value_new double, "
            "note_old string, note_new string, extras_old map<string,string>, extras_new map<string,string>",
            partition_by="revision_date",
        )
        self.series = {
            kind: self.series_table(f"{kind}_series", kind) for kind in KINDS
        }
        self.history = self.table(
            "observation_versions",
            f"{_KEY}, version int, value double, valid_from date, last_seen date, valid_to date, month_start date",
            partition_by="month_start",
        )
        self.rejected_responses = self.table(
            "rejected_responses",
            f"{response_schema('run_date')}, status string",
            partition_by="run_date",
        )
        self.rejected_records = self.table(
            "rejected_records",
            "response_id bigint, record_number int, feed_id bigint, run_date date, reason string, record string",
            partition_by="run_date",
        )
        self.backfill_holes = self.table(
            "backfill_holes",
            "feed_id bigint, request_date date, attempts bigint, status string, month_start date",
            partition_by="month_start",
        )
        self.accepted_responses = self.table(
            "accepted_responses",
            "feed_id bigint, run_date date, response_id bigint, fetched_at timestamp_ntz",
            partition_by="run_date",
        )
        self.landed_pages = self.table(
            "landed_pages",
            f"{response_schema('run_date')}, start_date date, end_date date, page_number int",
            partition_by="run_date",
        )
        self.latest_observations = self.table(
            "latest_observations",
            f"{_KEY}, first_seen date, last_seen date, value_first double, value_latest double, week_start date",
            partition_by="week_start",
        )
        self.monthly_key_figures = self.table(
            "monthly_key_figures",
            "month_start date, total_demand double, avg_daily_demand double, peak_demand double, "
            "peak_date date, peak_respondent string",
            partition_by="month_start",
        )
        self.monthly_key_figures_state = self.series_table(
            "monthly_key_figures_state", "respondent"
        )
        self.outlier_alerts_state = self.table(
            "outlier_alerts_state",
            "snapshot_date date, respondent string, period date, value double, week_start date",
            partition_by="week_start",
        )
        self.outlier_alerts = self.table(
            "outlier_alerts",
            "respondent string, period date, raised_on date, value double, zscore double, still_open boolean, "
            "week_start date",
            partition_by="week_start",
        )
        self.fetch_health = self.table(
            "fetch_health",
            "fetch_date date, fetch_hour int, responses bigint, failed bigint, empty bigint, capped bigint, "
            "records bigint, month_start date",
            partition_by="month_start",
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Store:
        """Open the store at ``root``. Raise if it is missing, so a mistyped path is not read as an empty store."""
        if not HadoopFileSystem(spark, root).exists(root):
            raise FileNotFoundError(f"There is no store at {root}")
        return cls(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared checkpoint folder."""
        return cls(spark, new_temp_folder(spark, "store"))

    def table(
        self, name: str, schema: str, partition_by: str, sort_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a handle to the table ``name`` in this store."""
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, partition_by, sort_by
        )

    def series_table(self, name: str, key: str) -> SeriesTable:
        """Return a handle to a table of daily values per ``key``, as maintained by :func:`merge_series`."""
        return SeriesTable(self.spark, f"{self.root}/{name}", key)

    def read_series(self) -> DataFrame:
        """Both series as ``(kind, name, period, value, snapshot_date, source, month_start)``."""
        return union_kinds(
            {kind: table.read_current() for kind, table in self.series.items()}
        ).drop("fallback")

    def read_snapshots(self) -> DataFrame:
        """Read the daily run snapshots, falling back to the imported archive for dates without one."""
        archive_dates = set(self.archived_snapshots.partitions()) - set(
            self.snapshots.partitions()
        )
        return stack(self.snapshots.read(), self.archived_snapshots.read(archive_dates))

    def superseded_folders(self) -> list[str]:
        """List the data folders that no table's latest version references. Cleanup is left to the store's owner."""
        tables = [
            *self.series.values(),
            *(
                table
                for table in vars(self).values()
                if isinstance(table, VersionedTable)
            ),
        ]
        tables += [
            table.restatements for table in tables if isinstance(table, SeriesTable)
        ]
        return [folder for table in tables for folder in table.superseded_folders()]

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, colocated with its tables so both are kept or lost together."""
        return f"{self.root}/streams/{stream_name}"
