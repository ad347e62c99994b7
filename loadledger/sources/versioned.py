"""Date-partitioned Parquet tables with atomic commits.

Overwriting a partition in place deletes the old files before the new ones are written, so a job that
merges into its own input can lose rows if it fails. Instead, Spark writes each change to a new folder,
and a small JSON manifest, renamed into place afterwards, lists the folders that make up each partition::

    <table>/data/load=<id>/<column>=<date>/*.parquet
    <table>/versions/<number>.json

Files are never deleted or rewritten, so earlier versions stay readable and a retried task always finds
its input. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadledger.sources.folders import HadoopFileSystem

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StreamBatch(NamedTuple):
    """Micro-batch identifier that makes writes idempotent when a batch is replayed after a restart."""

    stream: str
    number: int


class VersionedTable:
    """A table with a declared ``schema``, partitioned by the date column ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by

    def version(self) -> int:
        """Return the latest version number, or 0 before the first write."""
        names = self._folders.names(f"{self.path}/versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def partitions(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions without scanning any data."""
        return sorted(
            map(date.fromisoformat, self._state(self.version())["partitions"])
        )

    def read(
        self, partitions: Iterable[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all). Later writes do not affect the returned DataFrame."""
        partition_loads = self._state(self.version() if version is None else version)[
            "partitions"
        ]
        days = (
            partition_loads.keys()
            if partitions is None
            else partition_loads.keys() & map(str, partitions)
        )
        paths = [
            self._partition_folder(load, day)
            for day in sorted(days)
            for load in partition_loads[day]
        ]
        if not paths:
            return self._conform(self.spark.range(1).limit(0))
        reader = self.spark.read.schema(f"{self.schema}, load string").option(
            "basePath", f"{self.path}/data"
        )
        return self._conform(reader.parquet(*paths))

    def append(
        self,
        df: DataFrame,
        batch: StreamBatch | None = None,
        cleared: Iterable[date] = (),
    ) -> None:
        """Append ``df`` to the table after truncating the ``cleared`` partitions."""
        self._change(df, batch, cleared, keep_stored=True)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[date] = (),
        batch: StreamBatch | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any listed ``partitions`` it has no rows for."""
        self._change(df, batch, cleared=partitions, keep_stored=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(df, self.partitions())

    def superseded_folders(self) -> list[str]:
        """List the folders that the latest version does not reference, for external cleanup between runs."""
        partition_loads = self._state(self.version())["partitions"]
        referenced_folders = {
            self._partition_folder(load, day)
            for day in partition_loads
            for load in partition_loads[day]
        }
        all_folders = (
            self._partition_folder(load, day)
            for load in self._folders.names(f"{self.path}/data")
            for day in self._days_in(load)
        )
        return sorted(set(all_folders) - referenced_folders)

    def _change(
        self,
        df: DataFrame,
        batch: StreamBatch | None,
        cleared: Iterable[date],
        keep_stored: bool,
    ) -> None:
        version = self.version()
        manifest = self._state(version)
        if batch:
            if manifest["batches"].get(batch.stream, -1) >= batch.number:
                return
            manifest["batches"][batch.stream] = batch.number

        load = f"load={version + 1}-{uuid.uuid4().hex[:12]}"
        # Rebalancing splits a large partition across tasks and coalesces a small one into a single file.
        output_df = self._conform(df).hint("rebalance", self.partition_by)
        output_df = output_df.sortWithinPartitions(self.partition_by, *self.sort_by)
        output_df.write.partitionBy(self.partition_by).parquet(
            f"{self.path}/data/{load}"
        )

        partition_loads = manifest["partitions"]
        written_partitions = self._days_in(load)
        if _NULL_PARTITION in written_partitions:
            raise ValueError(f"Rows for {self.path} lack their {self.partition_by}")
        for day in cleared:
            partition_loads.pop(str(day), None)
        for day in written_partitions:
            partition_loads[day] = (
                [*partition_loads.get(day, []), load] if keep_stored else [load]
            )
        self._folders.create_atomically(
            self._version_file(version + 1), json.dumps(manifest, sort_keys=True)
        )

    def _state(self, version: int) -> dict:
        if version == 0:
            return {"partitions": {}, "batches": {}}
        return json.loads(self._folders.read_text(self._version_file(version)))

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast and order columns to match the table schema, filling those missing from ``df`` with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({c if c in input_columns else 'NULL'} AS {t}) AS {c}"
                for c, t in self._types.items()
            )
        )

    def _days_in(self, load: str) -> list[str]:
        prefix = f"{self.partition_by}="
        names = self._folders.names(f"{self.path}/data/{load}")
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _partition_folder(self, load: str, day: str) -> str:
        return f"{self.path}/data/{load}/{self.partition_by}={day}"

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    @cached_property
    def _types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    @cached_property
    def _folders(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)
