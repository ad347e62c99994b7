"""Read and write folder trees of small text files as ``(file_path, content)`` rows.

Spark's file sources skip names that start with ``_`` or ``.``, cannot open names with a colon, and generate their own
output file names. File names carry data here, so executors list, read and write the files through ``pyarrow.fs``.
Each task streams its results in small batches, so a folder of any size can be read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from posixpath import dirname, join

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.runtime import register_pickle_by_value, get_default_task_count
from loadledger.sources.folders import HadoopFileSystem

# Subfolder of a series folder that tracks which runs have been merged.
LEDGER_FOLDER = "_run_ledger"

# Non-data entries left by writers: checksums, success markers, temporary files and the run ledger.
_BOOKKEEPING = re.compile(rf"_SUCCESS|{LEDGER_FOLDER}|\..*\.(crc|draft)", re.DOTALL)
_ROWS_PER_BATCH = 1024
_BYTES_PER_BATCH = 8 << 20


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content", b""))
        if len(buffer) == _ROWS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _map_with_filesystem(
    rows: DataFrame,
    folder: str,
    process_row: Callable[[FileSystem, str, dict], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``process_row`` to each row on the executors, passing the file system and root path of ``folder``."""
    uri = HadoopFileSystem(rows.sparkSession, folder).arrow_uri(folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(uri)
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        return _to_record_batches(
            (result for row in input_rows for result in process_row(system, root, row)),
            arrow_schema,
        )

    register_pickle_by_value()
    return rows.mapInArrow(process_partition, schema)


def _entries(system: FileSystem, root: str, path: str) -> Iterator[dict]:
    """Yield a folder's data entries. Local folders are scanned lazily; other file systems are listed eagerly."""
    if isinstance(system, LocalFileSystem):
        listing = (
            (entry.name, not entry.is_dir()) for entry in os.scandir(join(root, path))
        )
    else:
        listing = (
            (info.base_name, info.is_file)
            for info in system.get_file_info(FileSelector(join(root, path)))
        )
    for name, is_file in listing:
        if not _BOOKKEEPING.fullmatch(name):
            yield {"file_path": join(path, name), "is_file": is_file}


def _list_top_entries(
    system: FileSystem, root: str, top: dict, folders: int
) -> Iterator[dict]:
    """Yield files breadth-first until there are enough subfolders to list in parallel, then yield those subfolders."""
    queue = deque([top])
    while 0 < len(queue) < folders:
        for entry in _entries(system, root, queue.popleft()["file_path"]):
            if entry["is_file"] or len(queue) == folders:
                yield entry
            else:
                queue.append(entry)
    yield from queue


def _list_files_recursive(system: FileSystem, root: str, entry: dict) -> Iterator[dict]:
    if entry["is_file"]:
        yield entry
    else:
        for child in _entries(system, root, entry["file_path"]):
            yield from _list_files_recursive(system, root, child)


def _read(system: FileSystem, root: str, file: dict) -> list[dict]:
    with system.open_input_stream(
        f"{root}/{file['file_path']}", compression=None
    ) as stream:
        return [file | {"content": stream.readall()}]


def _read_if_exists(system: FileSystem, root: str, file: dict) -> list[dict]:
    with suppress(FileNotFoundError):
        return _read(system, root, file)
    return []


def _write_file(system: FileSystem, root: str, file: dict) -> list[dict]:
    path = f"{root}/{file['file_path']}"
    temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}.draft"
    system.create_dir(dirname(path))
    with system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(file["content"])
    system.move(temp_path, path)
    return [{"file_path": file["file_path"]}]


def _write_file_without_result(system: FileSystem, root: str, file: dict) -> list[dict]:
    _write_file(system, root, file)
    return []


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``file_path`` of every file under ``folder``, listing subfolders in parallel."""
    schema = "file_path string, is_file boolean"
    task_count = get_default_task_count(spark)
    root = spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path"), F.lit(False).alias("is_file")
    )
    top_entries = _map_with_filesystem(
        root, folder, partial(_list_top_entries, folders=2 * task_count), schema
    ).repartition(task_count, "file_path")
    return _map_with_filesystem(
        top_entries, folder, _list_files_recursive, "file_path string"
    )


def read_files(paths: DataFrame, folder: str, missing_ok: bool = False) -> DataFrame:
    """Read the ``content`` of each ``file_path`` under ``folder``. Skip missing files if ``missing_ok`` is set."""
    repartitioned = paths.select("file_path").repartition(
        get_default_task_count(paths.sparkSession), "file_path"
    )
    files = _map_with_filesystem(
        repartitioned,
        folder,
        _read_if_exists if missing_ok else _read,
        "file_path string, content binary",
    )
    return files.withColumn("content", F.col("content").cast("string"))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every data file under ``folder`` with its relative path, regardless of file or folder naming."""
    return read_files(list_files(spark, folder), folder)


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row as a file under ``folder`` and return the file count. Each file is written atomically."""
    rows = files.select("file_path", F.col("content").cast("binary"))
    return _map_with_filesystem(rows, folder, _write_file, "file_path string").count()


def overwrite_with_files(files: DataFrame, folder: str) -> None:
    """Write files like :func:`write_files`, but as a Spark overwrite that adds ``_SUCCESS`` after the last file.

    Tasks write the files to their final paths and return no rows, so the commit has nothing to move.
    """
    rows = files.select("file_path", F.col("content").cast("binary"))
    writer = _map_with_filesystem(
        rows, folder, _write_file_without_result, "file_path string, content string"
    ).write.partitionBy("file_path")
    writer.option("partitionOverwriteMode", "static").csv(folder, mode="overwrite")
