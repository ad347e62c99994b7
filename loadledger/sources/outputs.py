"""Write full-refresh job outputs to plain directories that any tool can read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite ``<folder>/<name>`` with ``rows`` and read the result back."""
    path = f"{folder}/{name}"
    rows.write.save(path, file_format, mode="overwrite")
    return rows.sparkSession.read.load(path, file_format, rows.schema)
