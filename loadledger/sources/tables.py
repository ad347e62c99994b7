"""Read the input tables, each a Parquet file or folder named ``<table>.parquet``, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators.series import union_kinds
from loadledger.runtime import spread
from loadledger.schemas import INPUT_TABLES, KINDS
from loadledger.sources.folders import HadoopFileSystem
from loadledger.sources.paging import pages_to_responses

DAY_COLUMNS = {"daily_responses": "run_date", "backfill_responses": "request_date"}

# Tables whose rows are whole documents: parsing them costs far more than reading them.
_DOCUMENT_TABLES = {
    table
    for table in INPUT_TABLES
    if table.endswith(("_responses", "_pages", "_files"))
}
_OPTIONAL_COLUMNS = {"note", "http_status"}


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    df = spark.read.schema(INPUT_TABLES[table]).parquet(path)
    return spread(df) if table in _DOCUMENT_TABLES else df


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data at ``path`` with the schema of ``table``. Raise if required columns are missing."""
    df = _read(spark, path, table)
    if (
        missing_columns := set(df.columns)
        - set(spark.read.parquet(path).columns)
        - _OPTIONAL_COLUMNS
    ):
        raise ValueError(
            f"{path} is no {table} table: it lacks {', '.join(sorted(missing_columns))}"
        )
    return df


def read_landed_responses(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the responses at ``path``, stored either as the response table ``table`` or as individual pages."""
    if "page_number" in spark.read.parquet(path).columns:
        return pages_to_responses(
            read_with_schema(spark, path, "source_pages"), DAY_COLUMNS[table]
        )
    return read_with_schema(spark, path, table)


def read_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read ``source_pages`` from ``landing_dir``, or return an empty DataFrame if no fetch has created it yet."""
    if not HadoopFileSystem(spark, landing_dir).exists(landing_dir):
        return spark.createDataFrame([], INPUT_TABLES["source_pages"]).limit(0)
    return _read(spark, landing_dir, "source_pages")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return _read(spark, f"{data_dir}/{table}.parquet", table)


def read_both_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timezone and respondent series of ``data_dir`` as ``(kind, name, period, value)``."""
    return union_kinds(
        {kind: read_table(spark, data_dir, f"{kind}_series") for kind in KINDS}
    )


def stream_with_schema(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the schema of ``table``."""
    reader = spark.readStream.schema(INPUT_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files over a week older than the newest, which could skip files copied from an archive.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return stream_with_schema(spark, f"{data_dir}/{{{table}.parquet}}", table)
