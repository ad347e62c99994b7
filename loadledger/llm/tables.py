"""Schemas and readers for the text tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.runtime import repartition_small_scan

TEXT_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TEXT_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table for compute-heavy processing, repartitioning small inputs to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, table))


def in_fold(n_folds: int, fold: int) -> Column:
    """True for documents in ``fold`` of ``n_folds``. Folds depend only on the id, so are stable as data is added."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def is_quality_test() -> Column:
    """True for documents in the quality classifier's held-out test set."""
    return in_fold(5, 0)


def is_anchor() -> Column:
    """True for embeddings used as anchors in triplet mining."""
    return F.col("vec_id") % 50 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the test set."""
    return read_table(spark, data_dir, "labels").filter(~is_quality_test())
