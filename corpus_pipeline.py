"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory of the auxiliary tables, ``labels`` and ``benchmark``. Each stage's output is materialised as Parquet before
the next stage reads it, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.llm.decontamination import drop_contaminated
from loadledger.llm.exact_dedup import drop_exact_duplicates
from loadledger.llm.frames import materialise
from loadledger.llm.near_dedup import drop_near_duplicates
from loadledger.llm.packing import pack_documents
from loadledger.llm.quality import drop_low_quality, fit_quality_model
from loadledger.llm.tables import read_table, read_texts, training_labels


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are always dropped; without labels, all other rows are kept. Long texts are not truncated, and
    each row is scored independently, including duplicates and rows without an id. Other columns are preserved, and
    empty input returns an empty DataFrame.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case, and keep the row with the largest id in each group.

    Null and empty texts count as duplicates of each other, and long texts are hashed in full. Rows without an id are
    dropped; among rows sharing an id, the one whose text sorts last is used. Other columns are preserved, and empty
    input returns an empty DataFrame.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingle similarity >= 0.8) and keep the smallest id in each cluster.

    Null texts and texts without words match nothing and are kept. Long texts are compared in full. Rows without an id
    are dropped; among rows sharing an id, the one whose text sorts last is used. Other columns are preserved, and empty
    input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item.

    Null and empty texts are kept, and an empty benchmark flags no documents. Long texts are searched in full. Rows
    without an id are dropped; among rows sharing an id, the one whose text sorts last is used. Other columns are
    preserved, and empty input returns an empty DataFrame.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into 2,048-token sequences and return each segment with its token ids.

    A null or empty text produces only the end token, and a long text spans multiple sequences. Each row is packed
    independently, including duplicates and rows without an id. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
