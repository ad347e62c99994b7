"""Test that text tables with enough partitions for all cores are read without a shuffle. All texts are synthetic."""

import pytest

from loadledger import runtime
from loadledger.llm import queries
from loadledger.llm.tables import TEXT_TABLES, read_texts
from tests.builders import write_parquet
from tests.llm.corpora import prose

FIRST_STEPS = {
    "repeated_passages": "remove_repeated_passages",
    "main_texts": "extract_main_text",
    "near_duplicates": "mark_near_duplicates",
    "language_model_scores": "fit_language_model",
}


class FirstStepReached(Exception):
    """Raised to abort a query at its first step."""


def write_texts(data_dir, num_files):
    for part in range(num_files):
        texts = [
            (doc_id, prose(doc_id, 50)) for doc_id in range(20 * part, 20 * part + 20)
        ]
        pages = [(doc_id, None, f"<p>{text}</p>") for doc_id, text in texts]
        for table, rows in {"documents": texts, "pages": pages}.items():
            write_parquet(
                data_dir / f"{table}.parquet" / f"{part}.parquet",
                TEXT_TABLES[table],
                rows,
            )
    return str(data_dir)


@pytest.mark.parametrize("name", FIRST_STEPS)
def test_large_table_is_not_shuffled_before_first_operator(
    spark, tmp_path, monkeypatch, capsys, name
):
    def explain_and_abort(df, **_):
        df.explain()
        raise FirstStepReached

    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", 1000)
    monkeypatch.setattr(queries, FIRST_STEPS[name], explain_and_abort)
    with pytest.raises(FirstStepReached):
        getattr(queries, name)(
            spark, write_texts(tmp_path, spark.sparkContext.defaultParallelism)
        )
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_single_small_file_is_repartitioned_to_default_parallelism(spark, tmp_path):
    docs = read_texts(spark, write_texts(tmp_path, 1), "documents")
    assert (
        docs.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        and docs.count() == 20
    )
