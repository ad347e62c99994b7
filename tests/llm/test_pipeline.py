"""Test the corpus pipeline on injected cases. All texts, including the low-quality ones, are synthetic."""

from collections import defaultdict

import corpus_pipeline
from loadledger.llm.frames import materialise
from loadledger.llm.tables import TEXT_TABLES
from tests.builders import write_parquet
from tests.llm.corpora import documents, prose


def write_text_tables(data_dir, **tables):
    for name, schema in TEXT_TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    benchmark_text = prose("item", 40)
    texts = {n: prose(n, 200) for n in range(100)} | {
        n: prose(n, 99).replace(" ", "$$$ ") for n in range(100, 130)
    }
    texts |= {
        200: texts[1].replace("k", "K"),
        201: f"{texts[2]} more",
        202: f"{prose(202, 99)} {benchmark_text}",
    }
    texts[203] = prose(203, 40_000)
    labels = [(n, int(n < 100), 0) for n in range(120)]
    data_dir = write_text_tables(
        tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs, input_ids, dropped_ids = (
        documents(spark, [*texts.items(), (3, texts[3])]),
        set(texts),
        defaultdict(set),
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, data_dir), name)
        output_ids = {doc_id for (doc_id,) in docs.select("doc_id").collect()}
        dropped_ids[name], input_ids = input_ids - output_ids, output_ids
    expected = {
        "quality": set(range(100, 130)),
        "exact_dedup": {1},
        "near_dedup": {201},
        "decontamination": {202},
    }
    assert dropped_ids == expected | {"packing": set()}
    assert docs.filter("start = 0").count() == len(input_ids)


def test_handles_edge_case_rows_without_labels_or_benchmark(spark, tmp_path):
    rows = [(None, "no id"), (1, None), (2, ""), (3, " "), (4, "a"), (4, "a")]
    packed_df = corpus_pipeline.run(spark, write_text_tables(tmp_path, documents=rows))
    assert sorted((row.doc_id, row.length) for row in packed_df.collect()) == [
        (3, 2),
        (4, 2),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_text_tables(tmp_path)).count() == 0
