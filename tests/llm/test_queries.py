"""Test the built-in text queries on the sample tables against SQL or pure Python reference implementations."""

import html
import os
import re
from base64 import b32encode
from hashlib import sha1, sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loadledger.llm import queries, queries_sql
from loadledger.llm.packing import TOKENIZER_FILE
from loadledger.llm.tables import TEXT_TABLES
from tests.builders import rows_of, write_parquet
from tests.comparison import assert_same_rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.001"


def column_values_by_id(sample, table_name, column):
    table = pq.read_table(f"{sample}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(sample):
    return column_values_by_id(sample, "documents", "text")


def assign_fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "hard_negatives", "vector_codes"]
)
def test_query_matches_reference_sql(spark, sample, name):
    result = getattr(queries, name)(spark, sample)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_packed_pieces_include_token_id_checksums(spark, sample, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )


def test_archived_pages_report_payload_length_and_digest(spark, sample):
    payloads = {
        page_id: text.encode()
        for page_id, text in column_values_by_id(sample, "pages", "html").items()
    }
    assert rows_of(queries.archived_pages(spark, sample)) == [
        (page_id, len(data), b32encode(sha1(data).digest()).decode(), "response", None)
        for page_id, data in payloads.items()
    ]


def test_duplicate_pages_are_archived_as_revisits_of_the_lowest_id(spark, tmp_path):
    pages = [
        (9, "u", "<p>é"),
        (3, "u", "<p>é"),
        (4, None, None),
        (5, "v", ""),
        (6, "w", "<p>é"),
    ]
    write_parquet(tmp_path / "pages.parquet", TEXT_TABLES["pages"], pages)
    non_empty, empty = (
        (len(data), b32encode(sha1(data).digest()).decode())
        for data in ("<p>é".encode(), b"")
    )
    assert rows_of(queries.archived_pages(spark, str(tmp_path))) == [
        (3, *non_empty, "response", None),
        (4, *empty, "response", None),
        (5, *empty, "revisit", 4),
        (6, *non_empty, "revisit", 3),
        (9, *non_empty, "revisit", 3),
    ]


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample, texts
):
    rows = queries.language_model_scores(spark, sample).collect()
    expected = brute_force.unigram_scores(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2],
        texts.items(),
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows],
        expected,
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_repeated_passages_are_counted_and_deduplicated_text_is_hashed(
    spark, sample, texts
):
    assert rows_of(queries.repeated_passages(spark, sample)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in brute_force.remove_repeated_substrings(
            texts, 50
        )
    ]


def test_personal_data_lists_and_counts_the_base_spans(spark, sample, texts):
    def summarise_spans(doc_id):
        spans = brute_force.reference_pii_spans(texts[doc_id])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return doc_id, *counts, sha256(serialised.encode()).hexdigest(), serialised

    assert rows_of(queries.personal_data(spark, sample)) == list(
        map(summarise_spans, texts)
    )


def test_main_texts_match_article_content(spark, sample):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, extract_article(text), len(extract_article(text)))
        for page_id, text in column_values_by_id(sample, "pages", "html").items()
    ]
    assert (
        rows_of(queries.main_texts(spark, sample), "page_id", "text", "n_chars")
        == expected
    )


def test_quality_is_predicted_for_held_out_documents(spark, data_root):
    labels = column_values_by_id(f"{data_root}/sf0.01", "labels", "quality")
    rows = queries.quality_scores(spark, f"{data_root}/sf0.01").collect()
    assert all(
        (row.held_out, row.predicted)
        == (assign_fold(row.doc_id, 5) == 0, row.score >= 0.3)
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95


def test_documents_containing_a_benchmark_item_are_flagged_as_contaminated(
    spark, sample, texts
):
    benchmark_items = column_values_by_id(sample, "benchmark", "text").values()
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert (
        rows_of(
            queries.benchmark_contamination(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )


def test_round_trip_digests_match_reference_token_ids_and_original_text(
    spark, sample, texts
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert rows_of(queries.token_round_trips(spark, sample)) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            *(
                sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, token_ids[doc_id])), text)
            ),
        )
        for doc_id, text in texts.items()
    ]
