"""Test that sequence packing preserves the exact token IDs produced by the tokenizer."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadledger.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from loadledger.llm.tokenising import Encoder
from tests.builders import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def tokenizers():
    tokenizer_json = Path(tokenizer_file()).read_text("utf-8")
    return Encoder(*Encoder.arguments(tokenizer_json)), Tokenizer.from_str(
        tokenizer_json
    )


FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\n\n",
        "\u00a0",
        "\x85",
        "\x1c",
        "'s",
        "the",
        "7",
        "<|endoftext|>",
        " " * 300,
    ]
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join))
def test_fast_encoder_matches_reference_tokenizer(tokenizers, text):
    fast_encoder, reference_tokenizer = tokenizers
    assert (
        fast_encoder.encode(pa.array([text]))[0].tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    ("name", "length"), [(TOKENIZER_FILE, 2048), ("word_bpe_49k.json", 37)]
)
def test_packed_pieces_are_contiguous_and_reconstruct_every_document(
    spark, name, length
):
    texts = EDGE_CASE_TEXTS | {
        doc_id: prose(doc_id, doc_id * 7) for doc_id in range(40)
    }
    pieces = pack_documents(
        documents(spark, texts, partitions=7), tokenizer_file(name), length
    ).collect()

    position, tokens_by_doc = 0, defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert (
            0
            < piece.length
            == len(unpack_token_ids(piece.ids))
            <= length - piece.offset
        )
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
        position += piece.length
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert tokens_by_doc == {
        doc_id: [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for doc_id, text in texts.items()
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)


@pytest.mark.parametrize(("rows", "last"), [(7, [1, 1]), (8, [1, 1, 1, 9, 9])])
def test_packs_all_rows_and_pads_last_sequence_unless_length_is_power_of_two(
    spark, rows, last
):
    pieces = pack_documents(
        documents(spark, [(None, None)] + [(3, "")] * (rows - 1)), sequence_length=5
    )
    sequences = rows_of(assemble_sequences(pieces, 5, pad_id=9))
    assert [unpack_token_ids(ids) for _, _, ids, _ in sequences] == [[1] * 5, last]
    assert [piece.offset for piece in sequences[0][3]] == [0, 1, 2, 3, 4]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).count() == 0
