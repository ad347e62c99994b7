"""Encode text to token ids with a byte-level BPE tokenizer, and decode token ids back to text.

Both directions are column functions: there is no shuffle, and only the vocabulary is sent to the tasks. Each task
pre-tokenizes a few megabytes of text at a time, merges each distinct pre-token once (:mod:`loadledger.llm.merge_trees`)
and maps the results back to the input texts. The output matches that of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm.arrays import (
    to_binary_array,
    bounded_slices,
    byte_lengths,
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from loadledger.llm.frames import column_function, text_or_empty
from loadledger.llm.merge_trees import MergeRules, merge_pieces
from loadledger.llm.pre_tokens import pre_token_boundaries

VOCABULARY_FILE = "byte_bpe_50k.json"

# Bytes that a vocabulary file represents as themselves. All other bytes map to code points from 256 upwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_BATCH_VALUES = 4 << 20


class Vocabulary(NamedTuple):
    """A BPE vocabulary: single-byte token ids, merge rules, added token ids by content, and the bytes of each id."""

    byte_ids: np.ndarray
    rules: MergeRules
    added: dict[bytes, int]
    spellings: pa.Array

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order and each text's offset into them. An added token is its own pre-token."""
        data, lengths = flatten_binary_array(texts)
        text_offsets = lengths_to_offsets(lengths)
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or b"(?!)"
        )
        spans = [
            match.span()
            for bounds in pairwise(text_offsets.tolist())
            for match in pattern.finditer(data.data, *bounds)
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        is_boundary = pre_token_boundaries(
            data, np.sort(np.concatenate([text_offsets, starts, ends]))
        )
        is_boundary[ranges(starts + 1, ends - starts - 1)] = False
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, np.diff(boundaries)), np.searchsorted(
            boundaries, text_offsets
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, piece_offsets = self._pieces(texts)
        # Prepend the added tokens so that they take the first dictionary entries.
        dict_array = pa.concat_arrays(
            [pa.array(list(self.added), pa.binary()), pieces]
        ).dictionary_encode()
        data, lengths = flatten_binary_array(dict_array.dictionary[len(self.added) :])
        merged = to_list_array(*merge_pieces(self.byte_ids[data], lengths, self.rules))
        id_lookup = pa.concat_arrays(
            [
                pa.array([[token_id] for token_id in self.added.values()], merged.type),
                merged,
            ]
        )
        ids_by_piece = id_lookup.take(dict_array.indices[len(self.added) :])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(piece_offsets), ids_by_piece.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        data, lengths = flatten_binary_array(
            self.spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        texts = to_binary_array(
            data,
            np.diff(
                lengths_to_offsets(lengths)[lengths_to_offsets(_list_lengths(id_lists))]
            ),
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _is_plain_byte_level(config: dict) -> bool:
    model, pre_tokenizer, decoder = (
        config.get(key) or {} for key in ("model", "pre_tokenizer", "decoder")
    )
    options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(model.get, _MODEL_OPTIONS)
    options += (
        token.get(option)
        for token in config.get("added_tokens", ())
        for option in _ADDED_TOKEN_OPTIONS
    )
    component_types = [
        component.get("type") for component in (model, pre_tokenizer, decoder)
    ]
    return component_types == ["BPE", "ByteLevel", "ByteLevel"] and not any(options)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local ``tokenizers`` file, by default ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``.

    Truncation, padding and post-processor settings are ignored. Raises ``ValueError`` unless the file defines a plain
    byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    config = json.loads(Path(path).read_text("utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} does not define a plain byte-level BPE")
    vocab = config["model"]["vocab"]
    spare_code_points = iter(range(256, 512))
    char_to_byte = {
        chr(byte if byte in _PRINTABLE_BYTES else next(spare_code_points)): byte
        for byte in range(256)
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    rules = MergeRules.of(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )
    added = {token["content"]: token["id"] for token in config.get("added_tokens", ())}

    # Reserve one extra, empty entry that all unknown ids decode to.
    id_to_bytes = [b""] * (max((vocab | added).values()) + 2)
    for token, token_id in (vocab | added).items():
        id_to_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    byte_ids = np.array([vocab[char] for char in char_to_byte], np.int32)
    return Vocabulary(
        byte_ids,
        rules,
        {token.encode(): token_id for token, token_id in added.items()},
        pa.array(id_to_bytes),
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _convert_in_slices(
    convert: Callable[[pa.Array], pa.Array], values: pa.Array, sizes: np.ndarray
) -> pa.Array:
    return pa.concat_arrays(
        [
            convert(values[batch])
            for batch in [*bounded_slices(sizes, _BATCH_VALUES)] or [slice(0)]
        ]
    )


def token_ids(vocabulary: Vocabulary, text_column: str = "text") -> Column:
    """Encode a text column as token ids, without truncation. Null or empty text yields an empty array.

    No special tokens are added, but any that appear literally in the text are encoded. Invalid UTF-8 is replaced with
    U+FFFD. When pairs have the same rank, the leftmost is merged first.
    """
    encode = column_function(
        lambda texts: _convert_in_slices(vocabulary.encode, texts, byte_lengths(texts)),
        "array<int>",
    )
    return encode(F.make_valid_utf8(text_or_empty(text_column)))


def token_text(vocabulary: Vocabulary, ids_column: str = "ids") -> Column:
    """Decode a column of token ids to text, including special tokens. A null or empty array yields an empty string.

    Null and unknown ids are skipped, and incomplete UTF-8 sequences are replaced with U+FFFD.
    """
    decode = column_function(
        lambda ids: _convert_in_slices(vocabulary.decode, ids, 4 * _list_lengths(ids)),
        "string",
    )
    return decode(F.col(ids_column))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with an ``ids`` column from :func:`token_ids`, overwriting any existing ``ids`` column.

    Rows are encoded independently, even if their document id is null or duplicated. Other columns are preserved, and
    empty input yields empty output.
    """
    return docs.withColumn("ids", token_ids(vocabulary)).drop("text")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column with :func:`token_text`, handling rows as :func:`encode_documents` does."""
    return encoded.withColumn("text", token_text(vocabulary))
