"""Encode text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

# Token ids are serialised as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Byte-level BPE: the pre-tokenizer regex, and the bytes that map to themselves in the vocabulary.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Matches characters too new for regex engines to classify consistently, and whitespace runs too long for backtracking.
_UNUSUAL_TEXT_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]|[\pZ\p{Cc}]{200}"


def byte_ranks(definition: str) -> dict[bytes, int] | None:
    """The vocabulary by bytes, if ``definition`` is a plain byte-level BPE whose ids follow its merges; else None."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", [])
    unsupported = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain = (pre_tokenizer.get("type"), model.get("type")) == (
        "ByteLevel",
        "BPE",
    ) and pre_tokenizer.get("use_regex", True)
    if (
        not is_plain
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or any(map(model.get, unsupported))
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    vocabulary = model["vocab"].keys() - {token["content"] for token in added}
    if merge_ids != list(range(256, len(vocabulary))):
        return None
    remapped_bytes = enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
    unicode_to_byte = dict(
        chain(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES), remapped_bytes)
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in vocabulary
    }


class Encoder:
    """Tokenizer built from ``definition`` that does not add special tokens, truncate or pad.

    When :func:`byte_ranks` are available it uses ``tiktoken``, which applies the same merges several times faster.
    Texts that contain a special token or match ``_UNUSUAL_TEXT_PATTERN`` fall back to ``tokenizers``.
    """

    def __init__(
        self, definition: str, ranks: dict[bytes, int] | None, special_tokens: list[str]
    ):
        self._definition = definition
        self._unusual = "|".join(
            [_UNUSUAL_TEXT_PATTERN, *map(re.escape, special_tokens)]
        )
        self._fast = ranks and Encoding(
            "merges",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @staticmethod
    def arguments(definition: str) -> tuple[str, dict[bytes, int] | None, list[str]]:
        """Precompute the constructor arguments so that each task does not have to."""
        added = json.loads(definition).get("added_tokens", [])
        return definition, byte_ranks(definition), [token["content"] for token in added]

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        return [
            (
                self._fast.encode_to_numpy(text, disallowed_special=())
                if self._fast and not use_fallback
                else np.array(
                    self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
                )
            )
            for text, use_fallback in zip(
                texts.to_pylist(),
                pc.match_substring_regex(texts, self._unusual).to_pylist(),
            )
        ]
