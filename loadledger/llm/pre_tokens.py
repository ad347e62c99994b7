"""Pre-tokenize UTF-8 text for byte-level BPE. Merges never cross a pre-token boundary.

A pre-token is a run of letters, numbers, whitespace or other characters. When whitespace precedes other text, its last
character is split off: an ASCII space prefixes the next pre-token, and any other whitespace becomes its own pre-token.
An English contraction suffix is kept as one pre-token if its apostrophe is at a pre-token boundary.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Regex, normalizers

# Maps each character class pattern to its marker character.
_CHAR_CLASSES = {r"\p{L}": "a", r"\p{N}": "0", r"\s": " ", r"[^a0 ]": "."}
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SPACE = ord(" ")
_ASCII_LIMIT = 0x80


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, as engines differ on recently assigned characters."""
    classifier = normalizers.Sequence(
        [
            normalizers.Replace(Regex(pattern), marker)
            for pattern, marker in _CHAR_CLASSES.items()
        ]
    )
    return np.frombuffer(
        classifier.normalize_str("".join(map(chr, code_points))).encode(), np.uint8
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = _classify_code_points(np.arange(256))[data]
    is_multibyte = data >= _ASCII_LIMIT
    multibyte = data[is_multibyte]
    code_points, inverse = np.unique(
        np.frombuffer(multibyte.tobytes().decode().encode("utf-32-le"), "<u4"),
        return_inverse=True,
    )
    classes[is_multibyte] = _classify_code_points(code_points)[inverse][
        np.cumsum(~_is_continuation_byte(multibyte)) - 1
    ]
    return classes


def pre_token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts, plus True for the end. The ascending ``text_offsets`` delimit the texts."""
    classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_class_change = (classes[1:] != classes[:-1]) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_class_change

    last_space = np.flatnonzero(is_class_change & (classes[:-1] == _SPACE))
    is_boundary[last_space + 1] = data[last_space] != _SPACE
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True
    return is_boundary
