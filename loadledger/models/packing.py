"""Compact, lossless binary encoding of a series, for models that send it to many tasks."""

from __future__ import annotations

import numpy as np

_FLOAT64_ENCODING = -1
_DECIMALS = (0, 2, 3, 6, 9)


def _downcast_values(values: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the decimal scale and fixed-point int32 values if lossless, else ``_FLOAT64_ENCODING`` and floats."""
    max_abs = np.abs(values).max(initial=0)
    for decimals in _DECIMALS:
        if max_abs < (2**31 - 1) / 10**decimals:
            scaled = np.rint(values * 10.0**decimals).astype("<i4")
            if (scaled / 10.0**decimals).tobytes() == values.tobytes():
                return decimals, scaled
    return _FLOAT64_ENCODING, values.astype("<f8")


def pack_series(days: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize day numbers and their values. Days are delta-encoded, and only deltas other than 1 are stored."""
    deltas = np.diff(days, prepend=0)
    gap_idx = np.flatnonzero(deltas != 1)
    decimals, data = _downcast_values(values)
    return (
        np.concatenate([[decimals, len(gap_idx)], gap_idx, deltas[gap_idx]])
        .astype("<i4")
        .tobytes()
        + data.tobytes()
    )


def unpack_series(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`pack_series` into the original days and values."""
    decimals, num_gaps = np.frombuffer(packed, "<i4", 2).tolist()
    gap_idx, gap_deltas = np.frombuffer(packed, "<i4", 2 + 2 * num_gaps)[2:].reshape(
        2, num_gaps
    )
    data = packed[8 + 8 * num_gaps :]
    if decimals == _FLOAT64_ENCODING:
        values = np.frombuffer(data, "<f8")
    else:
        values = np.frombuffer(data, "<i4") / 10.0**decimals
    deltas = np.ones(len(values), np.int32)
    deltas[gap_idx] = gap_deltas
    return deltas.cumsum(dtype=np.int32), values
