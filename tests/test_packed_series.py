"""Tests that series passed between model tasks are serialized compactly and losslessly."""

import numpy as np
import pytest

from loadledger.models.packing import pack_series, unpack_series
from loadledger.models.similarity import unit_vector


@pytest.mark.parametrize(
    "values",
    [
        [],
        [5.0],
        [0.25, -7.5, 1e6],
        [1 / 3, 2.0],
        [-0.0, 1.0],
        [2.0**31, 1.0],
        [1e300, 5e-324],
        [np.nan, np.inf, 1.0],
    ],
)
@pytest.mark.parametrize(
    "days", [[1, 2, 3], [-700_000, 0, 2_900_000], [19_000, 19_000, 19_001]]
)
def test_pack_unpack_round_trip_is_lossless(days, values):
    days = np.array(days[: len(values)], np.int32)
    values = np.array(values)
    unpacked_days, unpacked_values = unpack_series(pack_series(days, values))
    assert (
        unpacked_days.tolist() == days.tolist()
        and unpacked_values.tobytes() == values.tobytes()
    )


def test_rounded_deviations_pack_into_four_bytes_per_day():
    days = np.delete(np.arange(19_000, 19_501, dtype=np.int32), 100)
    deviations = np.append(
        np.random.default_rng(0).uniform(-0.5, 0.5, 499), -1e-12
    ).round(9)
    (packed_vector,), _ = unit_vector(days, deviations)
    assert (
        len(packed_vector) < 4.1 * len(days)
        and unpack_series(packed_vector)[1].tolist() == deviations.tolist()
    )
