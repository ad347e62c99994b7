"""Pre-filter rows before a shuffle when the set of join keys is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.skew import KEY_HASH
from loadledger.runtime import BROADCAST_ROWS

_KEYS_PER_BLOCK = 32
# Offsets of the 6-bit hash fields that select a key's eight bit positions.
_SHIFTS = range(16, 64, 6)


def probably_among(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Filter ``rows`` to those whose ``KEY_HASH`` may be in ``keys``, without shuffling ``rows``.

    Uses a split-block Bloom filter sized for about ``key_count`` keys: each key sets one bit in each of a block's eight
    words, and only the blocks are broadcast. The false positive rate is 0.1-0.2%. The block count is capped, so the
    rate rises beyond 32 million keys. There are no false negatives.
    """
    block_id = F.pmod(
        KEY_HASH, F.lit(min(key_count // _KEYS_PER_BLOCK + 1, BROADCAST_ROWS))
    )
    masks = {
        f"_word{shift}": F.expr(
            f"shiftleft(1L, int(shiftright({KEY_HASH}, {shift}) & 63))"
        )
        for shift in _SHIFTS
    }
    words = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
    # Each task holds few keys per block, so shuffling the keys is cheaper than shuffling partially aggregated blocks.
    blocks = (
        keys.select(KEY_HASH, block_id.alias("_block"))
        .repartition("_block")
        .groupBy("_block")
        .agg(*words)
    )
    bit_checks = [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    return rows.join(
        F.broadcast(blocks), [block_id == F.col("_block"), *bit_checks]
    ).select(rows.columns)
