"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed-length chunks.

The first pass tokenises, records each document's offset within its partition, and materialises both. Prefix sums over
the per-partition token counts convert these to offsets in one global stream. The second pass splits that stream at
multiples of the sequence length. No tokens are shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from loadledger.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    split_batches,
)
from loadledger.llm.frames import map_batches, materialise, select_id_and_text
from loadledger.llm.tokenising import ID_TYPE, Encoder

SEQUENCE_LENGTH = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

_TOKENISED_SCHEMA = (
    "doc_id long, shard int, shard_offset long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_BATCH_BYTES = 4 << 20


def _tokenise(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    encoder_args = docs.sparkSession.sparkContext.broadcast(
        Encoder.arguments(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        partition_id = TaskContext.get().partitionId()
        partition_offset = 0
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            encoder = encoder or Encoder(*encoder_args.value)
            encoded, eos = encoder.encode(batch["text"]), np.array([end_id], ID_TYPE)
            token_ids = np.concatenate(
                [part for tokens in encoded for part in (tokens, eos)], dtype=ID_TYPE
            )
            lengths = np.array([len(tokens) + 1 for tokens in encoded])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), partition_id, np.int32),
                    "shard_offset": partition_offset + lengths_to_offsets(lengths)[:-1],
                    "doc_tokens": lengths,
                    "ids": to_binary_array(token_ids, lengths),
                }
            )
            partition_offset += len(token_ids)

    return map_batches(select_id_and_text(docs), tokenise_partition, _TOKENISED_SCHEMA)


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, partition_starts: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    token_ids, doc_lengths = flatten_binary_array(batch["ids"], ID_TYPE)
    doc_starts = (
        partition_starts[batch["shard"].to_numpy()] + batch["shard_offset"].to_numpy()
    )
    doc_ends = doc_starts + doc_lengths
    segment_counts = (
        (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    )
    doc_indices = lengths_to_segment_ids(segment_counts)
    sequence_ids = ranges(doc_starts // sequence_length, segment_counts)
    segment_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - segment_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": segment_starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": segment_starts % sequence_length,
            "ids": to_binary_array(token_ids, lengths),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise documents, split them at sequence boundaries, and return one row per document segment.

    A segment holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers in one binary value.

    Every document ends in ``end_id``, so a null or empty text yields only that token. Each row is packed independently,
    even if its id is null or duplicated, and a long text spans as many sequences as it needs. Other columns are
    ignored, and empty input gives empty output. Documents follow the input's partition order, which is fixed by
    materialising the first pass.

    ``tokenizer_path`` is a local ``tokenizers`` file on the driver. It defaults to ``TOKENIZER_FILE`` in
    ``$TOKENIZER_DIR``.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    tokenised = materialise(_tokenise(docs, tokenizer_path, end_id), "tokens")

    token_counts = dict(tokenised.groupBy("shard").sum("doc_tokens").collect())
    ordered_counts = (
        token_counts.get(partition_id, 0)
        for partition_id in range(max(token_counts, default=0))
    )
    partition_starts = np.fromiter(accumulate(ordered_counts, initial=0), np.int64)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_at_sequence_boundaries(batch, partition_starts, sequence_length)
            for batch in split_batches(batches, "ids", _BATCH_BYTES)
        )

    return map_batches(tokenised, split_documents, _PIECES_SCHEMA)


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and its ordered segment ``boundaries``.

    ``ids`` is padded to ``sequence_length`` unless ``n_tokens`` is a power of two.
    """
    segment_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_ids, (padded_length * len(pad_bytes)).cast("int"), F.lit(pad_bytes)
        ).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
