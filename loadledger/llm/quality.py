"""Score the quality of whole documents with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Each task then scores the full texts in its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm.arrays import bounded_slices, byte_lengths, flatten_binary_array
from loadledger.llm.byte_cnn import (
    CHUNK_BYTES,
    CHUNKS_PER_SAMPLE,
    ByteNetwork,
    split_into_chunks,
    sample_batches,
    train_network,
)
from loadledger.llm.frames import (
    column_function,
    map_batches,
    text_or_empty,
    select_id_and_text,
)

MAX_EXAMPLES = 8000
TRAINING_STEPS = 600
MIN_QUALITY_SCORE = 0.3

_BATCH_BYTES = 4 << 20


def _sample_chunks(
    docs: DataFrame, doc_ids: np.ndarray, sample_indices: np.ndarray, seed: int
) -> np.ndarray:
    """For each of the ``sample_indices`` into ``doc_ids``, independently sample chunks from that entire document."""
    sample_counts = pa.table(
        {
            "doc_id": doc_ids,
            "example": np.arange(len(doc_ids)),
            "draws": np.bincount(sample_indices, minlength=len(doc_ids)),
        }
    )

    def sample_document(text: pa.Scalar, example_index: int, n_samples: int) -> bytes:
        chunks = split_into_chunks(pa.array([text]))[0]
        return (
            np.random.default_rng([seed, example_index])
            .choice(chunks, n_samples * CHUNKS_PER_SAMPLE)
            .tobytes()
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = map(
                sample_document,
                batch["text"],
                batch["example"].to_pylist(),
                batch["draws"].to_pylist(),
            )
            yield pa.record_batch(
                {"example": batch["example"], "chunks": pa.array(chunks, pa.binary())}
            )

    sampled_docs = docs.join(
        F.broadcast(
            docs.sparkSession.createDataFrame(sample_counts).filter("draws > 0")
        ),
        "doc_id",
    )
    samples = (
        map_batches(sampled_docs, sample_partition, "example long, chunks binary")
        .groupBy("example")
        .agg(F.max("chunks"))
        .toArrow()
    )
    chunks_by_example = flatten_binary_array(
        samples.sort_by("example")[1].combine_chunks()
    )[0].reshape(-1, CHUNKS_PER_SAMPLE, CHUNK_BYTES)
    return chunks_by_example[np.argsort(np.argsort(sample_indices, kind="stable"))]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier to predict ``labels.quality`` using only the text of ``docs``.

    At most ``max_examples`` labelled documents are selected by id hash. Chunks for each training step are sampled from
    the full texts on the executors, so the data collected to the driver depends only on ``steps``: 7 MB by default.
    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels resolve to 0, and
    only one row is used per duplicate id. With no labels, the network scores every text 0.5.
    """
    docs = select_id_and_text(docs)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(max_examples)
    )
    doc_ids, targets = (
        column.to_numpy()
        for column in sampled_labels.toArrow().sort_by("doc_id").columns
    )
    batches = sample_batches(targets, steps, seed)
    return train_network(
        batches, _sample_chunks(docs, doc_ids, batches.ravel(), seed), targets, seed
    )


def quality_score(model: ByteNetwork, text_column: str = "text") -> Column:
    """Return a column with the probability, from 0 to 1, that each full text is high quality.

    Null or empty text has no training value and scores 0. The score depends only on the text, so duplicate rows get
    the same score. Longer texts are simply split into more chunks.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        batch_slices = bounded_slices(byte_lengths(texts) + CHUNK_BYTES, _BATCH_BYTES)
        scores = np.concatenate(
            [np.empty(0), *(model.probabilities(texts[rows]) for rows in batch_slices)]
        )
        return pa.array(scores * (byte_lengths(texts) > 0))

    return column_function(score_texts, "double")(text_or_empty(text_column))


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with all columns and no shuffle. Empty input gives empty output."""
    return docs.filter(quality_score(model) >= min_score)
