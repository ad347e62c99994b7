"""Score texts with a hidden Markov model (HMM) trained on the whole corpus using Baum-Welch.

Tokens are ASCII-lower-cased words plus one end token per text. A hidden state emits a *symbol*: either one of the most
frequent words or, for any other word, its *shape* (a hash of its leading and trailing bytes). A shape then emits one of
its words in proportion to the word's add-one smoothed corpus count, with one extra pseudocount for unseen words. This
second step is independent of the state, so it factors out of the forward recursion: the HMM stays small, the vocabulary
remains a distributed table of any size, and the word-level likelihood is still exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_batches,
    split_words,
)
from loadledger.llm.frames import (
    salted_join,
    map_batches,
    materialise,
    select_id_and_text,
)
from loadledger.llm.markov import HiddenMarkovModel

STATES = 16
ITERATIONS = 6
WORD_SYMBOLS = 2048
BROADCAST_WORDS = 500_000

# Whitespace can never be a word, so it is safe to use as the end-of-text token.
_END_TOKEN = "\n"
_SHAPES = 2048
_BROADCAST_WORD_BYTES = 48
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model returned by :func:`fit_language_model`.

    ``counts`` is the ``(word, shape, count)`` table of all ``distinct_tokens`` words among ``tokens`` training
    tokens. ``common`` holds the most frequent words, of which the first ``word_symbols`` have their own symbols.
    ``shares`` holds each symbol's normalising constant: the total smoothed count of the words it emits.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    common: Broadcast
    word_symbols: int
    shares: np.ndarray
    chain: HiddenMarkovModel


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise with :func:`split_words` and append the end token to each text."""
    words, token_ids, lengths = split_words(texts)
    vocabulary = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
    return vocabulary, np.insert(token_ids, np.cumsum(lengths), len(words)), lengths + 1


def _shapes(words: pa.Array) -> np.ndarray:
    data, lengths = flatten_binary_array(words)
    first = lengths_to_offsets(lengths)[:-1]
    last = np.cumsum(lengths) - 1
    affix_bytes = data[
        np.column_stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
        )
    ]
    return (
        mix64(affix_bytes.view("<u4").ravel().astype(np.uint64)) % np.uint64(_SHAPES)
    ).astype(np.int32)


def _symbols(words: pa.Array, ranks: np.ndarray, word_symbols: int) -> np.ndarray:
    return np.where(
        (ranks >= 0) & (ranks < word_symbols), _SHAPES + ranks, _shapes(words)
    ).astype("<u2")


def _ranks(words: pa.Array, common_words: pa.Table) -> np.ndarray:
    return pc.index_in(words, common_words["word"]).fill_null(-1).to_numpy()


def _word_counts(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            words, token_ids, _ = _tokenise(batch["text"])
            yield pa.record_batch(
                {
                    "word": words,
                    "shape": _shapes(words),
                    "count": np.bincount(token_ids),
                }
            )

    partial_counts = map_batches(
        docs, count_words, "word string, shape int, count long"
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def _common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short words, most frequent first. A histogram sets the cutoff to avoid a global sort."""
    short_words = counts.filter(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
    short_words = short_words.withColumn("level", F.floor(4 * F.log2("count")))
    histogram = sorted(short_words.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(num_words for _, num_words in histogram)
    levels = [
        level for (level, _), total in zip(histogram, running_totals) if total <= limit
    ]
    common_words = (
        short_words.filter(F.col("level").isin(levels))
        .select("word", "count")
        .toArrow()
    )
    return common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()


def _symbol_sequences(
    docs: DataFrame, broadcast_vocab: Broadcast, word_symbols: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            words, token_ids, lengths = _tokenise(batch["text"])
            symbols = _symbols(
                words, _ranks(words, broadcast_vocab.value[:word_symbols]), word_symbols
            )
            yield pa.record_batch(
                {"symbols": to_binary_array(symbols[token_ids], lengths)}
            )

    return map_batches(docs, encode, "symbols binary")


def _expected_counts(sequences: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Run one E-step: accumulate expected counts per partition, then sum them element-wise across partitions."""
    shape = (1 + len(hmm.initial) + len(hmm.emissions), len(hmm.initial))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            counts += hmm.expected_counts(
                *flatten_binary_array(batch["symbols"], "<u2")
            )
        yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})

    totals = (
        map_batches(sequences, accumulate_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def fit_language_model(
    docs: DataFrame,
    states: int = STATES,
    iterations: int = ITERATIONS,
    word_symbols: int = WORD_SYMBOLS,
    broadcast_words: int = BROADCAST_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in ``docs`` and run ``iterations`` passes of Baum-Welch over the whole corpus.

    All rows are used, including duplicates and rows with a null id. A null or empty text contributes only the end
    token. Each text is a single sequence, regardless of length. Empty input produces a model with an empty vocabulary.
    The counts of up to ``broadcast_words`` frequent words are broadcast; the rest are looked up with a join.
    """
    if _SHAPES + word_symbols > 1 << 16:
        raise ValueError(f"word_symbols must be at most {(1 << 16) - _SHAPES}")
    docs = select_id_and_text(docs).select("text")
    counts = materialise(_word_counts(docs), "word-counts")
    common_words = _common_words(counts, broadcast_words)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(common_words)

    shape_counts = counts.groupBy("shape").agg(F.sum("count"), F.count("*")).toArrow()
    shapes, token_counts, distinct_counts = (
        column.to_numpy() for column in shape_counts.columns
    )
    top_words = common_words[:word_symbols]
    top_word_shapes = _shapes(top_words["word"].combine_chunks())
    top_word_weights = top_words["count"].to_numpy() + 1
    shape_weights = (
        1
        + np.bincount(shapes, token_counts + distinct_counts, _SHAPES)
        - np.bincount(top_word_shapes, top_word_weights, _SHAPES)
    )
    weights = np.concatenate([shape_weights, top_word_weights])

    sequences = materialise(
        _symbol_sequences(docs, broadcast_vocab, word_symbols), "symbols"
    )
    frequencies = weights / weights.sum()
    hmm = HiddenMarkovModel.first_guess(frequencies, states, seed)
    for _ in range(iterations):
        hmm = hmm.reestimated(_expected_counts(sequences, hmm), frequencies)
    return LanguageModel(
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        broadcast_vocab,
        word_symbols,
        weights,
        hmm,
    )


def _score_without_rare_words(model: LanguageModel, docs: DataFrame) -> DataFrame:
    broadcast_vocab = model.common
    word_symbols = model.word_symbols
    hmm = model.chain
    log_weights = np.log10(model.shares)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            words, token_ids, lengths = _tokenise(batch["text"])
            ranks = _ranks(words, broadcast_vocab.value)
            doc_indices = lengths_to_segment_ids(lengths)
            symbols = _symbols(words, ranks, word_symbols)[token_ids]
            is_rare = (ranks < 0)[token_ids]
            log_counts = np.log10(
                np.append(broadcast_vocab.value["count"].to_numpy(), 0)[ranks] + 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "log_chain": hmm.log10_likelihoods(symbols, lengths)
                    - np.bincount(doc_indices, log_weights[symbols]),
                    "log_counts": np.bincount(doc_indices, log_counts[token_ids]),
                    "rare": to_list_array(
                        words.take(token_ids[is_rare]),
                        np.bincount(doc_indices[is_rare], minlength=len(batch)),
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, log_chain double, log_counts double, rare array<string>"
    return map_batches(select_id_and_text(docs), score_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def score_documents(model: LanguageModel, docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full, untruncated text. ``base_score`` is the log10 probability
    under an add-one smoothed unigram model with the same counts, and ``n_known`` is the number of in-vocabulary tokens.
    A null or empty text is scored as just the end token. Each row is scored independently, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    partial_scores = materialise(_score_without_rare_words(model, docs), "scores")
    rare_counts = salted_join(
        partial_scores.select("row", F.explode("rare").alias("word")),
        model.counts.drop("shape"),
        "word",
        "row",
    )
    log_rare = F.sum(F.log10(F.col("count") + 1)).alias("log_rare")
    rare_counts = rare_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"), log_rare
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_counts, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (
                F.col("n_tokens") - F.col("rare") + F.coalesce("rare_known", F.lit(0))
            ).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_chain")).alias("score"),
        )
    )
