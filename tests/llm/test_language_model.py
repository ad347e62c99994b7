"""Test the hidden Markov language model against brute-force state path enumeration and on held-out text."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from loadledger.llm import language_model, markov
from loadledger.llm.language_model import fit_language_model, score_documents
from loadledger.llm.markov import HiddenMarkovModel
from tests.comparison import assert_same_rows
from tests.llm.brute_force import unigram_scores, words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    documents,
    prose,
)

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 0]]
PACKED = np.concatenate(SEQUENCES), np.array([*map(len, SEQUENCES)])


@pytest.fixture
def chain():
    sample_dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        sample_dirichlet([1] * 3),
        sample_dirichlet([1] * 3, 3),
        sample_dirichlet([1] * 4, 3).T,
    )


def path_probabilities(hmm, symbols):
    return {
        path: hmm.initial[path[0]]
        * math.prod(hmm.transitions[transition] for transition in pairwise(path))
        * math.prod(hmm.emissions[emission] for emission in zip(symbols, path))
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_sums_all_paths_without_underflow(chain):
    expected = [
        math.log10(sum(path_probabilities(chain, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert chain.log10_likelihoods(*PACKED) == pytest.approx(expected, abs=1e-12)
    assert (
        -math.inf
        < chain.log10_likelihoods(np.arange(20_000) % 4, np.array([20_000]))[0]
        < -1000
    )


def test_expected_counts_match_weighted_sum_over_all_paths(chain):
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        weights = path_probabilities(chain, symbols)
        for path, weight in weights.items():
            indices = [
                (0, path[0]),
                *(
                    (1 + prev_state, next_state)
                    for prev_state, next_state in pairwise(path)
                ),
            ]
            indices += [(4 + symbol, state) for symbol, state in zip(symbols, path)]
            np.add.at(expected, tuple(zip(*indices)), weight / sum(weights.values()))
    assert chain.expected_counts(*PACKED) == pytest.approx(expected, abs=1e-5)


def reference_forward_backward(hmm, symbols):
    """Compute the log10 likelihood and expected counts of a sequence, one symbol at a time."""
    num_states = len(hmm.initial)
    forward = []
    scales = []
    for symbol in symbols:
        joint = (
            forward[-1] @ hmm.transitions if forward else hmm.initial
        ) * hmm.emissions[symbol]
        scales.append(joint.sum())
        forward.append(joint / joint.sum())
    counts = np.zeros((1 + num_states + len(hmm.emissions), num_states))
    backward = np.ones(num_states)
    for pos in reversed(range(len(symbols))):
        counts[0] = forward[pos] * backward
        counts[1 + num_states + symbols[pos]] += counts[0]
        evidence = hmm.emissions[symbols[pos]] * backward / scales[pos]
        counts[1 : 1 + num_states] += (
            np.outer(forward[pos - 1], evidence) * hmm.transitions * (pos > 0)
        )
        backward = hmm.transitions @ evidence
    return np.log10(scales).sum(), counts


@pytest.mark.parametrize("segment", [1, 7, 256, 1024])
def test_long_sequence_results_are_independent_of_segment_size(monkeypatch, segment):
    monkeypatch.setattr(markov, "_WHOLE_SYMBOLS", segment)
    monkeypatch.setattr(markov, "_SEGMENT_SYMBOLS", segment)
    monkeypatch.setattr(markov, "_SYMBOLS_AT_ONCE", 1500)
    hmm = HiddenMarkovModel.first_guess(np.full(4, 0.25), 3, seed=0)
    lengths = np.array([1000, 3, 2049, 1024, 1])
    symbols = np.random.default_rng(0).integers(4, size=lengths.sum())
    likelihoods, counts = zip(
        *(
            reference_forward_backward(hmm, sequence)
            for sequence in np.split(symbols, np.cumsum(lengths)[:-1])
        )
    )
    assert hmm.log10_likelihoods(symbols, lengths) == pytest.approx(
        likelihoods, rel=1e-12
    )
    assert hmm.expected_counts(symbols, lengths) == pytest.approx(sum(counts), rel=1e-4)


def test_score_combines_hmm_likelihood_and_word_probability_given_symbol(spark):
    train_texts = {n: prose(n, 300) for n in range(9)}
    eval_texts = {1: prose(1, 3000), 2: None, 3: "Never seen KA"}
    model = fit_language_model(
        documents(spark, train_texts),
        states=3,
        iterations=1,
        word_symbols=20,
        broadcast_words=90,
    )
    word_counts = Counter()
    frequent_words = model.common.value["word"].to_pylist()[:20]
    word_counts.update(
        token for text in train_texts.values() for token in [*words(text), "\n"]
    )

    def to_symbol(word):
        shape = language_model._shapes(pa.array([word]))[0]
        return (
            language_model._SHAPES + frequent_words.index(word)
            if word in frequent_words
            else shape
        )

    symbol_totals = Counter(range(language_model._SHAPES))
    for word, count in word_counts.items():
        symbol_totals[to_symbol(word)] += count + 1
    for row in score_documents(model, documents(spark, eval_texts)).collect():
        tokens = [*words(eval_texts[row.doc_id]), "\n"]
        word_log_prob = sum(
            math.log10((word_counts[token] + 1) / symbol_totals[to_symbol(token)])
            for token in tokens
        )
        assert row.score == pytest.approx(
            reference_forward_backward(model.chain, [*map(to_symbol, tokens)])[0]
            + word_log_prob,
            rel=1e-10,
        )


@pytest.mark.parametrize("broadcast_words", [0, 40])
def test_counts_and_base_scores_are_exact_whether_words_are_broadcast_or_joined(
    spark, broadcast_words
):
    train_rows = [*EDGE_CASE_TEXTS.items(), *NULL_AND_DUPLICATE_ID_ROWS]
    eval_rows = [*train_rows, (5, "unseen " * 500 + prose(5, 50))]
    model = fit_language_model(
        documents(spark, train_rows), iterations=1, broadcast_words=broadcast_words
    )
    rows = score_documents(model, documents(spark, eval_rows)).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        unigram_scores([text for _, text in train_rows], eval_rows),
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_latent_states_learn_corpus_languages(spark):
    def generate_text(seed, languages):
        word_ids = np.random.default_rng(seed).integers(30, size=len(languages))
        return " ".join(
            f"{language}{word_id}" for language, word_id in zip(languages, word_ids)
        )

    model = fit_language_model(
        documents(spark, {n: generate_text(n, "xy"[n % 2] * 400) for n in range(300)}),
        states=4,
    )
    held_out = documents(
        spark,
        {
            0: generate_text(900, "x" * 100 + "y" * 100),
            1: generate_text(900, "xy" * 100),
        },
    )
    coherent, mixed = score_documents(model, held_out).orderBy("doc_id").collect()
    assert coherent.score > coherent.base_score + 40 and mixed.score < mixed.base_score


def test_model_fit_on_empty_corpus_has_empty_vocabulary(spark):
    model = fit_language_model(documents(spark, []), iterations=1)
    assert (model.tokens, score_documents(model, documents(spark, [])).count()) == (
        0,
        0,
    )
    assert score_documents(model, documents(spark, {1: "a b"})).first()[:4] == (
        1,
        3,
        0,
        0.0,
    )
