"""Test the quality classifier on held-out documents. Low-quality texts are deliberately corrupted."""

import math

import numpy as np
import pyarrow as pa
import pytest

from loadledger.llm import byte_cnn, quality
from loadledger.llm.quality import drop_low_quality, fit_quality_model, quality_score
from tests.builders import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    documents,
    prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed, words):
    corrupt = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: " ".join([word] * 6),
    ][seed % 3]
    return " ".join(map(corrupt, prose(seed, words).split()))


TEXTS = {n: (prose if n % 5 else junk)(n, 30 + n % 90) for n in range(600)}


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (9999, 0),
    ]
    return fit_quality_model(
        documents(spark, TEXTS),
        make_df(spark, LABEL_SCHEMA, labels),
        max_examples=300,
        steps=200,
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    docs = documents(
        spark, {doc_id: text for doc_id, text in TEXTS.items() if doc_id >= 400}
    )
    clean_df = drop_low_quality(docs, model)
    assert clean_df.columns == docs.columns and rows_of(clean_df, "doc_id") == [
        (n,) for n in range(400, 600) if n % 5
    ]


def test_score_uses_the_full_text(model):
    clean_start = f"{prose(1, 2000)} {junk(0, 20_000)}"
    corrupt_start = f"{junk(0, 2000)} {prose(1, 20_000)}"
    assert model.probabilities(
        pa.array([clean_start, corrupt_start])
    ).round().tolist() == [0, 1]


@pytest.mark.parametrize("length", [6, 191, 192, 193, 379, 380, 5000])
def test_chunks_cover_every_convolution_window(length):
    def get_windows(data):
        return {
            data[start : start + byte_cnn.FILTER_BYTES]
            for start in range(len(data) - byte_cnn.FILTER_BYTES + 1)
        }

    text = np.random.default_rng(length).integers(32, 127, length, np.uint8).tobytes()
    chunks, _ = byte_cnn.split_into_chunks(pa.array([text.decode()]))
    assert set().union(
        *(get_windows(chunk.tobytes()) for chunk in chunks)
    ) >= get_windows(text)


def test_training_can_sample_every_chunk_of_a_long_text(spark):
    texts = {5: "".join(f"{n:05d}" for n in range(2000)), 9: "z" * 300}
    doc_indices = np.array([0, 1, 0] * 200)
    chunks = quality._sample_chunks(
        documents(spark, texts).select("doc_id", "text"),
        np.array([5, 9]),
        doc_indices,
        seed=0,
    )
    assert (chunks[doc_indices == 1] == ord("z")).all()
    sampled = chunks[doc_indices == 0].reshape(-1, byte_cnn.CHUNK_BYTES)
    expected = byte_cnn.split_into_chunks(pa.array([texts[5]]))[0]
    assert len(expected) > 50 and set(map(bytes, sampled)) == set(map(bytes, expected))


@pytest.mark.parametrize("text", ["é", "abcd abcd abcd", prose(3, 90)])
def test_forward_pass_matches_reference_implementation(text):
    rng = np.random.default_rng(1)
    net = byte_cnn.ByteNetwork(
        *(x + rng.normal(0, 0.1, x.shape) for x in byte_cnn.init_network(rng))
    )
    data, logits = text.encode(), []
    max_start = max(len(data) - 192, 0)
    num_strides = math.ceil(max_start / 187)
    for start in (i * max_start // max(num_strides, 1) for i in range(num_strides + 1)):
        chunk, inputs = data[start : start + 192].ljust(192, b"\xff"), []
        for pos, byte in enumerate(chunk):
            prev_ngrams = (
                chunk[prev_pos : prev_pos + 4]
                for prev_pos in range(max(pos - 24, 0), pos)
            )
            inputs += [
                net.embedding[byte, 0]
                + (byte != 0xFF and chunk[pos : pos + 4] in prev_ngrams)
            ]
            inputs += net.embedding[byte, 1:].tolist()
        patches = [inputs[8 * pos : 8 * pos + 48] for pos in range(187)]
        pooled = [
            max(np.dot(patch, weights) for patch in patches)
            for weights in net.filters.T
        ] + net.filter_bias
        hidden = [
            max(np.dot(pooled, weights) + bias, 0)
            for weights, bias in zip(net.hidden.T, net.hidden_bias)
        ]
        logits.append(np.dot(hidden, net.output) + net.output_bias[0])
    assert net.probabilities(pa.array([text]))[0] == pytest.approx(
        1 / (1 + math.exp(-np.mean(logits)))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array([prose(n, 60)[:250] for n in range(2)])
    labels = np.array([0, 1])
    layers = byte_cnn.init_network(rng)
    network = byte_cnn.ByteNetwork(
        *(layer + rng.normal(0, 0.1, layer.shape) for layer in layers)
    )

    def compute_loss(net):
        return -np.log(np.abs(1 - labels - net.probabilities(texts))).mean()

    for name, gradient in (
        network.gradient(byte_cnn.split_into_chunks(texts)[0], labels)._asdict().items()
    ):
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(
            network._replace(**{name: getattr(network, name) + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_scores_every_edge_case_row(spark, model):
    rows = [*EDGE_CASE_TEXTS.items(), *NULL_AND_DUPLICATE_ID_ROWS]
    scores = documents(spark, rows).select("text", quality_score(model)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""] == 0


def test_without_labels_every_text_scores_one_half(spark):
    untrained = fit_quality_model(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert untrained.probabilities(pa.array(["", "any text"])).tolist() == [0.5, 0.5]
    assert drop_low_quality(documents(spark, []), untrained).count() == 0
