"""Test PII detection against reference regexes and injected spans. All names, addresses and numbers are synthetic."""

import random

import numpy as np
import pytest

from loadledger.llm.frames import select_id_and_text
from loadledger.llm.pii import candidate_spans, find_personal_data, fit_span_classifier
from loadledger.llm.weak_supervision import fit_label_model
from tests.llm.brute_force import reference_pii_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    documents,
    prose,
)

FRAGMENTS = [*"@.. -+()_a07\n\U0001f600", "a@b.c", "1.2", "255.", "256"]
FRAGMENTS += ["4111111111111111", "4111 1111-", "+1 (555) ", "555-0199"]
PII_EXAMPLES = [
    ("name", "Dear {}, welcome", "Maria Invented"),
    ("name", "it was {} who wrote", "Thomas Madeup"),
    ("phone", "call us on {} today", "(555) 555-0142"),
    ("email", "write to {} soon", "some.one [at] example [dot] org"),
    ("national_id", "SSN: {}.", "078-05-1120"),
    ("iban", "to account {} by May", "DE89 3704 0044 0532 0130 00"),
    ("birth_date", "was born on {} in", "1984-03-09"),
    ("address", "lives at {}, so", "12 Imaginary Road"),
    ("ip", "client {} left", "2001:db8::8a2e:370:7334"),
]
NON_PII_EXAMPLES = [
    "released on 2021-04-05",
    "the General Public License",
    "order no 555-555-0199",
]
NON_PII_EXAMPLES += ["a Kalo Kalo Kalo", "id=000-00-0000"]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS | {
        n: "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for n in range(1500)
    }
    texts |= {
        2000: "a@b.c_d@e.f",
        2001: "0000001.2.3.4 1.2.3.4.5.6.7.8",
        2002: "+4111 1111 1111 11 4111111111111111",
    }
    long_texts = {
        3000: "1" * 300_000,
        3001: "1 " * 100_000,
        3002: "@ " + "a" * 300_000,
        3003: "+1" + "(" * 100_000,
    }
    docs = documents(
        spark,
        [
            *texts.items(),
            *long_texts.items(),
            (3004, "x@y" + ".z" * 100_000),
            *NULL_AND_DUPLICATE_ID_ROWS,
        ],
    )
    actual = {
        doc_id: [span[:3] for span in spans if span.is_base]
        for doc_id, spans in find_personal_data(docs).collect()
    }
    expected = {
        doc_id: reference_pii_spans(text) for doc_id, text in texts.items()
    } | dict.fromkeys(long_texts, [])
    assert actual == expected | {3004: [("email", 0, 200_003)]}
    assert {kind for spans in actual.values() for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_classifier_detects_injected_pii_ignores_non_pii_and_preserves_base_spans(
    spark,
):
    texts = {-1: "phone +1 (555) 555-0142"}
    expected = {-1: [("phone", 6, 23)]}
    for doc_id, (kind, template, value) in enumerate(PII_EXAMPLES * 5):
        texts[doc_id] = (
            f"{prose(doc_id, 20)} {template.format(value)} {prose(-doc_id, 20)}"
        )
        expected[doc_id] = [
            (kind, start := texts[doc_id].index(value), start + len(value))
        ]
    for doc_id, non_pii in enumerate(NON_PII_EXAMPLES * 40, 100):
        texts[doc_id], expected[doc_id] = (
            f"{prose(doc_id, 20)} {non_pii} {prose(-doc_id, 20)}",
            [],
        )
    rows = find_personal_data(documents(spark, texts)).collect()
    assert {doc_id: [span[:3] for span in spans] for doc_id, spans in rows} == expected


def make_pii_corpus(seed, num_docs):
    """Return texts with one random value each and the ground-truth spans. About a third of PII values have no cue."""
    rng, texts, spans = random.Random(seed), {}, set()

    def fill_digits(pattern):
        return "".join(
            str(rng.randint(1, 7)) if char == "#" else char for char in pattern
        )

    for doc_id in range(num_docs):
        word, date_str = f"K{prose((seed + 1) * num_docs + doc_id, 1)}", fill_digits(
            "19##-0#-1#"
        )
        kind, cue, value = rng.choice(
            [
                (
                    "name",
                    "signed by",
                    f"{rng.choice(['Anna', 'Pablo', 'Wei', 'Olivia', 'Zorba'])} {word}",
                ),
                ("phone", "call", fill_digits("(5##) 555-01##")),
                ("national_id", "SSN", fill_digits("1##-##-####")),
                ("birth_date", "born", date_str),
                ("address", "ship to", fill_digits(f"## {word} Lane")),
                ("email", "write to", f"{word} (at) example (dot) com"),
                (
                    None,
                    rng.choice(["invoice", "ticket no"]),
                    fill_digits(rng.choice(["5##-555-01##", "1##-##-####"])),
                ),
                (None, "printed", date_str),
                (
                    None,
                    "near",
                    f"{word} {rng.choice(['Museum', 'Station', 'Heights'])}",
                ),
            ]
        )
        prefix = f"{prose(doc_id, 9)} {cue if kind is None or rng.random() < 2 / 3 else 'and'} "
        texts[doc_id] = f"{prefix}{value}, {prose(-doc_id, 9)}"
        spans |= (
            {(doc_id, kind, len(prefix), len(prefix) + len(value))} if kind else set()
        )
    return texts, spans


def test_classifier_precision_and_recall_on_held_out_texts(spark):
    classifier = fit_span_classifier(
        candidate_spans(
            select_id_and_text(documents(spark, make_pii_corpus(1, 1500)[0]))
        )
    )
    texts, expected = make_pii_corpus(2, 900)
    rows = find_personal_data(documents(spark, texts), classifier).collect()
    predicted = {(doc_id, *span[:3]) for doc_id, spans in rows for span in spans}
    assert len(predicted & expected) > 0.9 * len(predicted) and len(
        predicted & expected
    ) > 0.8 * len(expected)


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.85, 0.7, 0.55])
    y_true = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, y_true, -y_true) * (
        rng.random((20_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.ones((len(patterns), 1)), counts)
    assert [*model.accuracies, *model.positive_shares] == pytest.approx(
        [*accuracies, 0.3], abs=0.02
    )


def test_physical_plan_has_no_python_udfs(spark):
    docs = documents(spark, {1: "a@b.c"})
    for result in (candidate_spans(select_id_and_text(docs)), find_personal_data(docs)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [
            keyword for keyword in ("Python", "Pandas", "InArrow") if keyword in plan
        ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
