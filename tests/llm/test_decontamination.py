"""Test benchmark decontamination against brute-force edit distance, using synthetic items and noisy quotations."""

import random
import re

import numpy as np
import pytest

from loadledger.llm import decontamination, qgrams
from loadledger.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    mark_contaminated,
)
from tests.builders import make_df, rows_of
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    documents,
    prose,
)

ITEMS = {item_id: prose(f"item {item_id}", 60) for item_id in range(6)} | {
    6: "what is the capital of Atlantis?"
}
BENCHMARK = [
    *ITEMS.items(),
    (7, ITEMS[0]),
    (7, ITEMS[0]),
    (8, None),
    (9, ""),
    (10, "one"),
    (None, prose("no id", 20)),
]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"x{text[pos]}"]) + text[pos + 1 :]
    return text


def find_matching_windows(item, text, width, max_edits):
    """Map start offset to minimum edit distance for each window of ``item`` found in ``text`` within ``max_edits``."""
    distances = {
        start: min_substring_edit_distance(item[start : start + width], text)
        for start in range(max(len(item) - width, 0) + 1)
    }
    return {
        start: distance
        for start, distance in distances.items()
        if distance <= max_edits
    }


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", list(items))


@pytest.mark.parametrize(
    ("alphabet", "width", "rate"),
    [("ab", 24, 0.1), ("abcdefgh電", 40, 0.1), ("abc", 16, 0)],
)
def test_qgram_filter_finds_all_windows_within_edit_budget(
    monkeypatch, alphabet, width, rate
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 50)
    rng = random.Random(0)
    lengths = np.array([1, 5, 8, 23, 40, 57, 70])
    items = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    code_points = np.array([*map(ord, "".join(items))], np.uint32)
    index = qgrams.ItemIndex(
        code_points,
        np.cumsum(lengths) - lengths,
        lengths,
        width,
        np.full(len(items), rate),
    )
    for _ in range(60):
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 3, 30]))) for _ in range(2)
        )
        source = rng.choice(items[2:])[rng.choice([0, 0, 7]) :]
        text, actual = prefix + apply_random_edits(
            rng, source, rng.randint(0, len(source) // 7)
        ) + suffix, [{} for _ in items]
        for batch in index.search(np.array([*map(ord, text)], np.uint32)):
            for item_idx, window, _, distance in batch.tolist():
                actual[item_idx][window] = min(
                    distance, actual[item_idx].get(window, distance)
                )
        assert actual == [
            find_matching_windows(item, text, width, max_edits)
            for item, max_edits in zip(items, index.budgets)
        ]


def test_matches_equal_brute_force_alignment_of_normalized_text(spark):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    rng = random.Random(1)
    items = [prose(f"short item {item_id}", 19) for item_id in range(3)]
    texts, expected = {}, []
    for doc_id in range(30):
        quotation = apply_random_edits(
            rng,
            items[doc_id % 3][rng.randrange(20) :][: rng.randint(72, 110)],
            rng.randrange(14),
        )
        texts[doc_id] = (
            f"{prose(doc_id, 2)} ({quotation.title().replace(' ', rng.choice([' ', ' -- ']))}) {prose(-doc_id, 2)}"
        )
        if distances := find_matching_windows(
            normalize(items[doc_id % 3]), normalize(texts[doc_id]), 80, 8
        ):
            expected.append(
                (doc_id, doc_id % 3, len(distances), min(distances.values()))
            )
    matches = benchmark_matches(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    assert 10 < len(expected) < 30 and rows_of(matches.drop("start", "end")) == expected


def test_finds_passage_at_any_item_offset(spark):
    texts = {
        start: f"x{ITEMS[0][start : start + 80]}x"
        for start in range(len(ITEMS[0]) - 79)
    }
    matches = benchmark_matches(
        documents(spark, texts), make_benchmark_df(spark, [(0, ITEMS[0])]), error_rate=0
    )
    assert rows_of(matches) == [(doc_id, 0, 1, 0, 1, 81) for doc_id in texts]


def test_short_items_require_exact_match_at_word_boundaries(spark):
    items = {
        1: "Who wrote Moby Dick?",
        2: "世界上最长的河流位于哪一个大洲的北部呢",
        3: "2+2=5",
        4: "電",
        5: "?!",
    }
    item_id_by_text = {
        "Quiz: who wrote MOBY DICK": 1,
        f"请问{items[2]}我不知道": 2,
        "so 2 + 2 = 5.": 3,
        "停電了": 4,
        "问2+2=5吗": 3,
    }
    texts = [
        *item_id_by_text,
        "Who wrote Moby Dickens?",
        "Who wrote Moby Duck?",
        "12+2=5",
        "2+2=55",
        "?!",
        items[2][1:],
    ]
    matches = benchmark_matches(
        documents(spark, enumerate(texts), 1), make_benchmark_df(spark, items.items())
    )
    assert rows_of(matches, "doc_id", "item_id") == list(
        enumerate(item_id_by_text.values())
    )


def test_20m_character_benchmark_splits_into_three_blocks(spark):
    items = spark.range(40_000).selectExpr(
        "id AS item_id", "rpad(id, 500, ' word') AS text"
    )
    blocks = decontamination._split_benchmark(
        items, decontamination.INDEX_BYTES // decontamination._INDEX_BYTES_PER_CHAR
    )
    assert len(sizes := [*map(len, blocks)]) == 3 and sum(sizes) == 40_000


@pytest.mark.parametrize("index_bytes", [100_000, 1 << 26])
def test_flags_and_drops_only_contaminated_documents(spark, index_bytes):
    quotations = {
        1: (ITEMS[0], [0, 7]),
        2: (ITEMS[1].upper().replace(" ", ",\n "), [1]),
        3: (apply_random_edits(random.Random(0), ITEMS[2], 20), [2]),
        4: (f"{ITEMS[3][101:201]} and What is the capitol of Atlantis", [3, 6]),
        5: (ITEMS[4][:50], []),
        6: (f"{prose(0, 200_000)} {ITEMS[5]}", [5]),
        7: (BENCHMARK[-1][1], [None]),
    }
    texts = EDGE_CASE_TEXTS | {
        doc_id: f"\U0001f600... {text} {prose(doc_id, 30)}"
        for doc_id, (text, _) in quotations.items()
    }
    texts |= {8: ITEMS[4][:45], 9: ITEMS[4][45:90]}
    docs = documents(spark, [*texts.items(), *NULL_AND_DUPLICATE_ID_ROWS], partitions=1)
    benchmark = make_df(spark, "item_id bigint, text string", BENCHMARK)

    rows_by_id = {
        row.doc_id: row
        for row in mark_contaminated(docs, benchmark, index_bytes=index_bytes).collect()
    }
    expected = dict.fromkeys(texts, []) | {
        doc_id: item_ids for doc_id, (_, item_ids) in quotations.items()
    }
    expected |= {
        doc_id: [10] for doc_id, text in texts.items() if text in ("one", "ONE")
    }
    assert {
        doc_id: [match.item_id for match in row.matches]
        for doc_id, row in rows_by_id.items()
    } == expected
    assert all(row.contaminated == bool(row.matches) for row in rows_by_id.values())
    assert rows_by_id[1].matches[0][2:] == (0, 5, 5 + len(ITEMS[0]))
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and rows_of(clean_df, "doc_id") == sorted(
        (d,) for d in texts if not expected[d]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    benchmark = make_df(spark, "item_id bigint, text string", BENCHMARK)
    assert rows_of(
        mark_contaminated(documents(spark, {1: ITEMS[0]}), benchmark.limit(0))
    ) == [(1, False, [])]
    assert mark_contaminated(documents(spark, []), benchmark).count() == 0
