"""Small test corpora. All words, names, addresses and numbers are synthetic."""

import random

from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = "ka lo mi nu pe ra si to vé zü an er".split()
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "count node digest row spans kept score matches component ids _salt start a".split()
)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark, rows, partitions=3):
    """Build a ``(doc_id, text)`` DataFrame from pairs or a dictionary, with extra columns to expose name collisions."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    docs = make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


EDGE_CASE_TEXTS = {
    -7: None,
    -6: "",
    -5: " \t\n\x0b\x0c\r ",
    -4: "one",
    -3: "ONE",
    -2: "É\u00a0é \x00 \U0001f600 İ\u2003x\x1cy",
    2**40: prose("long", 60_000),
}
# Rows with a null ID, and rows with a duplicate ID whose text is equal or sorts lower.
NULL_AND_DUPLICATE_ID_ROWS = [
    (None, "no id"),
    (None, None),
    (-4, "one"),
    (-4, "a lesser text"),
    (-3, None),
]
