"""Small synthetic embedding tables and a pure-Python reference for quantizing them to integer vectors."""

import math
import random

from pyspark.sql import functions as F

from tests.builders import make_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "vector windows window rank score code error to_pivots row row_groups anchor_id count".split()
INVALID_ROWS = [
    (900, None, 1),
    (901, [1, None], 1),
    (902, [math.nan], 2),
    (903, [-math.inf], 0),
    (None, [1.0], 1),
]


def embeddings(spark, rows, partitions=3):
    df = make_df(
        spark, "vec_id bigint, embedding array<float>, label int", rows
    ).repartition(partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_skewed_rows(seed, count, dimensions):
    """Generate coarse vectors to force ties. A third of the rows share one vector, and over half share one label."""
    rng = random.Random(seed)

    def random_vector(length=dimensions):
        return [
            rng.choice([-0.5, -1 / 1024, 0, 1 / 128, 0.25, 0.5]) for _ in range(length)
        ]

    hot_vector = random_vector()
    rows = [
        (
            n,
            hot_vector if n % 3 == 1 else random_vector(),
            rng.choice([0, 0, 0, 0, 1, 2, None]),
        )
        for n in range(-5, count)
    ]
    return [
        *rows,
        *INVALID_ROWS,
        rows[5],
        (10, random_vector(), 1),
        (800, random_vector(2), 1),
        (805, [], 0),
    ]


def integer_vectors_by_id(rows):
    """Quantize the valid rows and return ``{vec_id: (vector, label)}``, ordered by ID."""
    valid_rows = sorted(
        (vec_id, [math.floor(256 * x) for x in vector], label is not None, label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    return {vec_id: (vector, label) for vec_id, vector, _, label in valid_rows}
