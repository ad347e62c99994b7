"""Operators for daily time series: tables with one row per name and calendar day.

At this grain, the size of one series is bounded by the number of days regardless of table size, so a window over
one series is safe. The number of names is unbounded, so no operator collects all names for a given day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.functions.columns import is_finite
from loadledger.functions.dates import day_literal
from loadledger.operators.rows import stack
from loadledger.runtime import register_pickle_by_value, estimate_task_count

SeriesKernel = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

_SERIES_PER_BATCH = 256


def finite_values(df: DataFrame) -> DataFrame:
    """Drop rows whose ``value`` is null, NaN or infinite."""
    return df.filter(is_finite("value"))


def repartition_by_series(series: DataFrame, *key: str) -> DataFrame:
    """Repartition by series key for window functions, scaling the partition count to the table size.

    By default, Spark sizes these partitions by compressed bytes, leaving each task to sort millions of rows. Chained
    transformations that all start with this call share a single shuffle.
    """
    return series.repartition(estimate_task_count(series), *key) if key else series


def series_window(*key: str) -> WindowSpec:
    """Return a window partitioned by series key and ordered by date."""
    return Window.partitionBy(*key).orderBy("period")


def full_series_window(*key: str) -> WindowSpec:
    """Return an unbounded window over each series, ordered so that it shares a sort with :func:`series_window`."""
    return series_window(*key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def union_kinds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union series tables, each keyed by a column named after its kind, into one table keyed by ``kind, name``."""
    renamed_tables = {
        kind: df.withColumnRenamed(kind, "name") for kind, df in tables.items()
    }
    return stack(
        *(
            df.select(F.lit(kind).alias("kind"), "*")
            for kind, df in renamed_tables.items()
        )
    )


def select_kind(series: DataFrame, kind: str) -> DataFrame:
    """Extract one kind's table from the output of :func:`union_kinds`."""
    return (
        series.filter(F.col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("name", kind)
    )


def select_series(series: DataFrame, key: str, name: str) -> DataFrame:
    """The ``(period, value)`` rows of one name."""
    return series.filter(F.col(key) == name).select("period", "value")


def within_dates(series: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter to an inclusive date range, or return all rows if either bound is ``None``.

    For tables read from the store, the filter also prunes month partitions.
    """
    if start is None or end is None:
        return series
    if "month_start" in series.columns:
        series = series.filter(
            F.col("month_start").between(
                day_literal(start.replace(day=1)), day_literal(end)
            )
        )
    return series.filter(F.col("period").between(day_literal(start), day_literal(end)))


def filter_names(
    series: DataFrame, key: str, names: Sequence[str] | DataFrame | None
) -> DataFrame:
    """Filter to ``names``, given as a list or as a DataFrame with column ``key``. ``None`` keeps all rows."""
    if names is None:
        return series
    if isinstance(names, DataFrame):
        return series.join(names.select(key).distinct(), key, "left_semi")
    return series.filter(F.col(key).isin(list(names)))


def date_bounds(series: DataFrame, *key: str) -> DataFrame:
    """Return ``min_date`` and ``max_date`` for each series, or for the whole table if no key is given."""
    return series.groupBy(*key).agg(
        F.min("period").alias("min_date"), F.max("period").alias("max_date")
    )


def apply_per_series(
    series: DataFrame, key: str, kernel: SeriesKernel, output_ddl: str
) -> DataFrame:
    """Apply a NumPy ``kernel`` to each series, for iterative algorithms that SQL cannot express.

    The kernel receives days since the Unix epoch in ascending order and their finite values. It returns one array
    per column in ``output_ddl``, with dates as epoch days and NaN for null.
    """
    schema = StructType.fromDDL(f"{key} string, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = []
        for days, values in zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in ("days", "values"))
        ):
            order = np.argsort(days)
            results.append(kernel(days[order], values[order]))
        names = batch[key].take(
            np.repeat(np.arange(len(batch)), [len(result[0]) for result in results])
        )
        arrays = [
            pa.concat_arrays(
                [pa.array(chunk, arrow_type, from_pandas=True) for chunk in chunks]
            )
            for chunks, arrow_type in zip(
                zip(*results), arrow_schema.types[1:], strict=True
            )
        ]
        return pa.record_batch([names, *arrays], names=arrow_schema.names)

    def apply_in_slices(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SERIES_PER_BATCH):
                yield apply_kernel(batch.slice(start, _SERIES_PER_BATCH))

    register_pickle_by_value()
    # Collect each series into two arrays, so its name is shuffled once and each Python call processes many series.
    agg_exprs = F.collect_list(F.unix_date("period")).alias("days"), F.collect_list(
        "value"
    ).alias("values")
    valid_df = finite_values(series).dropna(subset="period")
    return valid_df.groupBy(key).agg(*agg_exprs).mapInArrow(apply_in_slices, schema)
