"""Compute per-name totals over many date ranges, and each range's top N without evaluating every name.

A name's total over any range is the difference of two prefix sums. Names and ranges are cogrouped into *tiles*: one
hash bucket of names (``slice``) and one of ranges (``share``). Both are bounded in size, so low cardinality on either
side does not cause a straggler task.

For top-N queries, names are grouped into *tiers* by the magnitude of their largest month. The sums of a tier's daily
maxima and of its monthly maxima are both upper bounds on the total of any name in it. The exact totals of a few large
*seed* names give a lower bound for entering the top N, and each range prunes the tiers that cannot reach it. Only the
overall sum of a pruned tier is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loadledger.functions.columns import array_literal
from loadledger.functions.dates import month_start
from loadledger.operators.rows import stack
from loadledger.operators.series import finite_values
from loadledger.runtime import (
    checkpointed,
    run_in_parallel,
    register_pickle_by_value,
    get_default_task_count,
)

_TILE = ("tier", "slice", "share")
_NAMES_PER_TILE = 500
_RANGES_PER_TILE = (64, 4096)
# Two tiers per power of two. Clamping the tier bounds the collected summary, whose other dimension is the calendar.
_TIERS = (-64, 192)
_SEEDS_PER_LEADER = 8
# Allows for rounding error in the monthly sums used to compute an upper bound.
_MARGIN = 1 + 1e-9


def _rounding_error(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact floating-point rounding error of ``left + right`` (the TwoSum algorithm)."""
    right_part = (left + right) - left
    return (left - ((left + right) - right_part)) + (right - right_part)


class PrefixSums:
    """Compensated prefix sums of multiple series, each given as a list of ``(day, value)``.

    Rounding errors are accumulated in additional layers until no residual remains, so a range's total does not lose
    precision to the values that precede it.
    """

    def __init__(self, series: pa.ChunkedArray):
        days, values = pc.list_flatten(series).flatten()
        self._days, day_idx = np.unique(
            days.cast(pa.int32()).to_numpy(), return_inverse=True
        )
        cell_idx = day_idx + 1, np.repeat(
            np.arange(len(series)), pc.list_value_length(series).to_numpy()
        )
        increments, counts = np.zeros((2, len(self._days) + 1, len(series)))
        np.add.at(increments, cell_idx, values.to_numpy())
        counts[cell_idx] = 1
        self._layers = []
        self._counts = counts.cumsum(axis=0, dtype=np.int32)
        while increments.any():
            self._layers.append(increments.cumsum(axis=0))
            increments = np.nan_to_num(
                _rounding_error(np.roll(self._layers[-1], 1, axis=0), increments)
            )

    def between(self, first_days: np.ndarray, last_days: np.ndarray) -> np.ndarray:
        """Return totals per inclusive range (rows) and series (columns); NaN where a series has no data in range."""
        start = np.searchsorted(self._days, first_days)
        stop = np.searchsorted(self._days, last_days, "right")
        totals, errors = 0.0, 0.0
        for term in (
            term for layer in self._layers for term in (layer[stop], -layer[start])
        ):
            totals, errors = totals + term, errors + _rounding_error(totals, term)
        return np.where(
            self._counts[stop] > self._counts[start], totals + errors, np.nan
        )


def _day_numbers(ranges: pa.Table | pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    return [ranges[column].cast(pa.int32()).to_numpy() for column in columns]


def _collect_points(day: str, value: str) -> Column:
    return F.collect_list(
        F.struct(F.col(day).alias("day"), F.col(value).alias("value"))
    )


def _pack_by_name(series: DataFrame, key: str) -> DataFrame:
    """Return one row per name: ``days``, ``gains`` (monthly sums of positive values), their ``total`` and ``tier``."""
    valid = (
        finite_values(series)
        .dropna(subset=[key, "period"])
        .withColumnRenamed(key, "name")
        .repartition("name")
    )
    positive_sum = F.sum(F.greatest("value", F.lit(0.0))).alias("gain")
    tier = F.least(
        F.greatest(F.floor(2 * F.log2(F.max("gain"))), F.lit(_TIERS[0])),
        F.lit(_TIERS[1]),
    )
    monthly = valid.groupBy("name", month_start()).agg(
        _collect_points("period", "value").alias("days"), positive_sum
    )
    return monthly.groupBy("name").agg(
        F.flatten(F.collect_list("days")).alias("days"),
        _collect_points("month_start", "gain").alias("gains"),
        F.sum("gain").alias("total"),
        tier.cast("int").alias("tier"),
    )


def _tile_totals(names: pa.Table, ranges: pa.Table, top_n: int | None) -> pa.Table:
    """Compute totals per range and name. If ``top_n`` is set, names outside the top N are summed under a null name."""
    names = names.sort_by("name")
    totals = PrefixSums(names["days"]).between(
        *_day_numbers(ranges, "first_day", "last_day")
    )
    if top_n is not None:
        others_idx = np.argsort(-totals, axis=1, kind="stable")[:, top_n:]
        others_total = np.nansum(np.take_along_axis(totals, others_idx, axis=1), axis=1)
        np.put_along_axis(totals, others_idx, np.nan, axis=1)
        totals = np.column_stack([totals, others_total])
    labels = pa.chunked_array([*names["name"].chunks, pa.nulls(1, names["name"].type)])
    range_idx, name_idx = np.nonzero(~np.isnan(totals))
    columns = [
        ranges["selection"].take(range_idx),
        labels.take(name_idx),
        totals[range_idx, name_idx],
    ]
    return pa.table(columns, ["selection", "name", "total"])


def _in_tiles(packed: DataFrame, ranges: DataFrame, top_n: int | None) -> DataFrame:
    """Compute ``(selection, name, total)`` by tile for each of the ``ranges`` and the names in its ``tier``."""
    spark = packed.sparkSession
    num_tasks = get_default_task_count(packed.sparkSession)
    tier_counts = run_in_parallel(
        spark, *(df.groupBy("tier").count().collect for df in (packed, ranges))
    )
    grids = []
    for tier, num_ranges in tier_counts[1]:
        slices = math.ceil(dict(tier_counts[0]).get(tier, 1) / _NAMES_PER_TILE)
        upper, lower = (math.ceil(num_ranges / size) for size in _RANGES_PER_TILE)
        grids.append(
            {
                "tier": tier,
                "slices": slices,
                "shares": max(lower, min(upper, math.ceil(num_tasks / slices))),
            }
        )
    grid_array = array_literal(grids, "struct<tier:int,slices:int,shares:int>")

    def group_by_tile(df: DataFrame, by: str, axis: str, fanout: str) -> GroupedData:
        tile = {
            axis: F.pmod(F.hash(by), f"{axis}s"),
            fanout: F.explode(F.sequence(F.lit(0), F.col(f"{fanout}s") - 1)),
        }
        with_grid = df.join(
            F.broadcast(spark.range(1, numPartitions=1).select(F.inline(grid_array))),
            "tier",
        )
        return (
            with_grid.withColumns(tile).repartition(num_tasks, *_TILE).groupBy(*_TILE)
        )

    register_pickle_by_value()
    return (
        group_by_tile(packed.select("tier", "name", "days"), "name", "slice", "share")
        .cogroup(group_by_tile(ranges, "selection", "share", "slice"))
        .applyInArrow(
            lambda names, tile_ranges: _tile_totals(names, tile_ranges, top_n),
            f"{ranges.select('selection').schema.toDDL()}, name string, total double",
        )
    )


def name_totals(ranges: DataFrame, series: DataFrame, key: str) -> DataFrame:
    """Return ``(selection, name, total)`` per name with data in each of ``ranges(selection, first_day, last_day)``."""
    one_tier = {"tier": F.lit(0)}
    return _in_tiles(
        checkpointed(_pack_by_name(series, key).withColumns(one_tier)),
        ranges.withColumns(one_tier),
        None,
    )


class _TierSummary(NamedTuple):
    """Statistics used to prune ``tiers`` for a range. Their size does not depend on the number of names."""

    tiers: np.ndarray
    sums: PrefixSums
    best_days: PrefixSums
    best_months: PrefixSums
    seeds: PrefixSums

    @staticmethod
    def of(packed: DataFrame, top_n: int) -> _TierSummary:
        def aggregate_by_tier(points_col: str) -> DataFrame:
            aggregates = F.sum("value").alias("sum"), F.greatest(
                F.max("value"), F.lit(0.0)
            ).alias("best")
            stats = (
                packed.select("tier", F.inline(points_col))
                .groupBy("tier", "day")
                .agg(*aggregates)
            )
            return stats.groupBy("tier").agg(
                *(_collect_points("day", stat).alias(stat) for stat in ("sum", "best"))
            )

        seed_series = (
            packed.orderBy(F.desc("total"), "name")
            .limit(_SEEDS_PER_LEADER * top_n)
            .select("days")
        )
        queries = aggregate_by_tier("days"), aggregate_by_tier("gains"), seed_series
        *tier_tables, seeds = run_in_parallel(
            packed.sparkSession, *(query.toArrow for query in queries)
        )
        daily, monthly = (table.sort_by("tier") for table in tier_tables)
        point_lists = daily["sum"], daily["best"], monthly["best"], seeds["days"]
        return _TierSummary(daily["tier"].to_numpy(), *map(PrefixSums, point_lists))

    def judge(self, ranges: pa.RecordBatch, top_n: int) -> pa.RecordBatch:
        """Return one row per range and ``tier`` with data in it, with the tier's ``total`` and a ``may_lead`` flag."""
        first, last, first_month = _day_numbers(
            ranges, "first_day", "last_day", "month_start"
        )
        seed_totals = np.pad(
            self.seeds.between(first, last),
            ((0, 0), (0, top_n + 1)),
            constant_values=np.nan,
        )
        # A range with too few seeds gets a NaN threshold. No bound compares below NaN, so no tier is pruned.
        threshold = -np.sort(-seed_totals, axis=1)[:, [top_n - 1]]
        bounds = np.minimum(
            self.best_days.between(first, last),
            self.best_months.between(first_month, last),
        )
        totals = self.sums.between(first, last)
        row_idx, tier_idx = np.nonzero(~np.isnan(totals))
        columns = [
            self.tiers[tier_idx],
            totals[row_idx, tier_idx],
            ~(_MARGIN * bounds < threshold)[row_idx, tier_idx],
        ]
        return pa.record_batch(
            [*ranges.take(row_idx), *columns],
            [*ranges.schema.names, "tier", "total", "may_lead"],
        )


def _evaluate_tiers(ranges: DataFrame, summary: _TierSummary, top_n: int) -> DataFrame:
    size = _RANGES_PER_TILE[1]

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            summary.judge(batch.slice(i, size), top_n)
            for batch in batches
            for i in range(0, len(batch), size)
        )

    register_pickle_by_value()
    ranges = ranges.select(
        "selection", "first_day", "last_day", month_start("first_day")
    )
    return ranges.mapInArrow(
        evaluate_batches,
        f"{ranges.schema.toDDL()}, tier int, total double, may_lead boolean",
    )


class TopNIndex(NamedTuple):
    """An index for finding the ``top_n`` names of any date range, built in one scan and reusable across queries."""

    packed: DataFrame
    summary: _TierSummary
    top_n: int

    @staticmethod
    def of(series: DataFrame, key: str, top_n: int) -> TopNIndex:
        """Index ``series(key, period, value)``."""
        packed = checkpointed(_pack_by_name(series, key))
        return TopNIndex(packed, _TierSummary.of(packed, top_n), top_n)

    def totals(self, ranges: DataFrame) -> DataFrame:
        """Like :func:`name_totals`, but most names outside a range's top N are summed into rows with a null name."""
        tiers = checkpointed(_evaluate_tiers(ranges, self.summary, self.top_n))
        pruned_totals = tiers.filter(~F.col("may_lead")).select("selection", "total")
        return stack(
            _in_tiles(self.packed, tiers.filter("may_lead"), self.top_n), pruned_totals
        )
