"""Exact quantiles without sorting or shuffling the values.

Spark's exact ``percentile`` collects every distinct value of a series in one task. Instead, this
module first builds a histogram with bins that are one percent wide. The counts identify the bin
containing each target rank, and each subsequent scan splits only those bins into thousands of
sub-bins, until the rank falls in a bin with one distinct value. This typically takes two scans and
never more than six. Only per-bin aggregates leave the executors, and their number is bounded by
the range of a double rather than the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators.series import Series, SeriesKey

BINS_PER_LOG_UNIT = 100
SLICES_PER_SCAN = 8192

# Tukey's rule: a value is an outlier beyond this many interquartile ranges from the quartiles.
FENCE_FACTOR = 1.5

SUMMARY_STATS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
FENCES = ("low_fence", "high_fence")

# No double has a logarithm below -750, so bin ids preserve the value's sign and 0 gets its own bin.
_BIN_EXPR = (
    f"coalesce(floor((ln(abs(double(value))) + 750) * {BINS_PER_LOG_UNIT}), 0) "
    "* bigint(signum(value))"
)
_SLICE_EXPR = f"if(size <= {SLICES_PER_SCAN}, value, floor((value - lo) / (hi - lo) * {SLICES_PER_SCAN}))"


@dataclass(frozen=True)
class Summary:
    """Summary statistics for a non-empty series."""

    n: int
    mean: float
    squared_deviations: float
    min_value: float
    q1: float
    median: float
    q3: float
    max_value: float

    @property
    def std(self) -> float | None:
        """The sample standard deviation."""
        return math.sqrt(self.squared_deviations / (self.n - 1)) if self.n > 1 else None

    @property
    def low_fence(self) -> float:
        return self.q1 - FENCE_FACTOR * (self.q3 - self.q1)

    @property
    def high_fence(self) -> float:
        return self.q3 + FENCE_FACTOR * (self.q3 - self.q1)

    def scaling_after_fill(self, n_rows: int) -> tuple[float, float]:
        """Return the mean and population std (1 if zero) after median imputation to ``n_rows``."""
        n_imputed = n_rows - self.n
        shift = self.median - self.mean
        sum_squares = (
            self.squared_deviations + shift * shift * self.n * n_imputed / n_rows
        )
        return (
            self.mean + shift * n_imputed / n_rows,
            math.sqrt(sum_squares / n_rows) or 1.0,
        )


class _Bracket(NamedTuple):
    """A range [``low``, ``high``] with ``n`` values of a series and ``below`` values before it."""

    key: SeriesKey
    low: float
    high: float
    n: int
    below: int


def _bracket_at(
    key: SeriesKey, bins: pd.DataFrame, rank: int, offset: int = 0
) -> _Bracket:
    """Find the bin containing ``rank``, given ascending ``bins`` that start at rank ``offset``."""
    cum_counts = offset + bins["n"].to_numpy().cumsum()
    index = np.searchsorted(cum_counts, rank, side="right")
    low, high, n = (bins[name].iloc[index].item() for name in ("low", "high", "n"))
    return _Bracket(key, low, high, n, int(cum_counts[index]) - n)


def _count_bins(
    values: DataFrame, group_col: str, bin_expr: str, *extra_aggs: str
) -> dict[int, pd.DataFrame]:
    """Collect count, min, max and ``extra_aggs`` for each group's non-empty bins, ascending."""
    aggregates = (
        "count(*) AS n",
        "min(value) AS low",
        "max(value) AS high",
        *extra_aggs,
    )
    bin_stats = values.groupBy(group_col, F.expr(f"{bin_expr} AS bin")).agg(
        *map(F.expr, aggregates)
    )
    return dict(
        iter(bin_stats.toArrow().to_pandas().sort_values("low").groupby(group_col))
    )


class OrderStatistics:
    """Computes order statistics for double or bigint series.

    ``rank_error`` is the allowed rank error as a fraction of the series size. If it is nonzero,
    bin refinement stops early, so the number of scans no longer grows with the row count.
    """

    def __init__(self, series: Series, rank_error: float = 0.0):
        self._series = series
        self._rank_error = rank_error
        values = series.values()
        self._kind = dict(values.dtypes)["value"]
        moments = ("sum(double(value)) AS total", "var_pop(value) AS variance")
        keys = list(series.expressions)
        bins = _count_bins(values, "series", _BIN_EXPR, *moments)
        self._bins = {keys[index]: histogram for index, histogram in bins.items()}
        self.sizes = {
            key: int(histogram["n"].sum()) for key, histogram in self._bins.items()
        }

    def at_ranks(
        self, ranks: Mapping[SeriesKey, Iterable[int]]
    ) -> dict[tuple[SeriesKey, int], float]:
        """Return the value at each (series, rank). Ranks are zero-based and ascending."""
        brackets = {
            (key, rank): _bracket_at(key, self._bins[key], rank)
            for key, target_ranks in ranks.items()
            for rank in target_ranks
        }
        while unresolved := sorted(
            {b for b in brackets.values() if self._is_too_wide(b)}
        ):
            sub_bins = self._slice(unresolved)
            for (key, rank), bracket in brackets.items():
                if bracket in sub_bins:
                    brackets[key, rank] = _bracket_at(
                        key, sub_bins[bracket], rank, bracket.below
                    )
        return {target: bracket.low for target, bracket in brackets.items()}

    def _is_too_wide(self, bracket: _Bracket) -> bool:
        return (
            bracket.low < bracket.high
            and bracket.n > self._rank_error * self.sizes[bracket.key]
        )

    def _slice(self, brackets: Sequence[_Bracket]) -> dict[_Bracket, pd.DataFrame]:
        """Split brackets into sub-bins in one scan; small brackets get one per distinct value."""
        series = self._series.only([bracket.key for bracket in brackets])
        bounds = series.table(
            [(b.key, (index, b.low, b.high, b.n)) for index, b in enumerate(brackets)],
            f"bracket int, lo {self._kind}, hi {self._kind}, size bigint",
        )
        in_range = (
            series.values().join(bounds, "series").where("value BETWEEN lo AND hi")
        )
        sub_bins = _count_bins(in_range, "bracket", _SLICE_EXPR)
        return {brackets[index]: histogram for index, histogram in sub_bins.items()}

    def quantiles(self, probabilities: Sequence[float]) -> dict[SeriesKey, list[float]]:
        """Compute quantiles per series, interpolating linearly at position ``(n - 1) * p``."""
        positions = {
            key: [(n - 1) * p for p in probabilities] for key, n in self.sizes.items()
        }
        values = self.at_ranks(
            {
                key: {*map(math.floor, ranks), *map(math.ceil, ranks)}
                for key, ranks in positions.items()
            }
        )

        def interpolate(key: SeriesKey, position: float) -> float:
            lower = values[key, math.floor(position)]
            upper = values[key, math.ceil(position)]
            return lower + (upper - lower) * (position % 1)

        return {
            key: [interpolate(key, rank) for rank in ranks]
            for key, ranks in positions.items()
        }

    def summaries(self) -> dict[SeriesKey, Summary]:
        """Return each series' quartiles, with its moments, min and max from the first scan."""
        result = {}
        for key, quartiles in self.quantiles([0.25, 0.5, 0.75]).items():
            bins, n = self._bins[key], self.sizes[key]
            low = bins["low"].iloc[0].item()
            high = bins["high"].iloc[-1].item()
            if low == high:
                mean, sum_squares = low, 0.0
            else:
                mean = math.fsum(bins["total"]) / n
                offsets = bins["total"] / bins["n"] - mean
                sum_squares = math.fsum(
                    bins["n"] * (bins["variance"] + offsets * offsets)
                )
            result[key] = Summary(n, mean, sum_squares, low, *quartiles, high)
        return result


class SummarisedSeries(NamedTuple):
    """Series with a precomputed summary ``table`` that reports can reuse without rescanning."""

    series: Series
    table: DataFrame

    def values(self, *id_cols: str) -> DataFrame:
        """Join each non-null value to the key and summary statistics of its series."""
        return self.series.values(*id_cols).join(self.table, "series")

    def ranges(self) -> dict[SeriesKey, tuple[float, float]]:
        """Return the (min, max) of each non-empty series."""
        rows = self.table.select(
            "min_value", "max_value", *self.series.key_types
        ).collect()
        return {tuple(key): (low, high) for low, high, *key in rows}


def _build_summary_table(
    series: Series, summaries: Mapping[SeriesKey, Summary]
) -> SummarisedSeries:
    stat_names = SUMMARY_STATS + FENCES
    rows = [
        (key, [getattr(summary, stat) for stat in ("n", *stat_names)])
        for key, summary in summaries.items()
        if key in series.expressions
    ]
    schema = ", ".join(["n bigint", *(f"{stat} double" for stat in stat_names)])
    return SummarisedSeries(series, series.table(rows, schema))


def summarise(series: Series, rank_error: float = 0.0) -> SummarisedSeries:
    """Compute ``n``, ``SUMMARY_STATS`` and ``FENCES`` for each non-empty series."""
    return _build_summary_table(series, OrderStatistics(series, rank_error).summaries())


def summarise_together(*series_sets: Series) -> list[SummarisedSeries]:
    """Summarise several ``Series`` in shared scans. Requires the same rows and disjoint keys."""
    expressions = {
        key: expr for series in series_sets for key, expr in series.expressions.items()
    }
    indexed = {(index,): expr for index, expr in enumerate(expressions.values())}
    by_index = OrderStatistics(
        Series(series_sets[0].rows, {"number": "int"}, indexed)
    ).summaries()
    summaries = {
        list(expressions)[index]: summary for (index,), summary in by_index.items()
    }
    return [_build_summary_table(series, summaries) for series in series_sets]
