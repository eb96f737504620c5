"""Feature preprocessing: impute nulls, standardise numeric features, one-hot encode categories.

Spark ML's built-in stages differ slightly: its imputer uses an approximate median and its scaler
uses the sample standard deviation. A fitted ``Preprocessor`` holds only a few parameters, and
applying it is a plain projection that works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wearcast.functions.common import array_literal
from wearcast.functions.features import engineered_features
from wearcast.operators.quantiles import OrderStatistics
from wearcast.operators.series import by_sensor
from wearcast.runtime import run_concurrently, create_local_dataframe
from wearcast.sources.outputs import read_json, write_json


def with_features(
    readings: DataFrame, *, missing_rpm_is_one: bool = False
) -> DataFrame:
    """Add the engineered features, computed from sensor values before imputation."""
    return readings.withColumns(
        engineered_features(missing_rpm_is_one=missing_rpm_is_one)
    )


class ModelInput(NamedTuple):
    """One feature vector element: ``(x - center) / spread``, with ``fill_value`` for a null x.

    ``feature`` is a numeric feature, or ``<column>_<level>`` for the 0/1 indicator of a level.
    """

    feature: str
    fill_value: float
    center: float = 0.0
    spread: float = 1.0

    def level_of(self, column: str) -> str | None:
        """Return the level of ``column`` that this input encodes, if any."""
        prefix = f"{column}_"
        return (
            self.feature.removeprefix(prefix)
            if self.feature.startswith(prefix)
            else None
        )

    def flagged_column(self) -> str | None:
        """Return the source categorical column if this input is an unscaled one-hot indicator."""
        columns = (
            column
            for column in CATEGORICAL_FEATURES
            if self.level_of(column) is not None
        )
        return next(columns, None) if (self.center, self.spread) == (0.0, 1.0) else None

    def filled(self) -> Column:
        """Return the imputed value, before scaling."""
        value = self.feature
        for column in CATEGORICAL_FEATURES:
            if (level := self.level_of(column)) is not None:
                value = (F.col(column) == level).cast("double")
        return F.coalesce(value, F.lit(self.fill_value))

    def scaled(self) -> Column:
        """Return the imputed and scaled value passed to the model."""
        if (self.center, self.spread) == (0.0, 1.0):
            return self.filled()
        return (self.filled() - self.center) / self.spread


@dataclass(frozen=True)
class Preprocessor:
    """A model's ordered inputs and their fitted parameters. Expects ``with_features`` output."""

    inputs: tuple[ModelInput, ...]

    @classmethod
    def fit(cls, train: DataFrame) -> Preprocessor:
        """Fit exact medians, post-imputation scaling parameters and category levels."""
        summaries, level_counts = run_concurrently(
            train.sparkSession,
            [
                lambda: OrderStatistics(by_sensor(train, NUMERIC_FEATURES)).summaries(),
                lambda: _collect_level_counts(train),
            ],
        )
        n_rows = level_counts[CATEGORICAL_FEATURES[0]].total()
        inputs = []
        for feature in NUMERIC_FEATURES:
            if summary := summaries.get((feature,)):
                scaling = summary.scaling_after_fill(n_rows)
                inputs.append(ModelInput(feature, summary.median, *scaling))
            else:
                inputs.append(ModelInput(feature, 0.0))
        return cls((*inputs, *_build_indicator_inputs(level_counts)))

    @classmethod
    def fit_categories(cls, train: DataFrame) -> Preprocessor:
        """Fit only the category levels, without reading numeric columns."""
        return cls(tuple(_build_indicator_inputs(_collect_level_counts(train))))

    @property
    def feature_names(self) -> list[str]:
        return [entry.feature for entry in self.inputs]

    @cached_property
    def vector(self) -> Column:
        """All inputs assembled into one ``array<double>`` column."""
        blocks = [
            (
                _one_hot_encode(column, list(entries))
                if column
                else F.array(*(e.scaled() for e in entries))
            )
            for column, entries in groupby(self.inputs, ModelInput.flagged_column)
        ]
        return F.concat(*blocks)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as ``features``."""
        return df.withColumn("features", self.vector)

    def flags(self, column: str) -> Column:
        """One-hot encode a single column as ``array<int>``; unseen values map to all zeros."""
        indicators = [
            entry for entry in self.inputs if entry.flagged_column() == column
        ]
        return _one_hot_encode(column, indicators).cast("array<int>")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per input, with its vector index as ``slot``."""
        rows = [
            (entry.feature, slot, *entry[1:]) for slot, entry in enumerate(self.inputs)
        ]
        schema = (
            "feature string, slot int, fill_value double, center double, spread double"
        )
        return create_local_dataframe(spark, rows, schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``preprocessor.json`` and ``feature_names.json`` into ``folder``."""
        inputs = [entry._asdict() for entry in self.inputs]
        write_json(spark, f"{folder}/preprocessor.json", inputs)
        write_json(spark, f"{folder}/feature_names.json", self.feature_names)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        """Load a preprocessor written by ``save``, with no loss of precision."""
        inputs = read_json(spark, f"{folder}/preprocessor.json")
        return cls(tuple(ModelInput(**entry) for entry in inputs))


def impute(df: DataFrame, train: DataFrame) -> DataFrame:
    """Fill nulls in ``df`` with the medians and modes of ``train``, without scaling or encoding."""
    mode_expr = F.expr("min_by(level, struct(-n, level))")
    modes = (
        _level_counts(train).where("level IS NOT NULL").groupBy("column").agg(mode_expr)
    )
    series = by_sensor(train, NUMERIC_FEATURES)
    medians, levels = run_concurrently(
        train.sparkSession,
        [lambda: OrderStatistics(series).quantiles([0.5]), modes.collect],
    )
    fill_values = {
        name: medians.get((name,), [0.0])[0] for name in NUMERIC_FEATURES
    } | dict(levels)
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def _one_hot_encode(column: str, indicators: Sequence[ModelInput]) -> Column:
    """One-hot encode a column with a single lookup, regardless of its cardinality.

    The level's index selects a slice of a constant zero array with a 1 in the middle. The query
    plan therefore holds only a few literals per level, comparable in size to one output row.
    """
    n_levels = len(indicators)
    levels = array_literal((entry.level_of(column) for entry in indicators), "string")
    template = array_literal([0] * n_levels + [1] + [0] * n_levels, "double")
    start = n_levels + 2 - F.array_position(levels, F.col(column)).cast("int")
    null_encoding = array_literal((entry.fill_value for entry in indicators), "double")
    return F.coalesce(F.slice(template, start, n_levels), null_encoding)


def _level_counts(df: DataFrame) -> DataFrame:
    unpivoted = df.unpivot([], list(CATEGORICAL_FEATURES), "column", "level")
    return unpivoted.groupBy("column", "level").agg(F.count("*").alias("n"))


def _collect_level_counts(df: DataFrame) -> dict[str, Counter]:
    """Collect row counts per level of each categorical feature, including nulls.

    The result is small: about one count per feature vector element.
    """
    counts = {column: Counter() for column in CATEGORICAL_FEATURES}
    for column, level, n in _level_counts(df).collect():
        counts[column][level] = n
    return counts


def _build_indicator_inputs(level_counts: dict[str, Counter]) -> Iterator[ModelInput]:
    """Yield one input per level in code-point order. Nulls map to the mode (the first if tied)."""
    for column, counts in level_counts.items():
        levels = sorted(level for level in counts if level is not None)
        mode = max(levels, key=counts.get, default=None)
        for level in levels:
            yield ModelInput(f"{column}_{level}", float(level == mode))
