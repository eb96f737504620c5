"""Multiple numeric series over one DataFrame, aggregated in shared scans.

A series is a column expression that is null where it has no value, e.g. a sensor, or a sensor
restricted to failing rows. During scans a series is identified by its integer index, a much
cheaper grouping and join key than its name. Names are joined back from small statistics tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.columns import LABEL, SENSORS
from wearcast.runtime import create_local_dataframe

SeriesKey = tuple


@dataclass(frozen=True)
class Series:
    """A fixed list of series over ``rows``. ``key_types`` maps key columns to their SQL types."""

    rows: DataFrame
    key_types: Mapping[str, str]
    expressions: Mapping[SeriesKey, Column]

    def only(self, keys: Iterable[SeriesKey]) -> Series:
        """Select and reindex a subset of the series. Unused columns are pruned from the scan."""
        return replace(self, expressions={key: self.expressions[key] for key in keys})

    def values(self, *id_cols: str) -> DataFrame:
        """Return one row per non-null value: ``id_cols``, the ``series`` index and ``value``."""
        exploded = F.posexplode(F.array(*self.expressions.values())).alias(
            "series", "value"
        )
        return self.rows.select(*id_cols, exploded).where("value IS NOT NULL")

    def table(
        self, stats: Iterable[tuple[SeriesKey, Sequence]], schema: str
    ) -> DataFrame:
        """Build a broadcast lookup table of ``series`` index, key and ``stats`` in ``schema``.

        Callers pass a fixed number of rows per series, so its size does not depend on the data.
        """
        index_by_key = {key: index for index, key in enumerate(self.expressions)}
        key_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in self.key_types.items()
        )
        rows = [(index_by_key[key], *key, *values) for key, values in stats]
        table = create_local_dataframe(
            self.rows.sparkSession, rows, f"series int, {key_schema}, {schema}"
        )
        return F.broadcast(table)


def by_sensor(df: DataFrame, sensors: Sequence[str] = SENSORS) -> Series:
    """Create one series per sensor column."""
    return Series(
        df, {"sensor": "string"}, {(sensor,): F.col(sensor) for sensor in sensors}
    )


def by_sensor_and_class(
    labelled: DataFrame, sensors: Sequence[str] = SENSORS
) -> Series:
    """Create two series per sensor column: one for healthy rows and one for failing rows."""
    expressions = {
        (sensor, label): F.expr(f"if({LABEL} = {label}, `{sensor}`, NULL)")
        for sensor in sensors
        for label in (0, 1)
    }
    return Series(labelled, {"sensor": "string", LABEL: "int"}, expressions)


def unpivot_values(
    df: DataFrame, columns: Sequence[str], *id_cols: str, name: str
) -> DataFrame:
    """Unpivot ``columns`` to long format (``id_cols``, ``name``, ``value``), dropping nulls."""
    return df.unpivot(list(id_cols), list(columns), name, "value").where(
        "value IS NOT NULL"
    )
