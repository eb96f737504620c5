"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators.quantiles import OrderStatistics
from wearcast.operators.series import Series, SeriesKey, by_sensor

Ranges = Mapping[SeriesKey, Sequence[float | None]]


def _compute_ranges(series: Series) -> Ranges:
    min_max = (
        F.array(F.min(value), F.max(value)) for value in series.expressions.values()
    )
    return dict(zip(series.expressions, series.rows.agg(F.array(*min_max)).first()[0]))


def _compute_bin_specs(
    series: Series, bins: int | Mapping[SeriesKey, int], ranges: Ranges
) -> DataFrame:
    """Return ``lo``, ``bin_width`` and ``n_bins`` for each non-empty series."""
    bin_specs = []
    for key, (low, high) in ranges.items():
        if low is None:
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        n_bins = bins if isinstance(bins, int) else bins[key]
        bin_specs.append((key, (low, (high - low) / n_bins, n_bins)))
    return series.table(bin_specs, "lo double, bin_width double, n_bins int")


def histogram(
    series: Series, bins: int | Mapping[SeriesKey, int], ranges: Ranges | None = None
) -> DataFrame:
    """Bin each series between its min and max. Pass ``ranges`` to avoid scanning for them.

    Returns the key, ``bin``, ``bin_start``, ``bin_width``, ``n`` and ``density``, including empty
    bins. The last bin includes its upper edge, and a constant series gets a range of width 1.
    """
    bin_specs = _compute_bin_specs(
        series, bins, _compute_ranges(series) if ranges is None else ranges
    )
    bin_expr = "int(least(floor(try_divide(value - lo, bin_width)), n_bins - 1)) AS bin"
    return (
        series.values()
        .join(bin_specs, "series")
        .groupBy("series", F.expr(bin_expr))
        .agg(F.count("*").alias("n"))
        .groupBy("series")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin, n))) AS counts"),
            F.sum("n").alias("size"),
        )
        .join(bin_specs, "series")
        .withColumn("bin", F.expr("explode(sequence(0, n_bins - 1))"))
        .withColumn("n", F.expr("coalesce(try_element_at(counts, bin), 0)"))
        .selectExpr(
            *series.key_types,
            "bin",
            "lo + bin * bin_width AS bin_start",
            "bin_width",
            "n",
            "try_divide(n, size * bin_width) AS density",
        )
    )


def scaling_histograms(df: DataFrame, sensors: Sequence[str], bins: int) -> DataFrame:
    """Compute sensor histograms per ``stage``: raw, and scaled (median-imputed, standardised).

    Standardisation does not change bin membership, so it is applied to the bin edges afterwards.
    """
    n_rows = df.count()
    expressions, scalings = {}, {}
    for (sensor,), summary in (
        OrderStatistics(by_sensor(df, sensors)).summaries().items()
    ):
        expressions[sensor, "raw"] = F.col(sensor)
        scalings[sensor, "raw"] = (0.0, 1.0)
        expressions[sensor, "scaled"] = F.coalesce(sensor, F.lit(summary.median))
        scalings[sensor, "scaled"] = summary.scaling_after_fill(n_rows)
    series = Series(df, {"sensor": "string", "stage": "string"}, expressions)
    return (
        histogram(series, bins)
        .join(
            series.table(scalings.items(), "center double, spread double"),
            ["sensor", "stage"],
        )
        .selectExpr(
            "sensor",
            "stage",
            "bin",
            "(bin_start - center) / spread AS bin_start",
            "bin_width / spread AS bin_width",
            "n",
            "density * spread AS density",
        )
    )
