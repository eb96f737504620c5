"""Column expression helpers shared across reports."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# ASCII digits with optional sign, point and exponent. A cast alone would also accept "1d" or " 1".
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array of ``element_type`` from one JSON literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(_to_column(part) * 100.0, total)


def classify_by_thresholds(
    value: Column | str, bands: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the name of the first band whose threshold ``value`` exceeds.

    Falls back to ``default`` if no band matches or ``value`` is null.
    """
    value = _to_column(value)
    return F.coalesce(
        *(F.when(value > threshold, name) for threshold, name in bands), F.lit(default)
    )


def zero_if_constant(spread: Callable[[Column], Column], value: Column | str) -> Column:
    """Apply a variance or standard deviation aggregate, returning exactly 0 for constant values.

    Merging partial aggregates across tasks can otherwise leave a small floating-point error.
    """
    value = _to_column(value)
    return spread(value) * (F.min(value) < F.max(value)).cast("int")


def summary_row_number(*order: Column | str) -> Column:
    """Assign 1-based row numbers to a summary (one row per sensor, category or period).

    The unpartitioned window sorts all rows in a single task. For tables that grow with the data,
    use ``operators.ordering.with_rank`` instead.
    """
    return F.row_number().over(Window.orderBy(*order))


def day_of(ts: Column | str) -> Column:
    """Return the date of a plant-local timestamp."""
    return _to_column(ts).cast("date")


def month_of(ts: Column | str) -> Column:
    """Truncate a plant-local timestamp to the first day of its month."""
    return F.trunc(day_of(ts), "month")


def format_year_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Catalyst inlines a regular column's expression into every filter that references it, which would
    re-parse a string for each field checked. Filters are not pushed through a generator.
    """
    return F.explode(F.array(value))


def with_codegen_split(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a single-row generator to split the generated code.

    ``columns`` must reference the entire input row for Spark to generate a separate method. The JVM
    does not JIT-compile methods over 8,000 bytes, so a parser that casts and validates in a single
    method runs at less than half speed.
    """
    return F.inline(F.array(F.struct(*columns)))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check that all of ``text`` matches ``pattern``; unlike ``$``, reject a trailing newline."""
    return _to_column(text).rlike(rf"\A(?:{pattern})\z")
