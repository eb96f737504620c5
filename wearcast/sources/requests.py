"""Parse the strict JSON payloads of scoring requests into typed, validated machine records.

Every field is read as a string, so a type mismatch affects only that field. This would make the
string "5" indistinguishable from the number 5, and an object from a string containing one.
To tell them apart, each string literal in a payload is prefixed with a marker before parsing.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.columns import MACHINE_TYPES, OPERATING_MODES
from wearcast.functions.common import (
    DECIMAL_NUMBER,
    with_pushdown_barrier,
    with_codegen_split,
    matches_fully,
)
from wearcast.runtime import ensure_min_parallelism


class SensorRange(NamedTuple):
    """Inclusive range of valid values for a sensor field in a request."""

    low: float
    high: float
    required: bool = True


# Validation rules for scoring service inputs.
SENSOR_RANGES = {
    "vibration_rms": SensorRange(0, 15),
    "temperature_motor": SensorRange(20, 120),
    "current_phase_avg": SensorRange(0, 50, required=False),
    "pressure_level": SensorRange(0, 100, required=False),
    "rpm": SensorRange(0, 5000, required=False),
    "hours_since_maintenance": SensorRange(0, 10000),
    "ambient_temp": SensorRange(-20, 60),
    "rul_hours": SensorRange(0, 500),
}
ALLOWED_VALUES = {"machine_type": MACHINE_TYPES, "operating_mode": OPERATING_MODES}
RECORD_FIELDS = (*SENSOR_RANGES, *ALLOWED_VALUES)

MALFORMED_PAYLOAD_ERROR = "payload:malformed"

_STRING_MARKER = "~"
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# The parser returns a number that overflows a double as "Infinity", without the string marker.
_NUMBER_PATTERN = rf'{_STRING_MARKER}?{DECIMAL_NUMBER}|"?-?Infinity"?'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _build_string_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"`{_STRING_MARKER}{name}` string" for name in fields)


def _parse_payload(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``fields`` from ``payload`` into an ``object`` struct column.

    The struct is null unless the payload is exactly one strict JSON object. Spark stops parsing
    after the first JSON value, so to detect trailing text the payload is wrapped in an array and
    followed by a sentinel. The sentinel's key has no string marker, so a payload cannot forge it.
    """
    marked_payload = F.regexp_replace(
        "payload", _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1'
    )
    envelope = F.concat(F.lit('{"items":['), marked_payload, F.lit(',{"end":true}]}'))
    schema = f"items array<struct<end boolean, {_build_string_schema(fields)}>>, corrupt string"
    is_well_formed = "parsed.corrupt IS NULL AND get(parsed.items, 1).end"
    return (
        df.withColumn(
            "parsed",
            with_pushdown_barrier(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn(
            "object", F.expr(f"if({is_well_formed}, get(parsed.items, 0), NULL)")
        )
        .drop("parsed")
    )


def _validate_field(name: str, raw_col: Column, typed_col: Column) -> Column:
    """Return the validation error code for a field, or null if it is valid."""
    if name in ALLOWED_VALUES:
        is_known = F.coalesce(typed_col.isin(*ALLOWED_VALUES[name]), F.lit(False))
        return F.when(raw_col.isNull(), f"{name}:missing").when(
            ~is_known, f"{name}:unknown_value"
        )
    rule = SENSOR_RANGES[name]
    return (
        F.when(raw_col.isNull(), f"{name}:missing" if rule.required else None)
        .when(typed_col.isNull(), f"{name}:not_number")
        .when(~typed_col.between(rule.low, rule.high), f"{name}:out_of_range")
    )


def _extract_and_validate_record(df: DataFrame) -> DataFrame:
    """Replace ``object`` with the typed ``RECORD_FIELDS`` columns and a sorted ``errors`` array."""
    raw_cols = {name: F.col("object")[_STRING_MARKER + name] for name in RECORD_FIELDS}

    def cast_field(name: str, raw_col: Column) -> Column:
        if name in ALLOWED_VALUES:
            return F.when(
                raw_col.startswith(_STRING_MARKER), F.substr(raw_col, F.lit(2))
            )
        return F.when(
            matches_fully(raw_col, _NUMBER_PATTERN),
            F.btrim(raw_col, F.lit(f'{_STRING_MARKER}"')).try_cast("double"),
        )

    record = F.struct(
        *(cast_field(name, raw_col).alias(name) for name, raw_col in raw_cols.items())
    )
    field_errors = (
        _validate_field(name, raw_cols[name], F.col(f"record.{name}"))
        for name in sorted(raw_cols)
    )
    # concat_ws followed by split drops nulls like array_compact, but supports codegen.
    error_array = F.array_remove(F.split(F.concat_ws(",", *field_errors), ","), "")
    errors = F.when(F.isnull("object"), F.lit([MALFORMED_PAYLOAD_ERROR])).otherwise(
        error_array
    )
    passthrough_cols = df.drop("object").columns
    typed_df = df.withColumn("record", with_pushdown_barrier(record))
    return typed_df.select(
        with_codegen_split(*passthrough_cols, errors.alias("errors"), "record.*")
    )


def parse_requests(raw_df: DataFrame, *, keep_retries: bool = False) -> DataFrame:
    """Parse each single-machine request into a row of record fields, ``errors`` and ``is_valid``.

    Only invalid requests retain their ``payload``. Retries are deduplicated by ``request_id``,
    which requires a shuffle; set ``keep_retries`` to skip it when duplicates are harmless.
    """
    requests_df = raw_df if keep_retries else raw_df.dropDuplicates(["request_id"])
    return (
        _extract_and_validate_record(
            _parse_payload(ensure_min_parallelism(requests_df, raw_df), RECORD_FIELDS)
        )
        .withColumn("is_valid", F.size("errors") == 0)
        .withColumn("payload", F.expr("if(is_valid, NULL, payload)"))
    )


def parse_batch_requests(raw_df: DataFrame) -> DataFrame:
    """Explode multi-machine requests into one validated row per item.

    Each row has ``item_no``, the record fields, ``errors`` and ``is_valid``. Retries are
    deduplicated by ``batch_id``. A batch with no items still yields a row with a null ``item_no``:
    valid if its array is empty, or invalid with the ``payload`` retained if it is malformed.
    """
    machines = F.col("object")[f"{_STRING_MARKER}machines"]
    elements = F.from_json(F.when(machines.startswith("["), machines), "array<string>")
    element = F.when(F.col("element").startswith("{"), F.col("element"))
    items_df = (
        _parse_payload(
            ensure_min_parallelism(raw_df.dropDuplicates(["batch_id"]), raw_df),
            ["machines"],
        )
        .withColumn("elements", with_pushdown_barrier(elements))
        .selectExpr(
            "batch_id",
            "elements",
            "elements IS NOT NULL AS is_well_formed",
            "if(elements IS NULL, payload, NULL) AS payload",
        )
        .select("*", F.posexplode_outer("elements").alias("item_no", "element"))
        .drop("elements")
        # Repartition by item to avoid skew, so a very large batch is validated across many tasks.
        .repartition("batch_id", "item_no")
        .withColumn(
            "object",
            with_pushdown_barrier(
                F.from_json(element, _build_string_schema(RECORD_FIELDS))
            ),
        )
    )
    errors = F.expr("if(is_well_formed AND item_no IS NULL, array(), errors)")
    return (
        _extract_and_validate_record(items_df)
        .withColumn("errors", errors)
        .withColumn("is_valid", F.size("errors") == 0)
        .drop("element", "is_well_formed")
    )
