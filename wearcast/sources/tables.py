"""Read and write the Parquet tables stored at ``<data_dir>/<name>.parquet``.

Schemas are declared, never inferred. NaN is converted to null when readings are loaded, so the rest
of the library only has to handle one representation of missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearcast.columns import LABEL, SENSORS, TARGET
from wearcast.sources.outputs import escape_glob, require_path, write_table

# Fields of a raw reading from the plant, before a reading_id is assigned.
READING_FIELDS = {
    "ts": "timestamp_ntz",
    "machine_id": "bigint",
    "machine_type": "string",
    "operating_mode": "string",
    **dict.fromkeys(SENSORS, "double"),
    TARGET: "int",
    "failure_type": "string",
    "estimated_repair_cost": "double",
}
READING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in READING_FIELDS.items())

SCHEMAS = {
    "readings": f"reading_id bigint, {READING_SCHEMA}",
    "holdout_readings": f"reading_id bigint, {READING_SCHEMA}",
    "export_lines": "file_name string, line_no bigint, raw_line string",
    "predict_requests": (
        "request_id bigint, sent_at timestamp_ntz, machine_id bigint, payload string"
    ),
    "batch_requests": "batch_id bigint, sent_at timestamp_ntz, payload string",
    "model_scores": f"sample_id bigint, model_name string, {TARGET} int, probability double",
    "cv_scores": f"sample_id bigint, model_name string, fold int, {TARGET} int, probability double",
    "served_features": (
        "feature string, slot bigint, fill_value double, center double, spread double, "
        "importance double"
    ),
    "served_trees": (
        "tree_id bigint, nodes array<struct<"
        "feature: string, cut: double, low_child: int, high_child: int, probability: double>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without applying any transformations."""
    path = table_path(data_dir, name)
    require_path(spark, path, f"the table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(escape_glob(path))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a literal path to be a directory; a glob also matches a single file.
    return reader.parquet(table_path(escape_glob(data_dir), f"{{{name}}}"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns.

    NaN would otherwise propagate through sums and sort above every number.
    """
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def normalize_readings(raw_df: DataFrame) -> DataFrame:
    """Convert NaN to null and rename the target column to ``label``, as the operators expect."""
    return nan_to_null(raw_df).withColumnRenamed(TARGET, LABEL)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled historical readings used for training."""
    return normalize_readings(read_table(spark, data_dir, "readings"))


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled holdout readings used for testing."""
    return normalize_readings(read_table(spark, data_dir, "holdout_readings"))


def read_score_log(
    spark: SparkSession, data_dir: str, name: str = "model_scores"
) -> DataFrame:
    """Read ``model_scores`` or ``cv_scores``, excluding rows where scoring failed."""
    scores_df = read_table(spark, data_dir, name).withColumnRenamed(TARGET, LABEL)
    return scores_df.where(F.isnotnull("probability") & ~F.isnan("probability"))


def write_score_log(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write scores to the ``model_scores`` or ``cv_scores`` table used by evaluation jobs.

    Returns the table read back with ``read_score_log``.
    """
    columns = StructType.fromDDL(SCHEMAS[name]).names
    write_table(
        df.withColumnRenamed(LABEL, TARGET).select(columns), table_path(folder, name)
    )
    return read_score_log(df.sparkSession, folder, name)
