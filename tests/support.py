"""Helpers for comparing results and computing expected values without Spark."""

from __future__ import annotations

import io
import json
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from wearcast.models.settings import TrainingSettings
from wearcast.models.training_set import TrainingSet

# Small models for job integration tests. Model quality is tested with production settings.
FAST_TRAINING_SETTINGS = TrainingSettings(
    forest_trees=6,
    forest_depth=5,
    boosting_trees=4,
    network_layers=(64,),
    network_passes=20,
)


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def stack_vectors(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist())


def source(data_dir: str, table_name: str = "readings") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_json(path: Path):
    return json.loads(path.read_text())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def assert_proportion_close(samples: pd.Series, expected_proportion: float) -> None:
    """Assert that the proportion of true values is within five standard errors of the expected value."""
    standard_error = math.sqrt(
        expected_proportion * (1 - expected_proportion) / len(samples)
    )
    assert abs(samples.mean() - expected_proportion) <= 5 * standard_error


def pairwise_auc(scores: pd.DataFrame) -> float:
    positives, negatives = (
        scores.probability[scores.label == label].to_numpy() for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives) + 1).mean() / 2)


def f1_score(label, probability) -> float:
    y_pred = np.asarray(probability) >= 0.5
    return (
        2
        * (y_pred & (np.asarray(label) == 1)).sum()
        / max(y_pred.sum() + np.sum(label), 1)
    )


def expected_metrics(scores: pd.DataFrame) -> dict[str, float]:
    """Compute the expected classification metrics at a decision threshold of 0.5."""
    y_pred = scores.probability >= 0.5
    y_true = scores.label == 1
    tp = int((y_pred & y_true).sum())
    return {
        "n_failing": int(y_true.sum()),
        "tp": tp,
        "fp": int(y_pred.sum()) - tp,
        "precision": tp / max(y_pred.sum(), 1),
        "recall": tp / max(y_true.sum(), 1),
        "f1": f1_score(scores.label, scores.probability),
        "roc_auc": pairwise_auc(scores),
    }


def assert_metrics_match(
    reported: pd.DataFrame, scores: pd.DataFrame, *keys: str
) -> None:
    """Assert that the reported metrics match those computed from ``scores`` grouped by ``keys``."""
    groups = dict(iter(scores.groupby(list(keys), observed=True)))
    assert len(reported) == len(groups)
    for row in reported.to_dict("records"):
        expected = expected_metrics(groups[tuple(row[key] for key in keys)])
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def modification_times(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def brute_force_neighbours(
    ids: np.ndarray, points: np.ndarray, k: int = 5
) -> pd.DataFrame:
    rows = []
    for query_id, point in zip(ids, points):
        distance = np.sqrt(np.square(points - point).sum(axis=1))
        order = np.lexsort((ids, distance))
        nearest = order[ids[order] != query_id][:k]
        rows += [
            (query_id, rank, ids[i], distance[i])
            for rank, i in enumerate(nearest, start=1)
        ]
    return pd.DataFrame(
        rows, columns=["reading_id", "neighbour_rank", "neighbour_id", "distance"]
    )


def make_circle_dataset(spark: SparkSession, n_rows: int) -> TrainingSet:
    """Generate grid points labelled positive outside a circle, with two extra uninformative features."""
    x, y = (f"pmod(xxhash64(id, {n}), 25) / 8D - 1.5" for n in (1, 2))
    points_df = spark.range(0, n_rows, 1, 2).selectExpr(
        "id AS reading_id",
        "0 AS draw",
        f"int(hypot({x} - 0.1, {y} + 0.2) > 1.2) AS label",
        f"array({x}, {y}, id % 2, 1) AS features",
    )
    return TrainingSet.from_stored(points_df, ["x", "y", "odd", "constant"], seed=1)
