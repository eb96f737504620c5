"""Tests for the command-line interface."""

import pandas as pd
import pytest

from wearcast import cli
from wearcast.catalog import JOBS


@pytest.mark.parametrize(
    "name", ["class_balance", "pair_scatter_sample", "missing_value_audit"]
)
def test_help_includes_job_docstring(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert " ".join(JOBS[name].__doc__.split()) in " ".join(
        capsys.readouterr().out.split()
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_applies_options_and_saves_result(spark, wearing_data, tmp_path):
    options = ["--test-share", "0.5", "--save-result", str(tmp_path / "split")]
    assert cli.main(["stratified_split", wearing_data, *options]) == 0
    assert (pd.read_parquet(tmp_path / "split").split == "test").sum() == 600


def test_order_by_sorts_printed_rows(spark, wearing_data, capsys):
    cli.main(["fold_report", wearing_data, "--order-by", "fold", "--show", "3"])
    rows = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert [row[1].strip() for row in rows] == ["fold", "1", "2", "3"]


@pytest.mark.parametrize("name", ["model_card", "class_balance"])
def test_missing_input_exits_nonzero_with_one_line_error(spark, tmp_path, capsys, name):
    assert cli.main([name, str(tmp_path)]) == 1
    (line,) = capsys.readouterr().err.splitlines()
    assert line.startswith("wearcast: ") and "not found at" in line
