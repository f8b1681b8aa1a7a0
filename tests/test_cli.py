"""End-to-end CLI tests covering workbook ingestion, reports, incremental updates and models."""

import json
from collections.abc import Callable

import pytest

from tests.samples import (
    SAMPLE_LINES,
    Line,
    make_message,
    write_sample_workbook,
    write_rows,
)
from tillhouse import cli
from tillhouse.schemas import FEED_SCHEMA, LINE_SCHEMA


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys) -> Callable[..., str]:
    """Return a function that runs a CLI command, checks its exit status and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: object, status: int = 0) -> str:
        assert cli.main(["--warehouse", warehouse.root.path, *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_pipeline_stages_run_as_separate_commands(run, tmp_path):
    assert (
        json.loads(run("bronze", write_sample_workbook(tmp_path / "in")))["raw_lines"]
        == 17
    )
    assert json.loads(run("silver")) == {"read": 17, "kept": 12, "removed": 5}
    assert json.loads(run("quarantine")) == {"rejected_lines": 5}
    assert json.loads(run("gold", "--run-date", "2020-02-29"))["dim_date"] == 11
    assert json.loads(run("dashboard"))["top_customers"] == 7
    assert "Champions" in run(
        "sql", "SELECT segment FROM fact_rfm_customer WHERE rfm_id = 1"
    )
    assert json.loads(run("export-segments"))["folder"].endswith("segment_lists")

    feed_dir = tmp_path / "feed"
    write_rows(
        feed_dir / "0.parquet", [make_message(1, Line(customer_id=103))], FEED_SCHEMA
    )
    assert json.loads(run("append-lines", feed_dir))["fact_order_line"] == 1
    assert json.loads(run("update-scores", feed_dir)) == {"new_sales": 1}
    assert json.loads(run("restate-months", feed_dir)) == {"rewritten": ["2024-01"]}
    assert json.loads(run("watch-feed", "winbacks", feed_dir)) == [
        {"batch": 0, "read": 1}
    ]


@pytest.mark.parametrize("model", cli.TRAINERS)
def test_models_train_and_predict_on_small_dataset(spark, run, tmp_path, model):
    write_rows(tmp_path / "lines.parquet", SAMPLE_LINES, LINE_SCHEMA)
    run("silver", "--lines", tmp_path / "lines.parquet")
    run("train", model)
    run("predict", model, "--output", tmp_path / "predicted")
    predictions = spark.read.parquet(str(tmp_path / "predicted"))
    assert predictions.dropna().count() == predictions.count() > 0


def test_predefined_query_runs_by_name(run, data_root):
    assert "no_customer" in run("query", "row_audit", data_root / "sf0.001")


def test_expected_failures_print_clear_error_messages(run):
    assert "silver.cleaned_transactions is missing" in run("gold", status=1)
    assert "no folder of workbooks" in run("refresh", "nowhere", status=1)


def test_cluster_run_requires_explicit_warehouse(run, monkeypatch, capsys):
    monkeypatch.setattr(cli, "is_single_process", lambda spark: False)
    assert cli.main(["gold"]) == 1
    assert "give --warehouse" in capsys.readouterr().err
