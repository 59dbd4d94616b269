"""Tests that the CLI runs each job and reports user errors clearly."""

import pytest

from shelfcast import ResultFolder, Segment, cli
from shelfcast.plans import FEATURED_SEGMENT
from shelfcast.sources.parquet import table_path

TABLES_BY_INPUT = {
    "sales": "daily_sales",
    "stores": "stores",
    "holidays": "holidays",
    "feed": "sales_feed",
}


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    def run_command(command, inputs=""):
        input_args = [
            f"--{name}={table_path(sample_dir, TABLES_BY_INPUT[name])}"
            for name in inputs.split()
        ]
        format_args = ["--format=parquet"] if inputs else []
        return cli.main(
            [*command.split(), *input_args, *format_args, f"--output={tmp_path}"]
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "inputs", "table"),
    [
        ("validate", "sales stores holidays", "negative_sales"),
        ("clean --grain week", "sales stores holidays", "clean_by_week"),
        ("dashboard", "sales stores", "choices"),
        ("forecast --store 1 --horizon 3 --method ARIMA", "sales", "comparison"),
        ("diagnose --store 1 --method Prophet", "sales", "residual_summary"),
        ("refresh", "sales feed", "current_forecasts"),
        ("stream store-ranking", "feed stores", "top_stores"),
    ],
)
def test_job_writes_output_table(spark, run, tmp_path, capsys, command, inputs, table):
    assert run(command, inputs) == 0
    assert not ResultFolder(spark, str(tmp_path)).read(table).isEmpty()
    capsys.readouterr()
    assert run(f"show {table} --rows 1") == 0
    assert len(capsys.readouterr().out.splitlines()) == 3


@pytest.mark.parametrize(
    ("options", "segment"),
    [
        ("", FEATURED_SEGMENT),
        (
            "--city A --city B --date-to 2017-01-31",
            Segment(["A", "B"], date_to="2017-01-31"),
        ),
    ],
)
def test_filter_options_override_featured_segment(run, monkeypatch, options, segment):
    calls = []
    monkeypatch.setattr(
        cli, "run_workflow", lambda *_, **kwargs: calls.append(kwargs["segment"])
    )
    run(f"workflow {options}", "sales stores holidays")
    assert calls == [segment]


@pytest.mark.parametrize(("option", "allowed"), [("", True), ("--no-multiline", False)])
def test_multiline_fields_are_allowed_unless_disabled(
    run, monkeypatch, option, allowed
):
    calls = []
    monkeypatch.setattr(
        cli, "run_workflow", lambda *_, **kwargs: calls.append(kwargs["multiline"])
    )
    run(f"workflow {option}", "sales stores holidays")
    assert calls == [allowed]


@pytest.mark.parametrize(
    ("command", "inputs", "message"),
    [
        ("stream store-ranking", "feed", "needs --stores"),
        ("forecast --sales /no/such/file.csv", "", "sales input not found"),
        ("forecast --horizon 0", "sales", "horizon must be at least 1"),
        ("show absent", "", "holds no table"),
    ],
)
def test_invalid_usage_exits_with_error_message(run, capsys, command, inputs, message):
    assert run(command, inputs) == 1
    assert message in capsys.readouterr().err
