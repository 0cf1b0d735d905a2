import json

import pytest

from closebell import cli
from tests.support import make_api_record, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_pull_output_passes_validation(tmp_path, monkeypatch, log):
    body = json.dumps(
        {
            "data": [
                make_api_record("2025-01-03T00:00:00+0000"),
                make_api_record("2025-01-02"),
            ]
        }
    )
    monkeypatch.setattr(cli, "HttpTransport", lambda url: lambda params: (200, body))
    common_args = ["--symbols", "AAA", "--workdir", str(tmp_path)]
    cli.main(["pull", "--service-url", "https://prices.invalid", *common_args])
    assert len(collect_sorted_tuples(tmp_path / "data/raw/eod_data.parquet")) == 2
    cli.main(["validate", *common_args])
    assert "18 of 18 rules passed: all passed" in log()


def test_run_passes_parameters_to_entry_point(odd_dir, capsys):
    cli.main(["run", "bars_for_symbols", odd_dir, 'symbols=["CCC"]', "--show", "3"])
    assert capsys.readouterr().out.count("CCC") == 3


def test_run_accepts_single_symbol_and_writes_to_validate_input_path(
    odd_dir, tmp_path, log
):
    common_args = ["--workdir", str(tmp_path)]
    cli.main(["run", "pull_symbols_job", odd_dir, "symbols=BZLQ", *common_args])
    assert set(
        collect_sorted_tuples(tmp_path / "data/raw/eod_data.parquet", "symbol")
    ) == {("BZLQ",)}
    cli.main(["validate", *common_args])
    assert "of 18 rules passed" in log()


def test_every_entry_point_has_docstring():
    assert all(entry_point.__doc__ for entry_point in cli.get_entry_points().values())
