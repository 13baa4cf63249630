"""Tests for the common job interface and the CLI."""

import inspect

import pyarrow.parquet as pq
import pytest

from hoopworth import cli
from hoopworth.catalog import JOBS


def test_jobs_require_only_spark_and_data_dir():
    for job in JOBS.values():
        required_params = [
            name
            for name, parameter in inspect.signature(job).parameters.items()
            if parameter.default is parameter.empty
        ]
        assert required_params == ["spark", "data_dir"] and job.__doc__


def test_cli_passes_options_and_writes_output(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_dir = tmp_path / "result"
    warehouse_dir = tmp_path / "warehouse"
    cli.main(
        [
            "ingest_box_stats",
            "--data-dir",
            odd_dir,
            "--warehouse-dir",
            str(warehouse_dir),
            "--modes",
            "per_100",
            "--output",
            str(output_dir),
        ]
    )
    assert set(pq.read_table(output_dir)["mode"].to_pylist()) == {"per_100"}
    assert (warehouse_dir / "box_stats").is_dir()
