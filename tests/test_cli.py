"""Tests for CLI output and exit codes."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakesmelt import cli


@pytest.fixture
def call(spark, capsys):
    """Provide a CLI runner that returns the exit code and parsed JSON output, or stderr if stdout is empty."""

    def run_cli(*args: str):
        exit_code = cli.main(args)
        captured = capsys.readouterr()
        return exit_code, json.loads(captured.out) if captured.out else captured.err

    return run_cli


@pytest.fixture
def target(dataset) -> list[str]:
    return [
        f"--{name.replace('_', '-')}={value}" for name, value in dataset.target.items()
    ]


def test_run_forwards_options(call, dataset, target):
    dataset.land("a.csv", "id,zip\n1,007\n1,008\n")
    options = (
        "--primary-keys=id",
        "--column-type=zip=string",
        "--mart=lakesmelt.operators.gold:quantile_summary",
    )
    exit_code, result = call(
        "run", dataset.path, "--discovery-engine=plain_read", *options, *target
    )
    assert (
        exit_code,
        result["record"]["files_found"],
        result["summary"]["silver_rows"],
    ) == (0, 1, 1)
    assert (dataset.silver.first().zip, dataset.gold.first().p50) == ("008", 1.0)


def test_run_accepts_saved_discovery_record(call, dataset, target):
    dataset.land("a.csv", "id\n1\n")
    exit_code, record = call("discover", dataset.path)
    record_path = dataset.root / "discovery.json"
    record_path.write_text(json.dumps(record))
    assert exit_code == 0
    assert (
        call("run", f"--discovery-json={record_path}", *target)[1]["record"] == record
    )
    assert dataset.silver.count() == 1


def test_separate_processes_load_each_file_once_without_metastore(dataset, target):
    submit_args = "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2"
    env = os.environ | {
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"{submit_args} --driver-java-options -XX:TieredStopAtLevel=1 pyspark-shell",
    }
    command = [
        sys.executable,
        "-m",
        "lakesmelt",
        "run",
        dataset.path,
        "--primary-keys=id",
        "--merge-silver",
        *target,
    ]

    def run_in_subprocess() -> dict:
        result = subprocess.run(
            command,
            cwd=dataset.root,
            env=env,
            capture_output=True,
            timeout=600,
            check=True,
        )
        return json.loads(result.stdout)["summary"]

    archived_file = dataset.land("a.json", '{"id": 1}\n{"id": 2}\n')
    dataset.land("b.json", '{"id": 3}\n')
    assert run_in_subprocess()["silver_rows"] == 3
    archived_file.unlink()
    dataset.land("c.json", '{"id": 3}\n{"id": 4}\n')
    summary = run_in_subprocess()
    assert summary["silver_rows"] == 4
    bronze_dir = Path(dataset.target["storage_root"], dataset.tables.bronze.schema)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in bronze_dir.glob("dataset/*/*/*.parquet")
        )
        == 5
    )
    assert (
        len(
            json.loads(
                (
                    bronze_dir / f"_runs/dataset/{summary['run_id']}/merge.json"
                ).read_text()
            )["read"]
        )
        == 1
    )


def test_rejects_empty_folder(call, dataset, target):
    assert call("discover", dataset.path)[0] == cli.EXIT_REJECTED
    assert call("run", dataset.path, *target) == (
        cli.EXIT_REJECTED,
        f"lakesmelt: no files to load under {dataset.path}\n",
    )
    assert (
        call("run", f"--discovery-json={dataset.path}/absent.json")[0]
        == cli.EXIT_REJECTED
    )


def test_trial_exit_code_reflects_check_results(call, dataset):
    dataset.land("a.csv", "id\n1\n")
    assert call("trial", dataset.path, "--expect=id")[0] == 0
    assert call("trial", dataset.path, "--expect=id,name")[0] == cli.EXIT_CHECKS_FAILED


def test_listed_job_can_be_run(spark, call, sample_lake, tmp_path):
    _, jobs = call("jobs")
    assert "gold.accounts_row_count" in jobs
    assert "silver.build_silver" not in jobs
    exit_code, result = call(
        "job", "gold.accounts_row_count", sample_lake, str(tmp_path / "result")
    )
    assert (exit_code, spark.read.parquet(result["output"]).count()) == (0, 1)
