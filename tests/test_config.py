"""Tests for run configuration defaults and validation."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from lakesmelt import ConfigError, RunConfig
from lakesmelt.config import parse_keys
from lakesmelt.runs import Run


def test_only_source_path_is_required():
    config = RunConfig("/lake/sales//")
    assert (config.source_format, config.discovery_engine, config.write_mode) == (
        "auto",
        "auto_loader",
        "incremental",
    )
    assert (config.catalog, config.schema_prefix, config.table_name) == (
        "main",
        "medallion",
        "dataset",
    )
    assert config.primary_keys == ()
    assert config.state_root == "/lake/sales/_checkpoints"


@pytest.mark.parametrize(
    ("typed", "keys"),
    [
        (None, ()),
        ("", ()),
        (" , ", ()),
        (" Id ,, leg,", ("Id", "leg")),
        (["a b ", ""], ("a b",)),
    ],
)
def test_parse_keys_trims_whitespace_and_drops_empty_entries(typed, keys):
    assert parse_keys(typed) == keys


@pytest.mark.parametrize(
    ("parameters", "named"),
    [
        ({"source_path": ""}, "source_path"),
        ({"table_name": ""}, "table_name"),
        ({"discovery_engine": "Auto_Loader"}, "discovery_engine"),
        ({"write_mode": "append"}, "write_mode"),
        ({"max_files_per_batch": 0}, "max_files_per_batch"),
        ({"checkpoint_root": "/lake/sales/state"}, "checkpoint_root"),
        ({"checkpoint_root": "/lake/sales"}, "checkpoint_root"),
        ({"merge_silver": True, "keep_incomplete_keys": True}, "merge_silver"),
        ({"merge_silver": True, "drop_null_columns": True}, "merge_silver"),
    ],
)
def test_config_error_names_invalid_parameter(parameters, named):
    with pytest.raises(ConfigError, match=named):
        RunConfig(**{"source_path": "/lake/sales", **parameters})


@pytest.mark.parametrize(
    "root", ["/lake/sales_state", "/lake/sales/_state/a", "/elsewhere/"]
)
def test_accepts_checkpoint_root_that_is_hidden_or_outside_source(root):
    assert RunConfig("/lake/sales", checkpoint_root=root).state_root == root.rstrip("/")


def test_run_id_is_utc_start_time():
    assert Run.starting(datetime(2025, 4, 1, 6, 0, 5, 999)).id == "20250401T060005Z"
    assert (
        Run.starting(datetime(2025, 4, 1, 1, tzinfo=timezone(timedelta(hours=2)))).id
        == "20250331T230000Z"
    )
