"""Tests for shared scratch storage and job-scoped session settings."""

from __future__ import annotations

import pytest

from lakesmelt import ConfigError
from lakesmelt.session import (
    fork_session,
    materialize,
    use_default_settings,
    new_scratch_folder,
    get_shared_folder,
)

CONFIG_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    """Return a session whose checkpoint directory setting is empty and can be changed at runtime."""
    session = fork_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    )
    session.conf.set("spark.checkpoint.dir", "")
    return session


def test_scratch_folder_uses_configured_checkpoint_dir(spark, session, tmp_path):
    get_shared_folder(spark)
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    assert new_scratch_folder(session, "label").startswith(
        f"{tmp_path}/lakesmelt/label_"
    )


def test_cluster_does_not_fall_back_to_local_folder(session, monkeypatch):
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ConfigError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(session)


def test_materialize_truncates_lineage(spark, dataset):
    source_file = dataset.land("a.txt", "ab\n")
    materialized = materialize(spark.read.text(dataset.path))
    source_file.unlink()
    assert (materialized.rows.first().value, materialized.size_bytes) == (
        "ab",
        len('{"value":"ab"}'),
    )


def test_default_settings_preserve_existing_values_and_reset_on_exit(spark):
    with use_default_settings(spark, {CONFIG_KEY: 1}):
        with use_default_settings(spark, {CONFIG_KEY: 2}):
            assert spark.conf.get(CONFIG_KEY) == "1"
        assert fork_session(spark).conf.get(CONFIG_KEY) == "1"
    assert spark.conf.get(CONFIG_KEY, None) is None
