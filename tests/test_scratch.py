"""Tests for storing intermediate results and restoring session settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from starledger.session import session_settings
from starledger.sources.scratch import Staging, shared_folder, store


def make_stub_session(master, checkpoint_dir=None):
    """Return a mock session, since a running one cannot change its master or checkpoint directory."""
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = checkpoint_dir
    session.sparkContext.master = master
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared")
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))


def test_shared_folder_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(shared_folder(make_stub_session("local[8]"))).parent == tmp_path


def test_store_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in store(spark.range(3)).inputFiles()
    )


def test_staging_is_cleaned_up_on_failure(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "starledger.sources.scratch.shared_folder", lambda session: str(tmp_path)
    )
    with pytest.raises(KeyError), Staging(spark) as staging:
        staging.store(spark.range(3))
        assert list(tmp_path.rglob("*.parquet"))
        raise KeyError
    assert not list(tmp_path.rglob("*.parquet"))


def test_session_settings_restores_set_and_unset_keys(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    with session_settings(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]
