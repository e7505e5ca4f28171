"""Tests for Spark session helpers and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from tests.support import override_conf
from zonetide.runtime import files, scratch
from zonetide.runtime.session import get_session, run_concurrently, clone_session


def make_stub_session(master):
    """Return a stub session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


def test_cluster_master_requires_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert [scratch.get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_local_master_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session, checkpoint_dirs = make_stub_session("local[2]")
    assert (
        [scratch.get_shared_folder(session)]
        == checkpoint_dirs
        == list(map(str, tmp_path.iterdir()))
    )


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    assert staged_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_clone_session_inherits_modifiable_conf(spark):
    get_session({"spark.executor.memory": "2g"})
    with override_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        cloned_session = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert cloned_session.conf.get("spark.sql.caseSensitive") == "true"


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
