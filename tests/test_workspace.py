"""Tests for the shared workspace and session helpers."""

import threading
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.settings import session_settings
from tripyard import storage, workspace
from tripyard.session import run_concurrently, clone_session


def make_stub_session(spark, master, settings):
    """Return a stub session with the given master and settings and no checkpoint directory."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=Mock()
    )
    return SimpleNamespace(
        sparkContext=context, conf=settings, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_temp_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, "yarn", {"spark.checkpoint.dir": str(tmp_path)}
    )
    assert workspace.create_temp_folder(cluster_session, "test").startswith(
        f"file:{tmp_path}/test_"
    )


def test_checkpoint_dir_is_optional_only_in_local_mode(spark):
    local_session = make_stub_session(spark, "local[2]", {})
    assert storage.exists(spark, workspace.get_shared_folder(local_session))
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session(spark, "yarn", {}))


def test_scratch_space_cleans_up_only_its_own_resources(spark):
    existing_folder = workspace.create_temp_folder(spark, "earlier")
    with workspace.scratch_space():
        folder = workspace.create_temp_folder(spark, "own")
        database = workspace.create_temp_database(spark, "own")
        database.table("numbers").replace(spark.range(3))
    assert storage.exists(spark, existing_folder)
    assert not storage.exists(spark, folder)
    assert not spark.catalog.databaseExists(database.name)


def test_temporary_folder_is_deleted_on_exception(spark):
    with pytest.raises(InterruptedError), workspace.temporary_folder(
        spark, "test"
    ) as folder:
        raise InterruptedError
    assert not storage.exists(spark, folder)


def test_write_text_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_text_atomic(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        storage.write_text_atomic(spark, f"{tmp_path}/note", "second")
    assert storage.read_text(spark, f"{tmp_path}/note") == "first"


def test_cloned_session_inherits_settings_and_isolates_overrides(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "9"})
    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (cloned_session, spark)
    ] == ["9", "2"]


def test_run_concurrently_respects_concurrency_limit(spark):
    barrier = threading.Barrier(2, timeout=30)

    def task():
        barrier.wait()
        return threading.get_ident()

    assert len(set(run_concurrently(spark, [task] * 6, at_most=2))) == 2
