import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from showtally.settings import overridden
from showtally.sources.folders import Folder
from showtally.workspace import (
    materialize,
    release_driver_resources,
    unique_run_folder,
    get_checkpoint_folder,
)


def session(master: str, checkpoint_dir: str | None) -> Mock:
    mock_spark = Mock()
    mock_spark.conf.get.return_value = checkpoint_dir
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    return mock_spark


def test_uses_configured_checkpoint_dir():
    cluster_spark = session("yarn", "hdfs:///shared/")
    assert get_checkpoint_folder(cluster_spark) == "hdfs:///shared"
    assert unique_run_folder(cluster_spark, "job").startswith("hdfs:///shared/job-")
    assert unique_run_folder(cluster_spark, "job") != unique_run_folder(
        cluster_spark, "job"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session(master, None))


def test_local_session_sets_default_checkpoint_dir():
    local_spark = session("local[2]", None)
    checkpoint_dir = get_checkpoint_folder(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_cleans_up_only_unreferenced_checkpoints(spark):
    retained_df = materialize(spark.range(5))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    temp_df = materialize(spark.range(7))
    [temp_checkpoint] = set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    del temp_df
    # Spark removes checkpoints asynchronously, so poll until the deadline.
    deadline = time.monotonic() + 30
    while temp_checkpoint.exists() and time.monotonic() < deadline:
        release_driver_resources(spark)
        time.sleep(0.5)
    assert not temp_checkpoint.exists() and retained_df.count() == 5


def test_returns_latest_note_after_each_write(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.note("count") is None
    for number in range(12):
        folder.add_note("count", {"number": number})
        assert folder.note("count") == {"number": number}


def test_failed_write_does_not_change_current_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with folder.new_version("model") as committed_version:
        pass
    with pytest.raises(ZeroDivisionError), folder.new_version("model"):
        raise ZeroDivisionError
    assert folder.current_version("model") == committed_version


def test_restores_overridden_settings_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.showtally.unset": "1"}
    with pytest.raises(ZeroDivisionError), overridden(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
