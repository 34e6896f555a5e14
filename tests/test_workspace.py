from unittest.mock import Mock

import pytest

from ridegrid import workspace


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert workspace.get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_session(master, None))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert workspace.get_shared_folder(make_mock_session("local[2]", None)).startswith(
        str(tmp_path)
    )


def test_result_folder_is_stable_and_default_state_folder_is_unique(spark):
    def get_result_path(data_dir: str) -> str:
        return workspace.get_result_folder(spark, data_dir, None, "job")

    assert get_result_path("a") == get_result_path("a") != get_result_path("b")
    assert workspace.get_state_folder(spark, None, "job") != workspace.get_state_folder(
        spark, None, "job"
    )
    assert workspace.get_state_folder(spark, "out", "job") == "out/job"
