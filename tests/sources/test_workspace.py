from unittest.mock import Mock

import pytest

from fleetwake.sources.workspace import materialize, get_checkpoint_dir


def mock_cluster_session(conf):
    spark = Mock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs://host/shared/"})
    assert get_checkpoint_dir(spark) == "hdfs://host/shared"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert df.count() == 3
    assert all(checkpoint_dir in file for file in df.inputFiles())
