from pathlib import Path
from types import SimpleNamespace

import pytest

from wardcast.sources.scratch import Scratch


def test_writes_to_shared_dir_and_cleans_up_only_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(shared_dir.iterdir())
    with Scratch(spark, "test") as scratch:
        df = scratch.materialize(spark.range(5))
        assert df.count() == 5
        assert all(str(shared_dir) in file for file in df.inputFiles())
    assert set(shared_dir.iterdir()) == existing_paths


def test_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(cluster_session, "test")
