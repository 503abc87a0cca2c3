from types import SimpleNamespace

import pytest

from panewright.storage import StagingFolder, SharedPath, load_or_build, get_shared_root
from tests.support import create_df, to_sorted_rows


def stub_session(master: str, spark_conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession, since tests cannot start a real cluster."""
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda directory: None,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=spark_conf)


def test_shared_root_uses_configured_checkpoint_dir():
    session = stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert get_shared_root(session).uri == "hdfs:///scratch"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(stub_session(master, {}))


def test_staging_publish_does_not_overwrite_existing_path(spark, tmp_path):
    root_dir = SharedPath(spark, str(tmp_path))
    (tmp_path / "taken").write_text("first")
    staging = StagingFolder(root_dir)
    staging.path.write_line("second")
    with pytest.raises(OSError):
        staging.publish(root_dir / "taken")
    staging.discard()
    assert root_dir.names() == ["taken"]
    assert (root_dir / "taken").read_line() == "first"


def test_load_or_build_reuses_existing_table(spark, tmp_path):
    path = SharedPath(spark, tmp_path.as_uri()) / "model"
    assert to_sorted_rows(
        load_or_build(path, lambda: create_df(spark, [(1,)], "n bigint"))
    ) == [(1,)]
    assert to_sorted_rows(
        load_or_build(path, lambda: create_df(spark, [(2,)], "n bigint"))
    ) == [(1,)]
