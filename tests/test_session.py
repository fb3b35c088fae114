from types import SimpleNamespace

import pytest

from feedgauge import session


def make_stub_session(master, checkpoint_dir):
    """Return a minimal SparkSession stub and a list that records its setCheckpointDir calls."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_output_defaults_to_configured_checkpoint_dir():
    spark, recorded_dirs = make_stub_session("yarn", "hdfs:///shared/")
    assert session.resolve_output_dir(spark, None, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert recorded_dirs == ["hdfs:///shared/"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session(master, None)[0])


def test_local_mode_falls_back_to_temp_dir():
    spark, recorded_dirs = make_stub_session("local[2]", None)
    assert [session.get_shared_dir(spark)] == recorded_dirs


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
