"""Tests for the shared scratch directory and table materialization."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from sparkmine.workspace import measure, new_scratch_path, get_shared_dir

SCHEMA = "key string, value bigint"


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the shared directory."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "run"
    ).startswith("hdfs:///shared/run-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master, None))


def test_local_session_creates_default_shared_dir():
    assert Path(get_shared_dir(make_stub_session("local[2]", None))).is_dir()


def test_measure_handles_empty_input(spark):
    materialized_df, metrics = measure(
        spark.range(5).filter("id < 0"), rows=count("*"), top=F.max("id")
    )
    assert (materialized_df.collect(), metrics) == ([], {"rows": 0, "top": None})
