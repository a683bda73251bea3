"""Size-checked lookup joins and the choice of work folder."""

from types import SimpleNamespace

import pytest

from workforce.operators.joins import join_lookup
from workforce.workspace import work_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_only_within_its_bound(spark):
    big = spark.range(2000).selectExpr("id % 7 AS k", "id")
    small = spark.range(5).selectExpr("id AS k", "id * 10 AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = join_lookup(big, small, "k")
        beyond = join_lookup(big, small, "k", max_broadcast_rows=4)
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert sorted(map(tuple, within.collect())) == sorted(map(tuple, beyond.collect()))
        known = join_lookup(big, small, "k", max_broadcast_rows=4, rows_at_most=3)
        assert "BroadcastHashJoin" in _plan(known)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cluster_session_needs_a_shared_checkpoint_folder():
    conf = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(getConf=lambda: conf, getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(SimpleNamespace(sparkContext=context))


def test_configured_checkpoint_folder_is_used():
    conf = SimpleNamespace(get=lambda key, default=None: "s3a://shared/checkpoints/" if key == "spark.checkpoint.dir" else default)
    context = SimpleNamespace(getConf=lambda: conf, getCheckpointDir=lambda: None, master="yarn")
    assert work_root(SimpleNamespace(sparkContext=context)) == "s3a://shared/checkpoints"
