"""Scratch locations come from the session's shared checkpoint folder."""

from pyspark.sql import SparkSession

from shelfmart.workspace import RECOMMENDED_CONF, new_workspace, shared_dir, with_recommended_conf


def test_workspaces_are_fresh_and_shared(spark):
    root = shared_dir(spark)
    a, b = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
    assert spark.sparkContext.getCheckpointDir() is not None
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")


def test_recommended_settings_apply(spark):
    session = with_recommended_conf(SparkSession.builder).getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        assert session.conf.get(key) == RECOMMENDED_CONF[key]
