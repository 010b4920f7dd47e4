"""Test that the recommended Spark settings do not override existing configuration."""

from kithdex.session import build_session


def test_build_session_preserves_existing_config(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    spark.conf.set(key, "false")
    assert build_session().conf.get(key) == "false"
    spark.conf.unset(key)
    assert build_session().conf.get(key) == "true"
