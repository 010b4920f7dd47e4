"""SparkSession factory with the recommended configuration for kithdex jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only take effect at session startup.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates hundreds of classes. Evicted ones need recompilation and another JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Values set by the cluster or ``spark-submit`` take precedence over these defaults.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE prefers a shuffled hash join to sort-merge if every partition on one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs would otherwise retain every iteration's shuffle files until a JVM GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_session(
    app_name: str = "kithdex",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. ``conf`` overrides the recommended settings.

    The library works with any session; these settings only improve performance.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
