"""Spark session setup for the CLI. Library code makes no lasting changes to the session config."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Defaults only: settings from spark-submit or the cluster take precedence.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run has several hundred distinct stages; the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Long-running streams checkpoint every batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(app_name: str = "focuslake") -> SparkSession:
    """Return the active session, or create one with the recommended settings."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # SparkConf only picks up the launcher's settings after the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(app_name)
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
