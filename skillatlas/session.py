"""SparkSession helpers and default configuration for the library's jobs."""

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, settings: dict[str, str] | None = None):
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit.

    This helper is optional: the library works in any session and does not modify its SQL config.
    """
    builder = SparkSession.builder.appName("skillatlas")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # Reusing a session can leave context-level configs in it that cannot be set at runtime.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    return session
