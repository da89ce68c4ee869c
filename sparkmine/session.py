"""SparkSession setup shared by the CLI and the tests."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Configure the master and resources through ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("sparkmine")
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )
