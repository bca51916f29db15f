"""SparkSession builder with default settings for these jobs.

Results do not depend on these settings; the jobs work with any Spark 4.1 session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing an expression's Python call site costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults."""
    options = {**DEFAULT_SPARK_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
