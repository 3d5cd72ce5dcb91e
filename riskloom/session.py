"""Spark session setup for the CLI and tests, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM won't JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds on wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "riskloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. The library's results do not depend on them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key)) != value
    }
    for key in previous_settings:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)
