"""SparkSession builder and the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse generated code; the default codegen cache of 100 classes is too small for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Row counts observed during a write arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "quadmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run on an externally created session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
