"""SparkSession setup for running jobs from the command line."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins outside the superstep loops rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew is measured by compressed size, which understates the row count of a single hot key.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Let Spark delete a loop's final checkpoint once its result is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Iterative jobs build many small plans, and capturing a call site for every expression adds overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, the master passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("hopweave").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
