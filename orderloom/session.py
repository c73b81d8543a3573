"""SparkSession builder with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins use no hints: adaptive query execution broadcasts small tables and splits skewed partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON and text compress very well and are expensive to parse, so even a small partition justifies a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Nested schemas generate more classes than the default codegen cache holds, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for every column operation and formatting the plan after every stage slow down planning.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "orderloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the master URL comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
