"""SparkSession configuration for the library's jobs. These options affect performance only, never results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join partition is worth an extra shuffle when one market dominates.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many stages and streams repeat theirs every micro-batch, so enlarge the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stages are short in local mode, so minimize per-stage overhead and use every core.
LOCAL_OPTIONS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession on the cluster configured through spark-submit."""
    return (
        SparkSession.builder.appName("panelcast")
        .config(map={**SESSION_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "4g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in local mode."""
    resource_options = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -XX:MetaspaceSize=512m -Xms{memory}",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_OPTIONS, **resource_options, **(options or {})})
