"""Spark session creation and the configuration that the library relies on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing the parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # One headline can account for a third of all rows, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is CPU-intensive per byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Exports arrive as thousands of small files, and the default packs only 32 files per task.
    "spark.sql.files.openCostInBytes": "512k",
    # Parquet keeps statistics for this encoding, which lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With isolation enabled, every stream starts its own Python workers and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A search has too many codegen stages for the default 100-entry cache to retain between batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_EXCLUDED_RULES = "spark.sql.optimizer.excludedRules"
# This rule copies an explode's input expression into a filter, so text preprocessing runs twice.
_INFER_FILTERS_RULE = "org.apache.spark.sql.catalyst.optimizer.InferFiltersFromGenerate"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime settings to a session without overriding explicitly set values."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    excluded_rules = spark.conf.get(_EXCLUDED_RULES, None) or ""
    if _INFER_FILTERS_RULE not in excluded_rules:
        spark.conf.set(
            _EXCLUDED_RULES, f"{excluded_rules},{_INFER_FILTERS_RULE}".lstrip(",")
        )
    return spark


def build_session(
    app_name: str = "newsvet",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
