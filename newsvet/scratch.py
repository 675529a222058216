"""Scratch space on the cluster's shared storage for intermediate results that are read more than once."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from newsvet.locations import Location

_application_folders: dict[str, Location] = {}
_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsvet-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> Location:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        shared_dir = Location(spark, _get_shared_folder(spark))
        _application_folders[app_id] = shared_dir.session_child("newsvet")
    return _application_folders[app_id]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing scope, or with the application if unscoped."""
    parent = _scope.get() or _get_application_folder(spark)
    return f"{parent.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in streaming jobs."""
    with _get_application_folder(spark).temporary_child("scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimiser
    accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
