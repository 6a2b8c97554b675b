"""Shared storage that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = _create_temp_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_run_path(spark: SparkSession) -> str:
    """Generate a unique run path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/panelspark/run_{uuid.uuid4().hex[:16]}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating lineage and pinning its partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within a `with` block and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@cache
def _create_temp_folder() -> tempfile.TemporaryDirectory:
    """Create a local temporary directory that lasts for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="panelspark-", ignore_cleanup_errors=True)
