"""Session helpers: where jobs keep their working tables.

Jobs that write tables (loads, cascades, workflows, streams) keep them under
the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir``. Nothing falls back to a machine-local folder.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Names the lasting store that jobs write to; see :mod:`dormetric.jobs`.
STORE_SETTING = "spark.dormetric.store"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the folder the session names."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/dormetric/{purpose}-{uuid.uuid4().hex[:12]}"


def recommended_settings(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings the jobs are designed for on a large cluster.

    Adaptive execution re-plans joins from measured sizes (broadcasting only
    what is measured small), splits skewed join partitions and coalesces small
    ones; the RocksDB state store keeps streaming de-duplication state off the
    JVM heap. Apply with ``SparkSession.builder.config(map=...)``.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return settings


# Makes Spark drop a query's shuffle files once it has ended, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return it read back: the lineage is cut and the rows are computed by a
    single job, in a form any executor can re-read after a failure."""
    return _write_and_read(df, f"{checkpoint_root(df.sparkSession)}/dormetric/materialized/{uuid.uuid4().hex}")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like :func:`materialize`, for tables that only the steps inside the block
    read: leaving it removes the folder made for them."""
    path = new_work_dir(spark, "passing")
    numbers = itertools.count()
    try:
        yield lambda df: _write_and_read(df, f"{path}/{next(numbers)}")
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
