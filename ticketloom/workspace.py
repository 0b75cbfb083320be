"""Keeping intermediate results: on the executors, or in the cluster's shared `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sinks.folders import Folder
from ticketloom.sinks.stores import PartitionedStore

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Set this to "true" if the `file:` path is a network mount shared by all cluster nodes.
MOUNTED_SETTING = "spark.ticketloom.sharedFolderIsMounted"

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. If unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path:
        is_multi_node = not sc.master.startswith("local")
        if (
            is_multi_node
            and path.startswith("file:")
            and spark.conf.get(MOUNTED_SETTING, None) != "true"
        ):
            raise RuntimeError(
                f"{path} is on each machine's own disk, unless {MOUNTED_SETTING} says otherwise."
            )
        return path
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    path = f"{shared_folder(spark).rstrip('/')}/ticketloom/{prefix}-{uuid4().hex}"
    _scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories created inside the block through `new_folder` and `materialize`.

    Results may be backed by those directories, so write them elsewhere before the block exits.
    """
    created_paths: list[str] = []
    token = _scratch_folders.set(created_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in created_paths:
            Folder(spark, path).discard()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute `rows` once, write them to the shared directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics, so that a later join broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    path = new_folder(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_by: str, prefix: str
) -> PartitionedStore:
    """Like `materialize`, but partitioned by the low-cardinality column `partition_by` to allow partition pruning."""
    spark = rows.sparkSession
    store = PartitionedStore(
        spark, new_folder(spark, prefix), rows.schema.toDDL(), partition_by
    )
    store.append(rows, 0, rebalance=False)
    return store


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
