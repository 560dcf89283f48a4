"""Utilities for shared scratch space, materializing intermediate results and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyshed import paths

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temp_stage_paths: ContextVar[list[str]] = ContextVar("temporary stages")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured directory shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyshed-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/tallyshed-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss, while still allowing column pruning
    and filter pushdown downstream.
    """
    spark = df.sparkSession
    stage_path = scratch_folder(spark, label)
    _temp_stage_paths.get([]).append(stage_path)
    df.write.parquet(stage_path)
    return spark.read.schema(df.schema).parquet(stage_path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialize` created within this context."""
    stage_paths: list[str] = []
    token = _temp_stage_paths.set(stage_paths)
    try:
        yield
    finally:
        _temp_stage_paths.reset(token)
        for stage_path in stage_paths:
            paths.remove(spark, stage_path)


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a full-table shuffle in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
