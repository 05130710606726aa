"""Spark session setup, shared scratch space and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanmill.sources.filesystem import FileSystem

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

WIDE_ROW_SETTINGS = {
    # The JVM does not JIT-compile methods over 8000 bytes; Silver's fused projections are larger.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Deduplication sorts each Bronze input split, whose rows expand to 8x their on-disk size.
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Delete shuffle files as soon as a table is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build the jobs' SparkSession. Master and resources come from ``settings`` or spark-submit.

    Any other session gives the same results; these defaults only affect performance and cleanup.
    """
    options = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A long-running stream would otherwise accumulate every batch's checkpoint files.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **(settings or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    apply_default_settings(spark, WIDE_ROW_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of the context."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any ``settings`` not already set on the session and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="loanmill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/loanmill-{label}-{uuid.uuid4().hex}"
    )
    FileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint_df``, but as Parquet to prune large tables' columns."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'staged')}/rows"
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
