"""Scratch storage for intermediate tables in the cluster's shared directory.

Materializing a DataFrame there truncates its lineage, and the data survives executor loss.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lock = threading.RLock()
_scratch_folders: dict[tuple[str, str], str] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _lock:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
            shared_dir = sc.getCheckpointDir()
        return shared_dir.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared directory so that iterative jobs can checkpoint."""
    with _lock:
        shared_dir = get_shared_dir(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(shared_dir)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    if _scratch_scope.get():
        return f"{_scratch_scope.get()}/{uuid.uuid4().hex}"
    with _lock:
        cache_key = (spark.sparkContext.applicationId, get_shared_dir(spark))
        if cache_key not in _scratch_folders:
            scratch_dir = f"{cache_key[1]}/shelfcast-scratch-{uuid.uuid4().hex}"
            make_temporary_folder(spark, scratch_dir)
            _scratch_folders[cache_key] = scratch_dir
        return f"{_scratch_folders[cache_key]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block when it exits. They must not be read afterwards."""
    scope_dir = new_scratch_path(spark)
    cleanup = make_temporary_folder(spark, scope_dir)
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        cleanup()


def new_output_location(spark: SparkSession, name: str) -> str:
    """Return a unique, persistent path in the shared directory for a job with no explicit output location."""
    return f"{get_shared_dir(spark)}/shelfcast-output/{name}-{uuid.uuid4().hex[:12]}"


def materialize(table: DataFrame, path: str | None = None) -> DataFrame:
    """Write the table as Parquet, to scratch space by default, and read it back."""
    spark = table.sparkSession
    path = path or new_scratch_path(spark)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
