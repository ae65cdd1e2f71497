"""Shared scratch storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millwright.session import is_local, session_settings
from millwright.sources.files import TemporaryFolder

# Once a result is materialized, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")
_is_inner_step: ContextVar[bool] = ContextVar("is_inner_step", default=False)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`, removed when the application or the enclosing scope ends."""
    folder = TemporaryFolder(spark, _shared_root(spark))
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit, so long-running jobs do not accumulate them."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    This truncates the lineage, gives later actions a stable result, and provides the optimizer with an accurate size.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    with session_settings(
        spark, SHUFFLE_CLEANUP_SETTINGS if _is_inner_step.get() else {}
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_with_scratch_cleanup(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, materialize its result, and remove its intermediate scratch folders.

    Each step's shuffle files are freed once it is materialized, so the largest step determines peak disk usage.
    """
    token = _is_inner_step.set(True)
    try:
        with scratch_scope():
            result = materialize(job())
            result_folder = _scoped_folders.get().pop()
    finally:
        _is_inner_step.reset(token)
    _scoped_folders.get([]).append(result_folder)
    return result


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
