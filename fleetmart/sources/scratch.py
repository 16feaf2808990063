"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates the plan's lineage, survives executor loss, and gives Spark accurate size
statistics for deciding whether to broadcast it in a join.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetmart.errors import ConfigError
from fleetmart.session import is_local
from fleetmart.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise ConfigError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share.")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique checkpoint subdirectory that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/fleetmart-{uuid.uuid4().hex}"
    fs, path = filesystem.locate(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return a job's output directory: `work_dir` if given, otherwise a new scratch directory."""
    return work_dir or create_scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads it back.

    The files are kept until the enclosing `scratch_scope` exits or, without one, the application.
    """
    return _write_and_reload(rows, _new_location(rows.sparkSession))


class RollingCheckpoint:
    """A checkpoint that replaces its previous version on each write, e.g. per loop iteration.

    Only the latest version is readable. It has the same lifetime as a table from `materialize`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: str | None = None
        self._stored = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, which may depend on the previous version, then delete that version."""
        self._folder = self._folder or _new_location(self._spark)
        checkpoint_df = _write_and_reload(rows, f"{self._folder}/{self._stored}")
        if self._stored:
            fs, previous_path = filesystem.locate(
                self._spark, f"{self._folder}/{self._stored - 1}"
            )
            fs.delete(previous_path, True)
        self._stored += 1
        return checkpoint_df

    def store_result(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Checkpoint the result of `step` and delete any intermediate tables it materialized."""
        self._folder = self._folder or _new_location(self._spark)
        with scratch_scope(self._spark):
            return self.store(step(*args))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write tables materialized inside the block to a new directory, and delete it on exit."""
    scratch_dir = create_scratch_dir(spark)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = filesystem.locate(spark, scratch_dir)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


def _new_location(spark: SparkSession) -> str:
    return f"{_scope.get() or create_scratch_dir(spark)}/{uuid.uuid4().hex}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
