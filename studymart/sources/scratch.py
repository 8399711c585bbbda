"""Intermediate tables in the cluster's shared checkpoint directory.

Data written here survives executor loss, unlike cached or locally checkpointed data.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from studymart.session import run_in_parallel
from studymart.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode defaults to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="studymart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{_scope_folder.get() or scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary directory that is deleted on exit.

    For jobs that publish their results; no DataFrame materialized inside may outlive the block.
    """
    with Folder(spark, scratch_root(spark)).temporary_child() as temp_dir:
        token = _scope_folder.set(temp_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage and gives downstream plans accurate sizes and column pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Cheaper than `materialize` for narrow rows."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(rows.sparkSession))
    return rows.checkpoint()
