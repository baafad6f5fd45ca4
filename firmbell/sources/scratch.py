"""Intermediate results, stored in the cluster's shared scratch directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_owned_folders: ContextVar[list[str]] = ContextVar("owned_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without and gets a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="firmbell-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, registered for cleanup with the innermost ``own_scratch`` block, if any."""
    path = f"{get_scratch_root(spark)}/firmbell-{uuid.uuid4().hex}"
    _owned_folders.get([]).append(path)
    return path


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, even after a failure, delete only the paths that ``new_scratch_path`` allocated in this block.

    Write results elsewhere before exiting. Spark cleans up checkpoints itself once they are no longer referenced.
    """
    token = _owned_folders.set(scratch_paths := [])
    try:
        yield
    finally:
        _owned_folders.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), scratch_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory. Use for results that are read more than once."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but materialize as Parquet so that Spark knows the actual size. For use in loops.

    A checkpoint inherits its plan's size estimate. An iterative self-join squares that estimate on every
    iteration, and after about twenty iterations just computing it takes minutes.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
