"""Scratch space in the shared checkpoint directory, which survives executor loss and is cleaned up when the job ends.

Scratch tables and checkpoints created inside a ``scratch_scope`` are registered on creation and deleted when the scope
exits. Paths are registered in no other way, so this module only deletes paths that it allocated.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir`` and make sure that ``checkpoint()`` can use it.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matchform-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path in the shared checkpoint directory. It is excluded from scratch cleanup."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _register_scratch_path(path: str) -> str:
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return path


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate tables in the shared checkpoint directory."""
    return _register_scratch_path(new_output_dir(spark, prefix))


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to a scratch table and read them back, so they are computed once and the optimizer has size stats."""
    path = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each write in the block completes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_shuffle_cleanup(rows: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but delete the shuffle files immediately instead of waiting for garbage collection.

    The scratch table does not depend on them, so a job built from such steps only needs local disk for its largest one.
    """
    with shuffle_cleanup_scope(rows.sparkSession):
        return materialize(rows, prefix)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Return a reliable checkpoint of the DataFrame, preserving its partitioning and row order."""
    ensure_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_scratch_path(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def release_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch table before the current scope exits. Raise if the path is not registered in that scope."""
    scratch_paths = _scoped_scratch_paths.get() or []
    if path not in scratch_paths:
        raise ValueError(f"{path} was not made in the current scratch scope")
    file_system, jvm_path = hadoop_path(
        spark, scratch_paths.pop(scratch_paths.index(path))
    )
    file_system.delete(jvm_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints that this thread created in the block, even if it raises.

    Any DataFrame needed afterwards must therefore be written elsewhere before the block exits.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        try:
            while scratch_paths:
                release_scratch(spark, scratch_paths[-1])
        finally:
            _scoped_scratch_paths.reset(token)


def materialize_with_scratch_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete intermediate shuffle files, scratch tables and checkpoints."""
    path = new_scratch_dir(spark, prefix)
    with scratch_scope(spark), shuffle_cleanup_scope(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_scoped(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a ``scratch_scope``. Its result must depend only on its inputs and persisted outputs."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper
