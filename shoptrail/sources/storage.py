"""File system utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoptrail.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_HIDDEN_PREFIXES = ("_", ".")

_intermediate_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic on every store, which makes it a safe commit marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str, depth: int) -> None:
    """Move the files nested ``depth`` folders under ``source`` to ``target``, preserving their relative paths."""
    (fs, source_path), path_class = _get_fs_and_path(
        spark, source
    ), _get_hadoop_path_class(spark)

    def move_folder(folder, destination: str, remaining_depth: int) -> None:
        if not remaining_depth:
            fs.mkdirs(path_class(destination))
        for entry in (status.getPath() for status in fs.listStatus(folder)):
            if (name := entry.getName()).startswith(_HIDDEN_PREFIXES):
                continue
            if remaining_depth:
                move_folder(entry, f"{destination}/{name}", remaining_depth - 1)
            elif not fs.rename(entry, path_class(f"{destination}/{name}")):
                raise OSError(f"could not move {name} from {source} to {destination}")

    move_folder(source_path, target, depth)


def create_file_stream_reader(spark: SparkSession, folder: str) -> DataStreamReader:
    """Create ``folder`` if needed and return a stream reader that picks up new files regardless of their age.

    By default Spark silently skips files more than a week older than the newest, which can include restored files.
    """
    make_folder(spark, folder)
    return spark.readStream.option("maxFileAge", "365000d")


def generate_unique_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which all executors can access and which survives executor loss.

    This is the session's checkpoint directory. If none is set, only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{generate_unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back, truncating its lineage.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and supports column pruning.
    """
    return _materialize_in(_intermediate_folder.get(), df)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables that `materialize` creates inside the block on successful exit.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    outer_folder = _intermediate_folder.get()
    with staging_folder(spark, get_shared_folder(spark)) as folder:
        token = _intermediate_folder.set(folder)
        try:
            yield lambda df: _materialize_in(outer_folder, df)
        finally:
            _intermediate_folder.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lineage is kept, so it can be recomputed after executor loss.

    The cache is populated eagerly so that two concurrent actions cannot both run a stream's stateful operator.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder under ``parent`` that is deleted on success and kept for recovery on failure."""
    folder = f"{parent}/{generate_unique_name()}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    fs.delete(hadoop_path, True)


@contextmanager
def marker(spark: SparkSession, path: str) -> Iterator[None]:
    """Create an empty in-progress marker file that is deleted on success and kept on failure."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()
    yield
    fs.delete(hadoop_path, False)


def _materialize_in(folder: str | None, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/step-{generate_unique_name()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_hadoop_path_class(spark: SparkSession):
    # Use the fully qualified name: chained attribute access would search every jar for each package as a class first.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
