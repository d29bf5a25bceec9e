"""Hadoop file system utilities and shared scratch storage that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.operators.rows import empty_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` uses the `file` scheme, which Python can open directly, unlike HDFS or object storage."""
    file_system, _ = _resolve_hadoop_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def n_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet data from `paths`, or return an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file atomically, so readers never see a partial write."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{target_path.getParent()}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _checkpoint_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if folder is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="ledgerloom-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder to avoid recomputing it on every read."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class ManagedFolder:
    """A new, uniquely named folder. It is the only kind of path that this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._hadoop_path)

    @cached_property
    def mounted_path(self) -> str:
        """The absolute path without a URI scheme. Only meaningful when `is_mounted` is true for the folder."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    def n_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted when the application exits, and return its path."""
    folder = ManagedFolder(spark, get_shared_folder(spark), label)
    folder.remove_on_exit()
    return folder.path


def store(df: DataFrame) -> DataFrame:
    """Like `materialize`, but use Parquet for smaller files and column pruning. Partitioning and row order are lost."""
    spark = df.sparkSession
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    path = f"{create_scratch_folder(spark, 'rows')}/rows"
    renamed_df.write.parquet(path)
    return spark.read.schema(renamed_df.schema).parquet(path).toDF(*df.columns)
