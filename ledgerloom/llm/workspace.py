"""Materialize intermediate results as Parquet tables in the shared folder so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import set_defaults
from ledgerloom.sources import storage

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    applied_keys = set_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(path)


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize `df` for the lifetime of the application. Use this for data that a lazy result still depends on."""
    return _write_and_read(
        df, f"{storage.create_scratch_folder(df.sparkSession, 'corpus')}/rows"
    )


class Workspace:
    """Temporary tables that are needed only while an operator computes its result."""

    def __init__(self, path: str):
        self._paths = (f"{path}/{index}" for index in count())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. Storing an aggregate also lets Spark split the skewed keys of a table joined to it."""
        return _write_and_read(df, next(self._paths))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace in a new folder and delete the folder on exit."""
    folder = storage.ManagedFolder(spark, storage.get_shared_folder(spark), "workspace")
    try:
        yield Workspace(folder.path)
    finally:
        folder.remove()
