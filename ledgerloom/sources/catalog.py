"""Catalog for looking up the retailer's tables by name."""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.errors import DataCheckError
from ledgerloom.operators.salting import salt_hot_keys
from ledgerloom.session import (
    TUNING,
    map_concurrently,
    set_defaults,
    scale_shuffle_partitions,
)
from ledgerloom.sources import storage
from ledgerloom.sources.schemas import SCHEMAS


class Catalog(Mapping[str, DataFrame]):
    """A read-only mapping of table name to DataFrame. Tables are loaded lazily and may be missing.

    Creating a catalog applies any `TUNING` settings that an externally built session has not set. Loading a large
    Parquet table increases the session's initial shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame | None]
    ):
        set_defaults(spark, TUNING)
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame | None] = {}
        self._salted: dict[tuple[str, ...], DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Create a catalog that reads each `<folder>/<name>.parquet` file or folder with its declared schema."""
        return cls(
            spark,
            lambda name: _open_parquet(
                spark, f"{folder}/{name}.parquet", SCHEMAS[name]
            ),
        )

    @classmethod
    def as_stored(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Like `from_parquet`, but infer schemas from the files so that audits see the actual columns."""
        tables = map_concurrently(
            spark,
            lambda name: _open_parquet(spark, f"{folder}/{name}.parquet"),
            SCHEMAS,
        )
        return cls.from_frames(spark, dict(zip(SCHEMAS, tables)))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame | None]
    ) -> "Catalog":
        return cls(spark, frames.get)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name) if name in SCHEMAS else None
        if self._opened[name] is None:
            raise KeyError(f"the catalog has no table {name!r}")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def salted(self, name: str, *keys: str) -> DataFrame:
        """Return the table salted for `join_lookup` on any of `keys`. Memoized, so hot key detection runs only once."""
        if (name, *keys) not in self._salted:
            self._salted[name, *keys] = salt_hot_keys(self[name], keys)
        return self._salted[name, *keys]

    def require_columns(self, required_columns: Mapping[str, Sequence[str]]) -> None:
        """Raise `DataCheckError` if any required column or its table is missing, listing all missing columns."""
        missing = [
            f"{name}.{column}"
            for name, columns in required_columns.items()
            for column in columns
            if name not in self or column not in self[name].columns
        ]
        if missing:
            raise DataCheckError(f"the tables lack the columns {missing}")

    def create_views(self, prefix: str = "") -> None:
        """Register each table as the temporary view `<prefix><name>` for use with `spark.sql`."""
        for name, table in self.items():
            table.createOrReplaceTempView(prefix + name)


def _open_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame | None:
    if not storage.exists(spark, path):
        return None
    scale_shuffle_partitions(spark, storage.n_bytes(spark, path))
    return spark.read.load(path, "parquet", schema)
