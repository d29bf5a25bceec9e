"""Output folder for a job's Parquet tables and CSV exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.session import map_concurrently
from ledgerloom.sources import csv_files, storage


class OutputFolder:
    """Writes `<name>.parquet` tables and `<name>.csv` exports, overwriting any existing output of the same name.

    Every write returns the data read back from storage, so downstream steps and checks see what was actually written.
    Without a path, outputs go to shared scratch space and are kept for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            path.rstrip("/") if path else storage.create_scratch_folder(spark, "output")
        )

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        df.write.mode("overwrite").parquet(
            f"{self.path}/{name}.parquet", partitionBy=partition_by, compression="zstd"
        )
        written_df = self.read(name, df.schema)
        return written_df.select(*df.columns) if partition_by else written_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables to Parquet concurrently."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda item: self.write(*item), tables.items()
                ),
            )
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(f"{self.path}/{name}.parquet", "parquet", schema)

    def has_table(self, name: str) -> bool:
        return storage.exists(self.spark, f"{self.path}/{name}.parquet")

    def export(self, name: str, df: DataFrame, compressed: bool = False) -> DataFrame:
        options = csv_files.WRITE_OPTIONS | (
            csv_files.GZIP_OPTIONS if compressed else {}
        )
        df.write.mode("overwrite").options(**options).csv(f"{self.path}/{name}.csv")
        return self.read_export(name, df.schema)

    def export_all(
        self, tables: Mapping[str, DataFrame], compressed: bool = False
    ) -> dict[str, DataFrame]:
        """Export multiple tables to CSV concurrently."""
        exported_dfs = map_concurrently(
            self.spark, lambda item: self.export(*item, compressed), tables.items()
        )
        return dict(zip(tables, exported_dfs))

    def read_export(self, name: str, schema: StructType) -> DataFrame:
        return csv_files.read_export(self.spark, f"{self.path}/{name}.csv", schema)

    def export_header(self, name: str) -> list[str]:
        return csv_files.read_header(self.spark, f"{self.path}/{name}.csv")

    def has_export(self, name: str) -> bool:
        """Return whether the export completed, based on its `_SUCCESS` marker."""
        return storage.exists(self.spark, f"{self.path}/{name}.csv/_SUCCESS")
