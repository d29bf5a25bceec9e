"""Shared streaming utilities: file sources, deduplication and checkpointed job execution."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.operators.rows import empty_table
from ledgerloom.session import unless_set
from ledgerloom.sources import storage
from ledgerloom.sources.schemas import SCHEMAS

# Data can arrive arbitrarily late, so state is never evicted. RocksDB stores it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(folder)


def batch_time() -> Column:
    """Return the micro-batch timestamp in microseconds. It is unique per batch and unchanged on replay."""
    return unix_micros(current_timestamp())


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Unlike `dropDuplicates`, an aggregation merges duplicates before the shuffle, so they cannot cause task skew.
    """
    return (
        stream_df.withColumn("_seen", batch_time())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Applies a stream of changes to tables in `folder`, where it also keeps its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently. A stateful stream only commits its state if the batch is evaluated."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start or resume the job with the arguments of `DataStreamWriter.trigger`, such as `processingTime`."""
        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
        )
        state_partition_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        # The query copies the session config on start, so these settings are only needed temporarily.
        with unless_set(self.spark, STATE_SETTINGS | state_partition_conf):
            return writer.foreachBatch(self._process).trigger(**trigger_options).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is bound to the stream's own session, where AQE is disabled and skewed joins are not optimized.
        # A union inherits the session of its left side, so this rebinds the batch to the caller's session.
        self.store(empty_table(self.spark, batch_df.schema).union(batch_df), batch_id)


class BatchLog:
    """An append-only table partitioned by batch ID, so a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.to(self.schema).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        paths = [self.path] if storage.exists(self.spark, self.path) else []
        return storage.read_parquet(self.spark, paths, self.schema).drop("batch")
