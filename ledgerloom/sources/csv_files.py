"""Read and write RFC 4180 CSV files (UTF-8, with a header row), preserving text exactly."""

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    isnotnull,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ledgerloom.errors import DataCheckError
from ledgerloom.operators.joins import join_aggregated_by_label
from ledgerloom.sources.csv_records import ends_inside_quotes, read_records
from ledgerloom.sources.storage import materialize, store

REJECTED_RECORD = "rejected_record"
RECORD_POSITION = "_place"

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = DIALECT | {
    # By default, Spark truncates timestamps to milliseconds on write.
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Cap the file size, because each exported file is read back by a single task.
    "maxRecordsPerFile": "200000",
}

GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": REJECTED_RECORD,
}

# Spark reads a quoted empty field as null unless `nullValue` is overridden. This sentinel uses Unicode non-characters.
_SENTINEL_VALUE = chr(0xFFFF) + chr(0xFFFE)


def _reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that validates each file's header against the schema."""
    return spark.read.options(**DIALECT, enforceSchema=False)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a file, or of the first file in a folder."""
    return spark.read.options(**DIALECT).csv(path).columns


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written with `WRITE_OPTIONS` losslessly: an empty field is null and `""` is the empty string.

    Fails on any malformed record.
    """
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return _reader(spark).csv(
        path,
        schema=schema,
        multiLine=has_string_columns,
        mode="FAILFAST",
        nullValue=_SENTINEL_VALUE,
    )


def with_rejects(schema: StructType) -> StructType:
    """Return `schema` with the `rejected_record` column appended, matching the output of `read_raw`."""
    return StructType([*schema, StructField(REJECTED_RECORD, StringType())])


def _record_position(
    file_column: str, split_start_column: str, row_index: Column
) -> Column:
    """Build a record's position struct from its file, split start offset and row order within the split."""
    return struct(
        col(file_column).alias("file"),
        col(split_start_column).alias("start"),
        row_index.alias("row"),
    )


def _parse_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    records = materialize(
        read_records(spark, path).withColumn("file", col("place.split.file"))
    )
    headers = (
        records.groupBy("file")
        .agg(min_by("record", "place").alias("header"))
        .select("header")
        .distinct()
    )
    # Materialize first: the iterator outlives its query, whose shuffle files may already have been cleaned up.
    for (header,) in materialize(headers).toLocalIterator():
        if [name.lower() for name in next(csv.reader([header]))] != [
            name.lower() for name in schema.names
        ]:
            raise DataCheckError(
                f"in {path}, a CSV header does not conform to the columns {schema.names}: {header}"
            )

    data_records = join_aggregated_by_label(
        records, records, "file", F.min("place").alias("header_place")
    ).filter("place > header_place")
    record = col("record")
    parsed = data_records.select(
        "record",
        "place",
        from_csv(record, with_rejects(schema).toDDL(), DIALECT | _PERMISSIVE_OPTIONS),
    )
    row = col("row")
    rejected = when(
        ends_inside_quotes(record) | isnotnull(row[REJECTED_RECORD]), record
    ).alias(REJECTED_RECORD)
    fields = (row[name].alias(name) for name in schema.names)
    position = _record_position(
        "place.split.file", "place.split.start", struct("place.row", "place.part")
    )
    return parsed.toDF("record", "place", "row").select(
        *fields, rejected, position.alias(RECORD_POSITION)
    )


def read_raw(
    spark: SparkSession, path: str, schema: StructType, with_place: bool = False
) -> DataFrame:
    """Read a CSV file from an external system, treating both quoted and unquoted empty fields as null.

    Lines may end in LF, CRLF or CR, even within one file, and blank lines are skipped. The extra `rejected_record`
    column holds the raw text of any record that does not match the schema or has an unclosed quote. Spark only parses
    the columns that a query uses, so materialize all columns before relying on it. If `with_place` is set, the result
    includes `RECORD_POSITION`, which sorts records in source order.

    Files are always read in parallel. An initial scan checks for multiline records; without them, no shuffle is needed.
    """
    if spark.read.text(path).filter(ends_inside_quotes(col("value"))).isEmpty():
        position = _record_position(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        records = (
            _reader(spark)
            .csv(path, schema=with_rejects(schema), **_PERMISSIVE_OPTIONS)
            .withColumn(RECORD_POSITION, position)
        )
    else:
        records = _parse_records(spark, path, schema)
    return records if with_place else records.drop(RECORD_POSITION)


def read_by_header(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, DataType],
    with_place: bool = False,
) -> DataFrame:
    """Call `read_raw` with a schema built from the header and materialize the result. Types are looked up in
    `column_types` by lowercase column name and default to string."""
    fields = [
        StructField(name, column_types.get(name.lower(), StringType()))
        for name in read_header(spark, path)
    ]
    return store(read_raw(spark, path, StructType(fields), with_place))


def filter_accepted(records: DataFrame) -> DataFrame:
    """Filter out rejected records from the materialized output of `read_raw`."""
    return records.filter(isnull(REJECTED_RECORD)).drop(REJECTED_RECORD)
