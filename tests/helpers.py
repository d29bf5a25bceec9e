"""Test helpers for building inputs and inspecting results."""

from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom import Catalog
from ledgerloom.operators.rows import literal_table
from ledgerloom.sources.schemas import SCHEMAS


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str
) -> list:
    """Evaluate `expression` over a column `x` containing `values` and collect the results."""
    return [
        row[0]
        for row in literal_table(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    return {row[key_column]: row[value_column] for row in df.collect()}


def replace_tables(tables: Catalog, **replacements: DataFrame | None) -> Catalog:
    """Return a catalog with the given tables replaced. Pass None to remove a table."""
    return Catalog.from_frames(tables.spark, dict(tables) | replacements)


def write_partial_tables(folder: Path, **tables: tuple[str, list[tuple]]) -> str:
    """Write all tables from (column names, rows) pairs. Omitted columns are null and omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        columns, rows = tables.get(name, ("", []))
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the initial physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffles = []
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
    return shuffles


def with_broadcast_lookups(tables: Catalog) -> Catalog:
    """Broadcast `zip_areas` and `promotions` regardless of the threshold, as they do not grow with sales volume."""
    return replace_tables(
        tables,
        **{
            name: tables[name].hint("broadcast") for name in ("zip_areas", "promotions")
        },
    )


def file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_csv_folder(folder: Path, **options) -> pd.DataFrame:
    """Read a CSV export with pandas in file name order, as an external consumer would."""
    return pd.concat(
        [pd.read_csv(path, **options) for path in sorted(folder.glob("*.csv"))],
        ignore_index=True,
    )
