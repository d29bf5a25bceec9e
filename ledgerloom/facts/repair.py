"""Read an exported master table and restore any missing columns that an analysis requires."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif

from ledgerloom.errors import DataCheckError
from ledgerloom.facts.master import DEFAULTS, MASTER, MASTER_SCHEMA
from ledgerloom.operators.rows import literal_table
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.schemas import MONEY_SUM, TEXT, schema_of

log = logging.getLogger(__name__)

# Required by every master table analysis: revenue, cost and profit by channel, location and promotion.
CORE_COLUMNS = (
    "net_revenue",
    "line_cogs",
    "profit",
    "acquisition_channel",
    "region",
    "district",
    "promo_type_p1",
)

_TYPES = {field.name: field.dataType for field in MASTER_SCHEMA} | {
    "revenue": MONEY_SUM,
    "profit": MONEY_SUM,
}


@dataclass(frozen=True)
class _RepairRule:
    """A rule for restoring a column, with its input columns (`needs`) and an optional lookup `table`."""

    description: str
    needs: tuple[str, ...]
    add: Callable[[DataFrame, str, Catalog], DataFrame]
    table: str | None = None


def _formula_rule(formula: str) -> _RepairRule:
    input_cols = tuple(filter(str.isidentifier, formula.split()))
    return _RepairRule(
        formula,
        input_cols,
        lambda df, name, _: df.withColumn(name, expr(formula).cast(_TYPES[name])),
    )


def _lookup_rule(table: str, join_key: str, source_col: str) -> _RepairRule:
    def add_column(df: DataFrame, name: str, tables: Catalog) -> DataFrame:
        joined_df = df.join(
            tables[table].select(join_key, col(source_col).alias(name)).distinct(),
            join_key,
            "left",
        )
        return (
            joined_df.fillna({name: DEFAULTS[name]}) if name in DEFAULTS else joined_df
        )

    return _RepairRule(
        f"{table}.{source_col} by {join_key}", (join_key,), add_column, table
    )


# Repair rules for each column, in priority order.
_REPAIR_RULES = {
    "net_revenue": [_formula_rule("revenue")],
    "line_cogs": [
        _formula_rule("quantity * cogs"),
        _formula_rule("line_revenue - gross_profit"),
    ],
    "gross_profit": [_formula_rule("line_revenue - line_cogs")],
    "profit": [_formula_rule("net_profit"), _formula_rule("net_revenue - line_cogs")],
    "acquisition_channel": [
        _lookup_rule("shop_customers", "customer_id", "acquisition_channel")
    ],
    "region": [_lookup_rule("zip_areas", "zip", "region")],
    "district": [_lookup_rule("zip_areas", "zip", "district")],
    "promo_type_p1": [_lookup_rule("promotions", "promo_id", "promo_type")],
    "category": [_lookup_rule("products", "product_id", "category")],
}


class RepairedMaster:
    """An export with all `required` columns. `rows` holds the data; `restored` maps each added column to its source.

    Existing columns and the row count are preserved. Raises `DataCheckError` listing any required columns that cannot
    be restored. Other missing columns are ignored.
    """

    def __init__(
        self,
        export_df: DataFrame,
        tables: Catalog,
        required: Sequence[str] = CORE_COLUMNS,
    ):
        self.rows = export_df
        self.required = required
        self._tables = tables
        self.restored: dict[str, str] = {}
        if missing_cols := [name for name in required if not self._provide(name)]:
            raise DataCheckError(
                f"the master table lacks the columns {missing_cols}, and they cannot be restored"
            )
        for name, description in self.restored.items():
            log.warning(
                "the master table lacks %s; restored it from %s", name, description
            )

    def _provide(self, name: str, in_progress: tuple[str, ...] = ()) -> bool:
        if name in self.rows.columns:
            return True
        for rule in () if name in in_progress else _REPAIR_RULES.get(name, ()):
            has_table = rule.table is None or rule.table in self._tables
            if has_table and all(
                self._provide(dependency, (*in_progress, name))
                for dependency in rule.needs
            ):
                self.rows, self.restored[name] = (
                    rule.add(self.rows, name, self._tables),
                    rule.description,
                )
                return True
        return False

    def labelled(self) -> DataFrame:
        """Fill required label columns with master table defaults where null or empty, as in external exports."""
        label_cols = (
            name for name in self.required if isinstance(DEFAULTS.get(name), str)
        )
        return self.rows.withColumns(
            {c: coalesce(nullif(c, lit("")), lit(DEFAULTS[c])) for c in label_cols}
        )

    def report(self) -> DataFrame:
        """Return one row per required column, showing whether it was present or how it was restored."""
        rows = [
            (name, name not in self.restored, self.restored.get(name))
            for name in self.required
        ]
        return literal_table(
            self._tables.spark,
            rows,
            "column_name string, was_present boolean, restored_from string",
        )


def read_master_export(folder: OutputFolder, name: str = MASTER) -> DataFrame:
    """Read a CSV export, using master schema types for known header columns and strings for the rest."""
    header = map(str.lower, folder.export_header(name))
    return folder.read_export(
        name, schema_of(**{column: _TYPES.get(column, TEXT) for column in header})
    )


def read_exported_master(
    folder: OutputFolder, tables: Catalog, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns from the master table export, restoring any that are missing."""
    return RepairedMaster(read_master_export(folder), tables, columns).rows.select(
        *columns
    )
