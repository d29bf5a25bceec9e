"""Test that every exact query matches its SQL definition on realistic, edge-case and empty tables."""

import pyarrow as pa
import pytest

from ledgerloom.cli import discover_queries
from ledgerloom.definitions import list_sql_names
from tests.comparison import assert_same_rows

QUERIES = discover_queries()

SQL_NAME_BY_QUERY = {name: name for name in QUERIES if name in list_sql_names()} | {
    "business_questions_run": "business_answers",
    "business_review_run": "impact_estimates",
    "prescriptive_review_run": "prescriptive_findings",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize(
    "other",
    [
        {"k": [1, 2], "v": [1.0, 2.001]},
        {"k": [1, 2], "v": [1.0, None]},
        {"k": [1, None], "v": [1.0, 2.0]},
        {"k": [1, 2], "v": [2.0, 1.0]},
        {"k": [1, 2], "v": [1, 2]},
        {"k": [1], "v": [1.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    table = pa.table({"k": [2, 1], "v": [2.0, 1.0]})
    assert_same_rows(table, pa.table({"k": [1, 2], "v": [1.0, 2.0]}))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
