"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.operators.rows import literal_table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "group",
    "start",
    "size",
    "count",
    "result",
    "_bucket",
    "ids",
    "Spans",
    "kept",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö".split()
_FUNCTION_WORDS = "the of and to in is".split()


def make_words(seed: int, n: int) -> list[str]:
    """Generate `n` random words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if index % 4 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for index in range(n)
    ]


def make_prose(seed: int, n: int) -> str:
    return " ".join(make_words(seed, n)) + "."


def apply_edits(words: list[str], seed: int, n_edits: int) -> str:
    edit_indices = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{seed}x{index}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-2, "one"),
    (-1, "naïve café 漢字 😀\x00 é <|endoftext|>\r\nIt's"),
    (2**62, make_prose(900, 40_000)),
    (None, make_prose(901, 80)),
    (None, None),
    (-7, make_prose(902, 80)),
    (-7, make_prose(902, 80)),
    (-8, make_prose(903, 60)),
    (-8, make_prose(904, 70)),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
