"""Score document quality using weak supervision.

Each rule checks a few text statistics and votes for a document, votes against it, or abstains. No single rule rejects a
document: rule accuracies are estimated from their agreement over the whole corpus, and documents are filtered on their
posterior probability of being good.
"""

import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, when

from ledgerloom.llm.corpus import restore_columns, text_bytes, to_working_rows
from ledgerloom.llm.label_model import (
    ABSTAIN,
    AGAINST,
    FOR,
    LabelModel,
    fit_label_model,
)
from ledgerloom.llm.sparse_join import sparse_anti_join
from ledgerloom.llm.workspace import materialize_for_application

# The most frequent function words of English, German, French and Spanish.
_STOP_WORDS = frozenset(
    "the of and to a in is that it for was on with as be by "
    "der die und den von zu das mit ist nicht ein auf für "
    "de la le et les des en un du une que est pour qui dans "
    "el y los del se las por con no una para".encode().split()
)
_SYMBOLS = b"#*$%&|<>"
_BLANKS = string.whitespace.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_CAPITALS = string.ascii_uppercase.encode()
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。')


class QualitySignals(NamedTuple):
    """Text statistics for one document. Words are split on ASCII whitespace and lines on \\n, ignoring blank lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_ended_lines: int
    n_letters: int
    n_capitals: int
    n_letter_words: int
    n_stop_words: int
    n_top_word: int


class QualityRule(NamedTuple):
    """A labelling rule defined by two SQL predicates on `QualitySignals`. It abstains if neither holds."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.against), AGAINST)
            .when(expr(self.in_favour), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    QualityRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    QualityRule(
        "letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    QualityRule("letter_words", "n_letter_words < 0.8 * n_words"),
    QualityRule("capitals", "n_capitals > 0.5 * n_letters"),
    QualityRule(
        "stop_words",
        "n_words >= 50 AND n_stop_words < 0.02 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    QualityRule("top_word", "n_words >= 20 AND n_top_word > 0.25 * n_words"),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    QualityRule(
        "line_ends", "n_ended_lines < 0.2 * n_lines", "n_ended_lines > 0.8 * n_lines"
    ),
)

# Documents that are too short to score, or mostly repetition, are dropped regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def measure(text: bytes) -> QualitySignals:
    """Compute the quality signals of a UTF-8 text. Every non-ASCII character counts as a letter."""

    def count_chars(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    frequencies = Counter(words)
    word_chars = len(text.decode(errors="replace")) - count_chars(_BLANKS)
    return QualitySignals(
        n_words=len(words),
        word_chars=word_chars,
        n_symbols=count_chars(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_ended_lines=sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
        n_letters=word_chars - count_chars(_NON_LETTERS),
        n_capitals=count_chars(_CAPITALS),
        n_letter_words=len(text.translate(None, _NON_LETTERS).split()),
        n_stop_words=sum(frequencies.get(word, 0) for word in _STOP_WORDS),
        n_top_word=max(frequencies.values(), default=0),
    )


class QualityReview:
    """Quality scores for every document. The constructor scans the texts once and fits the label `model`.

    A null text is treated as empty and fails the base check. Each row is scored on its own text, even if its id is null
    or duplicated. Other columns do not affect the score, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        min_probability: float = 0.5,
    ):
        signal_type = pa.struct({name: pa.int64() for name in QualitySignals._fields})

        @arrow_udf(", ".join(f"{name} long" for name in QualitySignals._fields))
        def compute_signals(texts: pa.Array) -> pa.Array:
            return pa.array(map(measure, texts.to_pylist()), signal_type)

        self._docs = docs
        self._rows = to_working_rows(docs)
        with_signals = self._rows.select(
            "key", "doc_id", compute_signals(text_bytes()).alias("signals")
        )
        votes = struct(*(rule.vote().alias(rule.name) for rule in rules))
        with_votes = materialize_for_application(
            with_signals.select("key", "doc_id", "signals.*").withColumn("votes", votes)
        )
        self.model: LabelModel = fit_label_model(with_votes.select("votes.*"))
        self._scored = with_votes.withColumns(
            {
                "base_failed": expr(BASE_FAILURE_CONDITION),
                "probability": self.model.posterior(col("votes")),
            }
        ).withColumn(
            "kept", ~col("base_failed") & (col("probability") >= min_probability)
        )

    def scores(self) -> DataFrame:
        """Return each row's `doc_id`, `QualitySignals`, `votes`, `base_failed`, `probability` of being good and `kept`."""
        return self._scored.drop("key")

    def kept_documents(self) -> DataFrame:
        """Return the documents that pass the quality filter, preserving all columns."""
        return restore_columns(
            sparse_anti_join(
                self._rows, self._scored.filter("NOT kept").select("key"), "key"
            ),
            self._docs,
        )
