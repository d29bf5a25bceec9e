"""All credentials in these tests are synthetic."""

import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.randomness import (
    ENCODINGS,
    apply_benjamini_hochberg,
    run_randomness_tests,
)
from ledgerloom.llm.secret_scan import find_secrets
from ledgerloom.operators.rows import literal_table
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"\"'   ::==\n😀éſK.",
    *(
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "secret",
        "passwd",
        "token=",
        "abcde",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
    ),
]
NAME_PARTS = "abstract bean factory request handler manager service default internal configuration string reader".split()


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    rows = [
        *((n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(1500)),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (None, "secret: hunter22"),
        (-9, "token=abcdefg"),
        (-9, "token=abcdefg"),
        (-10, "😀 token=" + "f" * 10**5),
    ]
    actual = find_secrets(with_clashing_columns(make_documents(spark, rows))).collect()
    expected = [(doc_id, plain.spans(text, plain.SECRETS)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, _, _ in spans} == set(plain.SECRETS)
    pattern_spans = (
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "random"])
        for row in actual
    )
    assert sorted_rows(pattern_spans) == sorted_rows(expected)


def test_randomness_scores_match_formulas(spark):
    token = "3f9a0c17be5d48e2a6c1f07b93d4"
    row = run_randomness_tests(
        literal_table(spark, [(token,)], "token string"), effect=0.75
    ).first()
    digits = np.array([int(symbol, 16) for symbol in token])
    n = len(token)
    chi_squared = ((np.bincount(digits, minlength=16) - n / 16) ** 2 / (n / 16)).sum()
    n_transitions = np.count_nonzero(np.diff(digits >= 8))
    assert row.encoding == "hex"
    assert row.uniformity == pytest.approx(
        (chi_squared - 15) / math.sqrt(30 * (n - 1) / n)
    )
    assert row.runs == pytest.approx(
        (n_transitions - (n - 1) / 2) / math.sqrt((n - 1) / 4)
    )
    standardized = (digits - 7.5) / np.arange(16).std()
    assert row.serial == pytest.approx(
        standardized[1:] @ standardized[:-1] / math.sqrt(n - 1)
    )
    scores = [row.uniformity, row.runs, row.serial]
    covariance = [[1, 0, 0], [0, 1, -0.75], [0, -0.75, 1]]
    distance = math.sqrt(scores @ np.linalg.solve(covariance, scores))
    assert row.p_value == pytest.approx(
        NormalDist().cdf(distance - 0.75 * math.sqrt(n)), abs=1e-6
    )


def test_flags_random_keys_but_not_ordinary_identifiers(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for _, alphabet in ENCODINGS.values()
        for n in range(32, 72, 2)
    ]
    styles = [
        ("", str.lower),
        ("", str.title),
        ("_", str.upper),
        ("-", str.lower),
        ("/", str.lower),
    ]
    non_secrets = [
        separator.join(map(convert_case, rng.sample(NAME_PARTS, rng.randrange(4, 7))))
        for separator, convert_case in styles * 200
    ]
    non_secrets += [
        "0123456789abcdef" * 3,
        "deadbeef01" * 4,
        "a1" * 20,
        "20240101120000123456789",
    ]
    tokens = keys + non_secrets
    actual = find_secrets(
        make_documents(spark, ((n, f"see {token}.") for n, token in enumerate(tokens)))
    ).collect()
    flagged = {
        row.doc_id: span
        for row in actual
        for span in row.spans
        if span.kind == "random"
    }
    n_true_positives = sum(doc_id < len(keys) for doc_id in flagged)
    assert n_true_positives >= 0.9 * len(keys) and n_true_positives >= 0.95 * len(
        flagged
    )
    assert all(
        (span.start, span.end) == (4, 4 + len(tokens[doc_id]))
        for doc_id, span in flagged.items()
    )


def test_controls_false_discovery_rate_per_length(spark):
    short_rows = [(n, "hex", 20, p) for n, p in enumerate([0.0001, 0.03, *[0.6] * 8])]
    long_rows = [
        (n, "hex", 40, p) for n, p in enumerate([0.02, 0.03, 0.035, 0.9], start=10)
    ]
    p_values_df = literal_table(
        spark,
        short_rows + long_rows,
        "id int, encoding string, length int, p_value double",
    )
    assert sorted(
        row.id for row in apply_benjamini_hochberg(p_values_df, 0.05).collect()
    ) == [0, 10, 11, 12]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_secret_spans_query_reports_all_pattern_spans_and_ignores_prose(
    spark, sample_dir, sample_texts
):
    actual = queries.secret_spans(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (doc_id, *plain.span_report(text, plain.SECRETS))
        for doc_id, text in sample_texts.items()
    )
    assert any("random" in row.spans for row in actual)
    assert all(
        bool(row.spans) == bool(row.n_assign + row.n_access + row.n_hex)
        for row in actual
    )
