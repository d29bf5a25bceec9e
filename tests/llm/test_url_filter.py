import random

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.url_filter import classify_urls, label_by_keywords, train_url_model
from ledgerloom.operators.rows import literal_table
from tests.llm.texts import with_clashing_columns, make_words

# All URLs are synthetic test data.
MATCHED_URL_CASES = [
    (
        "https://Shop.EXAMPLE.com/en/A?x=/fr/#y",
        "shop.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/1",
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("x://net/fr/a\nb://c.com/", "net", "/fr/a\nb://c.com/", "net/fr/", "block"),
    (
        "http://É.net/es/" + "😀x" * 50_000,
        "É.net",
        "/es/" + "😀x" * 50_000,
        "net/es/",
        "block",
    ),
]
UNMATCHED_URL_CASES = [
    ("http://example.com?next=/en/", "example.com", ""),
    ("http://example.com:80/en/", "example.com:80", "/en/"),
    ("http://example.net/es", "example.net", "/es"),
    ("example.com/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
    (None, "", ""),
]
LABELLED_SCHEMA = "url string, blocked boolean"


def make_pages(spark, urls):
    return literal_table(
        spark,
        ((n or None, url) for n, url in enumerate(urls)),
        "page_id long, url string",
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    pages_df = with_clashing_columns(
        make_pages(spark, [row[0] for row in MATCHED_URL_CASES + UNMATCHED_URL_CASES])
    )
    train_df = make_pages(
        spark, ["http://casino.example.com/en/", "http://roads.example.net/es/"]
    )
    model = train_url_model(label_by_keywords(train_df))
    assert model.blocked_share == 0.5
    actual = (
        classify_urls(pages_df, queries.URL_RULES, model).orderBy("page_id").collect()
    )
    assert [row[1:5] for row in actual[: len(MATCHED_URL_CASES)]] == [
        row[1:] for row in MATCHED_URL_CASES
    ]
    assert [row[1:4] for row in actual[len(MATCHED_URL_CASES) :]] == [
        (host, path, None) for _, host, path in UNMATCHED_URL_CASES
    ]
    assert all(
        row.verdict == ("block" if row.block_probability > 0.5 else "allow")
        for row in actual[len(MATCHED_URL_CASES) :]
    )


def test_model_generalizes_to_unseen_hosts(spark):
    rng, labelled = random.Random(0), []
    for n in range(600):
        topic = rng.choice(
            ["casino", "jackpot", "pills"]
            if n % 2
            else ["library", "recipes", "weather"]
        )
        _, name, folder = make_words(n, 3)
        url = rng.choice(
            [f"https://{name}{topic}.test/{folder}", f"http://{name}.test/{topic}/{n}"]
        )
        labelled.append((url, n % 2 == 1))
    train_df = literal_table(
        spark,
        [*labelled[:400], (None, True), ("http://a.test/", None)],
        LABELLED_SCHEMA,
    )
    predictions_df = classify_urls(
        make_pages(spark, [url for url, _ in labelled]),
        [],
        train_url_model(train_df, max_examples=200),
    )
    held_out = predictions_df.filter("page_id >= 400").collect()
    assert (
        sum((row.verdict == "block") == labelled[row.page_id][1] for row in held_out)
        >= 0.97 * 200
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_model_is_constant_for_empty_or_single_class_training_data(
    spark, labels, verdict
):
    model = train_url_model(
        literal_table(spark, [("http://a.test/", b) for b in labels], LABELLED_SCHEMA)
    )
    assert (
        classify_urls(make_pages(spark, ["http://b.test/"]), [], model).first().verdict
        == verdict
    )
    assert (
        classify_urls(make_pages(spark, []), queries.URL_RULES, model).collect() == []
    )


def test_url_verdicts_query_classifies_every_page(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).collect()
    assert (
        len({row.page_id for row in actual})
        == queries.read_table(spark, sample_dir, "pages").count()
    )
    unmatched_rows = [row for row in actual if row.rule is None]
    assert {
        row.verdict
        for row in unmatched_rows
        if "casino" in row.host or "spam" in row.host
    } == {"block"}
    assert {row.verdict for row in unmatched_rows if "-" not in row.host} == {"allow"}
