"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import random
import re

import numpy as np
import pytest

from leadloom.llm.quasi_newton import minimise
from leadloom.llm.queries import URL_RULES
from leadloom.llm.urls import UrlRule, fit_url_model, classify_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, collect_values

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", list(enumerate(urls)))


def random_url(rng, host_prefix=""):
    return f"https://{host_prefix}{random_text(rng, 1)}.example.net/{random_text(rng, 1)}/{rng.randrange(999)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, True),
        *(
            (random_url(rng, prefix), bool(prefix))
            for prefix in ["casino-", "pills-", "", ""] * 30
        ),
    ]
    return fit_url_model(
        with_conflicting_columns(
            make_df(spark, LABELLED_URL_SCHEMA, rows * 2), "terms", "host"
        ),
        tolerance=1e-3,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    expected = {
        "HTTP://WWW.Example.ORG/en/12?x=/es/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "http://casino-example.org/es/": (
            "casino-example.org",
            "/es/",
            "org/",
            "allow",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "a://com/de/b://c": ("com", "/de/b://c", "com/de/", "block"),
        "http://İÄ.com/fr/\nx": ("İÄ.com", "/fr/\nx", "com/fr/", "allow"),
    }
    unmatched_urls = {
        "http://a.org?q=/": ("a.org", ""),
        "http://borg/": ("borg", "/"),
        "a.org/": ("", ""),
        "": ("", ""),
    }
    classified_df = classify_urls(
        pages(spark, [*expected, *unmatched_urls, None]), model, URL_RULES
    )
    rows = [
        row[1:]
        for row in collect_rows(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]
    assert rows[: len(expected)] == list(expected.values())
    assert [row[:3] for row in rows[len(expected) :]] == [
        (*parts, None) for parts in [*unmatched_urls.values(), ("", "")]
    ]
    assert {row[3] for row in rows} == {"allow", "block"}


def test_first_rule_takes_precedence_on_tie(spark, model):
    classified_df = classify_urls(
        pages(spark, ["x://a.net/"]),
        model,
        [UrlRule("block", "net"), UrlRule("allow", "net")],
    )
    assert collect_values(classified_df, "verdict") == ["block"]


def test_model_blocks_unseen_urls_with_undelimited_spam_words(spark, model):
    rng = random.Random(2)
    prefixes = ["casino", "pills", "", ""] * 10
    pages_df = pages(spark, [random_url(rng, prefix) for prefix in prefixes])
    verdicts = [
        verdict
        for _, verdict in collect_rows(
            classify_urls(pages_df, model), "page_id", "verdict"
        )
    ]
    assert (
        sum(
            (verdict == "block") == bool(prefix)
            for verdict, prefix in zip(verdicts, prefixes)
        )
        >= 36
    )


def test_handles_long_duplicate_urls_and_conflicting_columns_without_udf_or_shuffle(
    spark, model, capsys
):
    pages_df = pages(spark, ["https://casino-x.example.net/" + "é🌱/" * 40_000])
    classified_df = classify_urls(
        with_conflicting_columns(
            pages_df.union(pages_df), "host", "path", "rule", "verdict"
        ),
        model,
    )
    assert (
        collect_rows(classified_df, "host", "rule", "verdict")
        == [("casino-x.example.net", None, "block")] * 2
    )
    assert_conflicting_columns_preserved(classified_df)
    classify_urls(
        spark.range(9).selectExpr("string(id) AS url"), model, URL_RULES
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_empty_tables(spark, model):
    untrained_model = fit_url_model(make_df(spark, LABELLED_URL_SCHEMA, []))
    assert collect_rows(
        classify_urls(pages(spark, ["x://casino"]), untrained_model),
        "verdict",
        "block_score",
    ) == [("allow", 0.5)]
    assert classify_urls(pages(spark, []), model, URL_RULES).collect() == []


def test_optimizer_converges_on_ill_conditioned_quadratic():
    scales = np.geomspace(0.01, 100, 12)
    optimum = np.arange(12.0)

    def loss_and_gradient(point):
        return (scales * (point - optimum) ** 2).sum() / 2, scales * (point - optimum)

    np.testing.assert_allclose(
        minimise(loss_and_gradient, 12, 1e-7), optimum, atol=1e-4
    )
