"""Test URL rules and learned path templates on synthetic URLs."""

import pytest
from pyspark.sql.functions import col

from gondola.llm.jobs import URL_RULES
from gondola.llm.urls import classify_urls, create_rule_table
from gondola.session import small_frame
from tests.llm.corpus import uses_python_udf, with_conflicting_columns

LONG_PATH = "/es" + "/x" * 50_000
URL_RULE_CASES = {
    "https://WWW.Example.com/en/a?b": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.com?x=/y://z": ("a.com", "", None, "allow"),
    "http://É.net:80/fr/#/x": ("É.net:80", "/fr/", None, "allow"),
    "x://net/fr/\n1": ("net", "/fr/\n1", "net/fr/", "block"),
    f"http://b.net{LONG_PATH}": ("b.net", LONG_PATH, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages_frame(spark, rows):
    return small_frame(spark, rows, "page_id long, url string, spam boolean")


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_RULE_CASES)] * 2
    pages = with_conflicting_columns(
        pages_frame(spark, rows), "host", "path", "verdict", "shape"
    )
    classified = classify_urls(pages, create_rule_table(spark, URL_RULES))
    expected = [
        (page_id, *result) for page_id, result in enumerate(URL_RULE_CASES.values())
    ] * 2
    assert sorted(row[:5] for row in classified.collect()) == sorted(expected)
    assert not uses_python_udf(classified)


def test_templates_merge_similar_paths_and_classify_unlabelled_pages(spark):
    users = [first + second for first in "klmno" for second in "pqrst"]
    labelled = [(f"blog.org/{user}/tag/{n}", True) for n, user in enumerate(users)]
    labelled += [(f"blog.org/{user}/post/{n}", n == 0) for n, user in enumerate(users)]
    labelled += [("tiny.org/ads/1", True), ("tiny.org/ads/2", True)]
    expected = {
        "blog.org/newcomer/tag/77": ("block", "/*/tag/{n}", 26 / 27),
        "blog.org/newcomer/post/77": ("allow", "/*/post/{n}", 2 / 27),
        "blog.org/newcomer/about": ("allow", "/*/*", 0.5),
        "other.org/newcomer/tag/77": ("allow", "/newcomer/tag/{n}", 0.5),
        "tiny.org/ads/3": ("allow", "/ads/{n}", 0.75),
    }
    rows = [(url, None) for url in expected] + labelled
    pages = pages_frame(
        spark, [(n, f"http://{url}", spam) for n, (url, spam) in enumerate(rows)]
    )
    classified = (
        classify_urls(pages, create_rule_table(spark, []), col("spam"))
        .orderBy("page_id")
        .collect()
    )
    for row, (verdict, template, purity) in zip(classified, expected.values()):
        assert (row.verdict, row.template, row.purity) == (
            verdict,
            template,
            pytest.approx(purity),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            pages_frame(spark, []), create_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
