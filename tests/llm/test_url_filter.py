"""Tests for the trie-based URL filter against reference SQL and hand-written cases."""

import pytest

from reelwright.llm import url_filter
from reelwright.llm.url_filter import (
    CRAWL_RULES,
    PAGE_URL_VERDICTS_SQL,
    UrlRule,
    filter_urls,
    page_url_verdicts,
)
from reelwright.scratch import create_small_dataframe
from tests.llm.texts import query_corpus
from tests.support import assert_same_rows, collect_rows


def pages(spark, urls):
    rows = [(None, url, "extra", "extra") for url in urls]
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, host string, judged string"
    )


def test_sample_matches_sql(spark, large_sample_dir):
    expected = query_corpus(large_sample_dir, "pages", PAGE_URL_VERDICTS_SQL)
    assert_same_rows(page_url_verdicts(spark, large_sample_dir), expected)


def test_handles_edge_case_urls(spark):
    long_path = "/x" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?q=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://É.Example.NET/en/a#b": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/en": ("example.net", "/en", "net/", "block"),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://myexample.net/en/\n": ("myexample.net", "/en/\n", "net/", "block"),
        "://example.com/de/?to=x://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        f"x://net{long_path}": ("net", long_path, "net/", "block"),
    }
    actual = filter_urls(pages(spark, [*cases, *cases]), CRAWL_RULES)
    assert_same_rows(actual, [(None, *row) for row in cases.values()] * 2)
    assert not collect_rows(filter_urls(pages(spark, []), CRAWL_RULES))


def test_matches_partial_path_segments_and_applies_rule_precedence(spark):
    rules = [
        ("allow", "a.org", "/ad"),
        ("block", "ORG", "/admin/logs"),
        ("block", "org", "/adve"),
    ]
    urls = [f"x://a.org{path}" for path in ("/ads/1", "/admin/logs2", "/advert", "/a")]
    actual = filter_urls(
        pages(spark, urls), [UrlRule(*rule) for rule in rules], default="block"
    )
    expected = [
        ("/ads/1", "a.org/ad", "allow"),
        ("/admin/logs2", "org/admin/logs", "block"),
    ]
    expected += [("/advert", "org/adve", "block"), ("/a", None, "block")]
    assert_same_rows(actual.select("path", "rule", "verdict"), expected)


def test_rejects_rules_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARS", 10)
    with pytest.raises(ValueError, match="too many"):
        filter_urls(pages(spark, []), CRAWL_RULES)
