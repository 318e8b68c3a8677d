"""URL allowlist/blocklist filtering using a trie of reversed host labels and path segments.

URLs are parsed with Spark expressions. The trie is broadcast and traversed once per URL, so the
cost depends on URL length rather than the number of rules, and no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.corpus import ascii_lower, read_corpus

ALLOW, BLOCK = "allow", "block"
# The trie has at most one edge per rule character, so this bounds the broadcast size.
MAX_RULE_CHARS = 32_000_000
URL_PARTS = r"://([^/?#]*)([^?#]*)"
PATH_SEGMENT = re.compile(r"[^/]*/")


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


CRAWL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _build_trie(rules: Iterable[UrlRule]) -> tuple[dict, dict]:
    """Return the trie's edges, ``(node, token) -> node``, and the rules that end at each node.

    A token is a host label or a path segment with its trailing slash. The text after a rule's last
    slash is a segment prefix. Each node's rules are indexed by prefix length, then by prefix.
    """
    edges, rules_by_node, total_chars = {}, {}, 0
    for verdict, host, path in rules:
        total_chars += len(host) + len(path)
        if total_chars > MAX_RULE_CHARS:
            raise ValueError(
                f"rules of over {MAX_RULE_CHARS} characters are too many to broadcast"
            )
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{host}{path} must {ALLOW} or {BLOCK}, not {verdict!r}")
        host = host.encode().lower().decode()
        node = 0
        prefix = path.rpartition("/")[2]
        for token in [*reversed(host.split(".")), *PATH_SEGMENT.findall(path)]:
            node = edges.setdefault((node, token), len(edges) + 1)
        rules_by_prefix = rules_by_node.setdefault(node, {}).setdefault(len(prefix), {})
        ranked_rule = (len(host + path), verdict == BLOCK, host + path, verdict)
        rules_by_prefix[prefix] = max(
            ranked_rule, rules_by_prefix.get(prefix, ranked_rule)
        )
    return edges, rules_by_node


def _find_matching_rules(
    edges: dict, rules_by_node: dict, host: str, path: str
) -> Iterator[tuple]:
    host_node, segments = 0, path.split("/")
    for label in reversed(host.split(".")):
        node = host_node = edges.get((host_node, label))
        if host_node is None:
            return
        for segment in segments:
            for length, rules_by_prefix in rules_by_node.get(node, {}).items():
                if segment[:length] in rules_by_prefix:
                    yield rules_by_prefix[segment[:length]]
            node = edges.get((node, segment + "/"))
            if node is None:
                break


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host (including any user info and port) and the path.

    Both are empty if the URL does not contain ``://``.
    """
    url = F.coalesce(url.cast("string"), F.lit(""))
    return ascii_lower(F.regexp_extract(url, URL_PARTS, 1)), F.regexp_extract(
        url, URL_PARTS, 2
    )


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    id_column: str = "page_id",
) -> DataFrame:
    """Return the id, ``host``, ``path``, matched ``rule`` and ``verdict`` for each row's ``url``.

    The longest matching rule applies, and block takes precedence on ties. If no rule matches, as
    with a null or empty URL, ``rule`` is null and the verdict is ``default``. Rows are evaluated
    independently with no limit on URL length, so null ids and duplicate rows are preserved and
    empty input produces empty output.
    """
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules))
    no_match = (0, False, None, default)

    @F.arrow_udf("rule string, verdict string")
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        matches = [
            max(_find_matching_rules(*trie.value, *url), default=no_match)[2:]
            for url in urls
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = split_url(F.col("url"))
    parsed = pages.select(id_column, host.alias("host"), path.alias("path"))
    return parsed.withColumn("judged", match_urls("host", "path")).select(
        *parsed.columns, "judged.*"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each crawled page's URL against ``CRAWL_RULES``."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), CRAWL_RULES)


PAGE_URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
