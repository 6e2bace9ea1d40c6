from __future__ import annotations

import re
import string
from collections import Counter
from itertools import product

from ringtrace.llm import queries
from ringtrace.llm.url_filters import RULES_SCHEMA, index_rules, evaluate_urls
from ringtrace.runtime.session import create_small_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import records, rows

PAGE_SCHEMA = "page_id long, url string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Synthetic test data.
HOSTS = [
    "example.org",
    "WWW.Example.ORG",
    "notexample.org",
    "example.org:80",
    "org",
    "É.com",
    "",
]
PATHS = [
    "",
    "/",
    "/en/1",
    "/en/12?x=/es/",
    "/EN/1",
    "/es",
    "/es/\n#a",
    "?u=x://a.com/de/",
    "/de/",
]
URLS = [
    None,
    "",
    "example.org/es/",
    *(f"x://{host}{path}" for host, path in product(HOSTS, PATHS)),
]


def brute_force_match_url(url: str | None, rules: dict[str, str]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(ASCII_LOWERCASE_MAP)

    def matches_url(rule: str) -> bool:
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )

    return host, path, max(filter(matches_url, rules), key=len, default=None)


def get_matched_rules(spark, urls, rules) -> list[tuple]:
    pages_df = create_small_dataframe(spark, enumerate(urls), PAGE_SCHEMA)
    verdicts_df = evaluate_urls(
        pages_df, create_small_dataframe(spark, rules, RULES_SCHEMA)
    )
    return rows(verdicts_df.orderBy("page_id").select("pattern", "verdict"))


def test_indexed_lookup_matches_brute_force_on_edge_case_urls(spark):
    pages = [*enumerate(URLS), *[(None, URLS[5])] * 2, (0, URLS[5]), (None, None)]
    rules_df = create_small_dataframe(
        spark, [(*rule, 0) for rule in queries.SITE_RULES.items()], RULES_SCHEMA
    )
    verdicts_df = evaluate_urls(
        add_conflicting_columns(create_small_dataframe(spark, pages, PAGE_SCHEMA)),
        rules_df,
    )
    expected = [
        (page_id, *brute_force_match_url(url, queries.SITE_RULES))
        for page_id, url in pages
    ]
    assert Counter(
        rows(verdicts_df.select("page_id", "host", "path", "pattern"))
    ) == Counter(expected)


def test_wildcards_token_boundaries_and_literal_punctuation(spark):
    patterns = [
        "*^casino^*",
        "*/*.exe^",
        "ads*.example",
        "*track*",
        "Shop.Example/a+b(",
    ]
    cases = {
        "http://big-casino.example/": "*^casino^*",
        "http://casinos.example/casino": None,
        "http://a.example/get/x.exe": "*/*.exe^",
        "http://a.example/x.exec": None,
        "http://cdn.ads7.example": "ads*.example",
        "http://ads7.example.org/": None,
        "http://mytracker.example/": "*track*",
        "http://shop.example/a+b(c": "Shop.Example/a+b(",
        "http://shop.example/aab(c": None,
    }
    actual = get_matched_rules(
        spark, cases, [(pattern, "block", 0) for pattern in patterns]
    )
    assert actual == [
        (pattern, "block" if pattern else "allow") for pattern in cases.values()
    ]


def test_priority_overrides_pattern_length_and_block_wins_ties(spark):
    rules = [
        ("org/", "allow", 1),
        ("example.org/long", "block", None),
        *[("com/", verdict, 0) for verdict in ("allow", "block", "block", None)],
        (None, "block", 9),
    ]
    actual = get_matched_rules(
        spark, ["x://example.org/long", "x://example.com/"], rules
    )
    assert actual == [("org/", "allow"), ("com/", "block")]


def test_rules_are_indexed_by_least_frequent_complete_token(spark):
    tokens_df = create_small_dataframe(
        spark, zip(["org"] * 5 + ["example"] * 3 + ["en"] * 4), "token string"
    )
    expected = {
        "example.org/en/1": "example",
        "org/es/": "es",
        "org/es": "org",
        "*ad*": "",
    }
    index_df = index_rules(
        create_small_dataframe(
            spark, [(p, "block", 0) for p in expected], RULES_SCHEMA
        ),
        tokens_df,
    )
    assert dict(rows(index_df.select("pattern", "token"))) == expected


def test_handles_empty_pages_or_rules(spark):
    assert get_matched_rules(spark, [], [("org/", "block", 0)]) == []
    assert get_matched_rules(spark, ["x://example.org/"], []) == [(None, "allow")]


def test_site_rules_take_precedence_over_blocked_topics(spark, sample_tables):
    pages_df = spark.read.parquet(f"{sample_tables}/pages.parquet").select(
        "page_id", "url"
    )
    urls = dict(rows(pages_df))
    actual = records(queries.url_verdicts(spark, sample_tables))
    assert len(actual) == len(urls)
    for page in actual:
        host, path, rule = brute_force_match_url(
            urls[page["page_id"]], queries.SITE_RULES
        )
        matched_topics = set(re.findall("[a-z0-9]+", host)) & set(
            queries.BLOCKED_TOPICS
        )
        assert (page["host"], page["path"], page["rule"]) == (host, path, rule)
        assert page["verdict"] == queries.SITE_RULES.get(
            rule, "block" if matched_topics else "allow"
        )
