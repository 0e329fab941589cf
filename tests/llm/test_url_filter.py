"""Tests that URL rule and blocklist matching is exact despite Bloom filter false positives."""

import re

import pytest
from pyspark.sql.functions import col

from callmetry.llm import urls
from callmetry.llm.bloom import BlockedBloomFilter
from callmetry.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.builders import rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org", "/fr/"),
]


@pytest.fixture
def pages(make):
    def build(page_urls, ids=None):
        values = list(zip(ids or range(len(page_urls)), page_urls, strict=True))
        return with_conflicting_columns(make.frame("page_id long, url string", values))

    return build


def test_applies_longest_matching_rule_then_blocklist(pages):
    cases = {
        None: ("", "", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "http://A.Example.NET/en/x?y/z#w": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?/": ("example.net", "", None, ALLOW),
        "x://É.com#://a.net/": ("É.com", "", None, ALLOW),
        "http://a\nb/c\nd": ("a\nb", "/c\nd", None, ALLOW),
        "https://www.example.com/bad/": ("www.example.com", "/bad/", None, BLOCK),
        "http://example.org/fr/bad": ("example.org", "/fr/bad", "org/fr/", ALLOW),
    }
    blocklist = pages(
        ["http://example.com/bad"] * 2 + ["http://example.org/fr/bad", None, "junk"]
    )
    result = classify_urls(pages(list(cases)), blocklist, RULES)
    assert [row[1:5] for row in rows(result)] == list(cases.values())
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))


def test_equivalent_urls_share_canonical_url_and_key(pages):
    variants = [
        "http://blog.example.com/a/b?x=1&y=2",
        "HTTPS://user@WWW.Blog.Example.com.:443//a//b/?y=2&utm_source=feed&&x=1#top",
    ]
    other_urls = ["http://example.com:8080", "http://example.com/A b", None]
    columns = urls.canonicalize_url(col("url")), urls.reversed_host_key(col("url"))
    assert [
        row[1:]
        for row in rows(pages(variants + other_urls).select("page_id", *columns))
    ] == [
        *[("blog.example.com/a/b?x=1&y=2", "com,example,blog)/a/b?x=1&y=2")] * 2,
        ("example.com:8080/", "com,example:8080)/"),
        ("example.com/A b", "com,example)/A%20b"),
        (None, ")/"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.of(
        keys.filter("id < 10000"), "key", 10_000, bits_per_key=16
    )
    hits = bloom.probe(keys, "key", "maybe").filter("maybe")
    true_positives, false_positives = hits.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and 0 < false_positives < 0.003 * 50_000


def test_false_positives_and_skew_do_not_affect_blocklist_matches(
    pages, as_on_a_cluster
):
    page_urls = [f"http://example.com/{n if n % 3 else 0}" for n in range(1500)]
    blocked_urls = page_urls[::2]
    result = classify_urls(pages(page_urls), pages(blocked_urls), bits_per_url=0.5)
    assert rows(result, "page_id", "listed") == [
        (n, url in blocked_urls) for n, url in enumerate(page_urls)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_inputs(pages):
    pages_df = pages(["http://example.com/"] * 3, ids=[7, 7, None])
    assert rows(classify_urls(pages_df, pages_df), "page_id", "verdict") == [
        (None, BLOCK),
        (7, BLOCK),
        (7, BLOCK),
    ]
    assert rows(classify_urls(pages_df, pages([])), "verdict") == [(ALLOW,)] * 3
    assert classify_urls(pages([]), pages_df).count() == 0
