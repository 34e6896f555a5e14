from pyspark.sql import functions as F

from ridegrid.functions.literals import create_local_df
from ridegrid.llm.url_filter import (
    BlockedBloomFilter,
    UrlRule,
    canonical_url,
    classify_urls,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "net"),
]


def make_urls_df(spark, urls):
    return create_local_df(spark, zip(urls), "url STRING")


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    expected = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
            True,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block", False),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block", False),
        "http://example.net": ("example.net", "", None, "allow", False),
        "http://magnet/?u=http://a.net/": ("magnet", "/", None, "allow", False),
        "https://www.É.test/spam/#top": ("www.É.test", "/spam/", None, "block", True),
        "https://É.test/spam?page=2": ("É.test", "/spam", None, "allow", False),
        "example.net/": ("", "", None, "allow", False),
        "": ("", "", None, "allow", False),
        None: ("", "", None, "allow", False),
    }
    blocklist = [
        "http://É.test/spam",
        "http://É.test/spam",
        "ftp://a.example.net/en/x?q",
        "",
        None,
    ]
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [*expected] * 2), "host PATH verdict listed"
    )
    classified_df = classify_urls(
        pages_df, with_conflicting_columns(make_urls_df(spark, blocklist), "key"), RULES
    )
    assert_same_rows(
        collect_rows(classified_df),
        [(url, "mine", *row) for url, row in expected.items()] * 2,
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    long_segment = "x" * 100_000
    equivalent_urls = [
        f"http://site.test/{long_segment}/b?a=1&b=2",
        f"HTTPS://user@WWW.Site.test.:443//{long_segment}/b/?b=2&utm_source=x&&a=1&ref=y#end",
    ]
    canonical_df = make_urls_df(spark, equivalent_urls).select(canonical_url("url"))
    assert set(collect_rows(canonical_df)) == {(f"site.test/{long_segment}/b?a=1&b=2",)}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", F.expr("string(id) AS key"))
    probed_df = BlockedBloomFilter.build(keys_df.filter("id < 10000")).probe(
        keys_df, "key", "possible"
    )
    hit_counts = dict(
        probed_df.filter("possible").groupBy(F.expr("id < 10000")).count().collect()
    )
    assert hit_counts[True] == 10_000
    assert 0 < hit_counts[False] < 300


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = spark.range(6000).selectExpr(
        "id", "concat('http://site.test/', least(id, 4000)) AS url"
    )
    classified_df = classify_urls(pages_df, pages_df.filter("id % 2 = 0"), max_blocks=1)
    blocked_ids = [
        row.id for row in classified_df.filter("verdict = 'block'").collect()
    ]
    assert sorted(blocked_ids) == [*range(0, 4000, 2), *range(4000, 6000)]


def test_empty_tables(spark):
    urls_df = make_urls_df(spark, ["http://site.test/"])
    empty_df = make_urls_df(spark, [])
    assert classify_urls(urls_df, empty_df).first().verdict == "allow"
    assert classify_urls(empty_df, urls_df).collect() == []
