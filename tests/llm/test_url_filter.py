"""Test URL filtering. All URLs in this module are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from newsvet.llm.bloom import BlockedBloomFilter
from newsvet.llm.url_filter import Rule, canonical_url, filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/fr/"),
]
BLOCKLIST_URLS = [
    "http://bad.example.com/x?b=2&a=1",
    "http://example.org/fr/1",
    "http://example.org/fr/1",
    None,
    "no url",
]
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "HTTP://A.ÉXAMPLE.Net/EN/?u=http://example.net/en/": (
        "a.Éxample.net",
        "/EN/",
        "net/",
        "block",
    ),
    "https://a.b.Example.net/en/x\ny#/de": (
        "a.b.example.net",
        "/en/x\ny",
        "example.net/en/",
        "allow",
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://example.org/fr/1": ("example.org", "/fr/1", "org/fr/", "allow"),
    "https://WWW.bad.example.com/x/?a=1&utm_source=z&b=2#top": (
        "www.bad.example.com",
        "/x/",
        None,
        "block",
    ),
    "http://bad.example.com/x?a=1": ("bad.example.com", "/x", None, "allow"),
    "http://example.com/"
    + "a" * 200_000: ("example.com", "/" + "a" * 200_000, None, "allow"),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id bigint, url string", rows))


def make_urls_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark, capsys):
    rows = [(None, "http://net/"), (0, None), *enumerate(EXPECTED_VERDICTS)]
    result_df = filter_urls(
        make_pages_df(spark, rows), make_urls_df(spark, BLOCKLIST_URLS), RULES
    )
    assert collect_sorted_rows(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == [(i, *EXPECTED_VERDICTS[url]) for i, url in rows]
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/x/")]
    assert (
        filter_urls(
            make_pages_df(spark, [(1, "http://a.org/x/")]),
            make_urls_df(spark, []),
            rules,
        )
        .first()
        .verdict
        == "block"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            make_pages_df(spark, []), make_urls_df(spark, BLOCKLIST_URLS)
        ).count()
        == 0
    )


def test_url_variants_have_same_canonical_url(spark):
    urls = [
        "http://u@www.Example.com.:80/A//?ref=x",
        "https://example.com/A#b",
        "ftp://example.com:443/A?",
    ]
    assert (
        collect_sorted_rows(
            make_urls_df(spark, urls).select(canonical_url(F.col("url")).alias("url"))
        )
        == [("example.com/A",)] * 3
    )


@pytest.mark.parametrize(
    ("max_blocks", "least", "most"), [(2**20, 0, 100), (2, 15_000, 18_000)]
)
def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, max_blocks, least, most
):
    keys_df = spark.range(20_000).selectExpr("id", "string(id) AS key")
    bloom = BlockedBloomFilter.build(
        keys_df.where("id < 2000"), "key", max_blocks=max_blocks
    )
    candidate_ids = [
        row.id
        for row in bloom.probe(keys_df, "key", "possible").where("possible").collect()
    ]
    assert set(candidate_ids) >= set(range(2000))
    assert least <= len(candidate_ids) - 2000 <= most


def test_exact_join_removes_bloom_filter_false_positives(spark):
    pages_df = spark.range(5000).selectExpr(
        "id AS page_id", "concat('http://example.com/', id) AS url"
    )
    result_df = filter_urls(pages_df, pages_df.where("page_id % 2 = 0"), bits_per_url=1)
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (i, "allow" if i % 2 else "block") for i in range(5000)
    ]
