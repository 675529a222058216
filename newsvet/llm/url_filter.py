"""Filter pages by URL using a small set of host and path rules and a block list of any size.

Uses only DataFrame functions. A Bloom filter built from the block list rules out most pages map-side.
The remaining pages are hash joined to the block list to remove false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.llm.bloom import BlockedBloomFilter
from newsvet.llm.frames import store

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAMETERS = r"(^|&)(utm_\w+|fbclid|gclid|ref)=[^&]*"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    return F.translate(_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    query_params = F.split(
        F.regexp_replace(_url_part(url, 3), _TRACKING_PARAMETERS, ""), "&"
    )
    query = F.nullif(
        F.array_join(F.sort_array(F.array_remove(query_params, "")), "&"), F.lit("")
    )
    base_url = F.concat(host, F.rtrim(url_path(url), F.lit("/")))
    return F.when(_url_part(url, 1) != "", F.concat_ws("?", base_url, query))


def _longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules take precedence on ties."""
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict, rule.name),
            reverse=True,
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _flag_blocklisted(
    pages_df: DataFrame, block_list_df: DataFrame, bits_per_url: int
) -> DataFrame:
    blocked_df = store(
        block_list_df.select(canonical_url(F.col("url")).alias("canonical"))
        .distinct()
        .dropna()
    )
    probed_df = BlockedBloomFilter.build(blocked_df, "canonical", bits_per_url).probe(
        pages_df, "canonical", "possible"
    )
    lookup_df = blocked_df.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    # Both join inputs come directly from a shuffle, so AQE can split partitions skewed by a hot URL.
    joined_df = probed_df.where("possible").join(lookup_df, "canonical", "left")
    return joined_df.unionByName(
        probed_df.where("NOT possible"), allowMissingColumns=True
    ).fillna({"listed": False})


def filter_urls(
    pages_df: DataFrame,
    block_list_df: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, listed)`` for every ``(page_id, url)`` row of ``pages_df``.

    The longest matching rule determines the verdict. If no rule matches, a page is blocked when ``block_list_df``
    contains a ``url`` with the same canonical form. A URL that is null or lacks ``://`` gets an empty host
    and path, never matches the block list, and is allowed. Duplicate pages and null ids are preserved.
    Duplicates and nulls in the block list are ignored, as are all other columns.
    """
    url = F.col("url").cast("string")
    parsed_df = pages_df.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    annotated_df = _flag_blocklisted(parsed_df, block_list_df, bits_per_url).withColumn(
        "rule", _longest_rule(rules, F.col("host"), F.col("path"))
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")
    )
    return annotated_df.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "listed",
    )
