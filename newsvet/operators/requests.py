"""Fact-check requests: the service's JSON input messages, each with a headline and body text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.json import json_object
from newsvet.functions.text import is_non_empty, null_if_empty
from newsvet.functions.times import utc_day
from newsvet.operators.ordering import latest_by_key
from newsvet.operators.parsing import with_json_object

REQUEST_SCHEMA = "title string, content string"

# The field that each job requires.
REQUIRED_FIELDS = {"ratings": "title", "topics": "content"}

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def decode_requests(messages: DataFrame) -> DataFrame:
    """Decode the ``value`` bytes of a batch or streaming DataFrame, adding ``parsed``, ``title`` and ``content``.

    Messages that are not a single JSON object are kept, with ``parsed`` set to false and null fields.
    """
    parsed = with_json_object(
        messages, F.col("value").cast("string"), REQUEST_SCHEMA, "request"
    )
    return parsed.select(
        *messages.columns,
        F.isnotnull("request").alias("parsed"),
        "request.title",
        "request.content",
    )


def encode_requests(requests: DataFrame) -> DataFrame:
    """Replace ``title`` and ``content`` with a serialized message ``key`` and ``value``.

    The title is the key, so that a partitioned broker keeps each headline's requests in order.
    """
    encoded = {
        "key": F.col("title").cast("binary"),
        "value": json_object("title", "content").cast("binary"),
    }
    return requests.withColumns(encoded).drop("title", "content")


def filter_valid_titles(df: DataFrame) -> DataFrame:
    """Return the rows whose title is neither null nor empty. Whitespace is not trimmed."""
    return df.where(F.col("title") != "")


def filter_missing_titles(df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_titles`` drops, with the rejection ``reason``."""
    reason = F.when(F.isnull("title"), "missing").otherwise("empty")
    return df.where(~is_non_empty("title")).withColumn("reason", reason)


def filter_valid_content(df: DataFrame) -> DataFrame:
    """Return the rows whose content is neither null nor empty. Whitespace is not trimmed."""
    return df.where(F.col("content") != "")


def distinct_titles(df: DataFrame) -> DataFrame:
    return filter_valid_titles(df).select("title").distinct()


def request_counts(requests: DataFrame) -> DataFrame:
    """Count the requests per headline as ``n_requests``."""
    return (
        filter_valid_titles(requests)
        .groupBy("title")
        .agg(F.count("*").alias("n_requests"))
    )


def get_rejected_requests(
    requests: DataFrame, jobs: Sequence[str] = tuple(REQUIRED_FIELDS)
) -> DataFrame:
    """Return one row per decoded message and job that rejects it, with the reason and the raw payload."""
    checks = []
    for job in jobs:
        field = F.col(REQUIRED_FIELDS[job])
        reason = (
            F.when(~F.col("parsed"), "malformed")
            .when(field.isNull(), "missing")
            .when(field == "", "empty")
        )
        checks.append(F.struct(F.lit(job).alias("job"), reason.alias("reason")))
    return requests.select("seq", "sent_at", "value", F.inline(F.array(*checks))).where(
        F.isnotnull("reason")
    )


def latest_requests(requests: DataFrame) -> DataFrame:
    """Compact a request log to the latest message per headline, with counts of messages and distinct contents."""
    content_stats = (
        filter_valid_titles(requests)
        .groupBy("title", "content")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.max_by("sent_at", "seq").alias("last_sent_at"),
            F.count("*").alias("version"),
        )
    )
    latest = latest_by_key(
        content_stats,
        ["title"],
        ["last_seq"],
        first_seq=F.min("first_seq"),
        version=F.sum("version"),
        n_contents=F.count("content"),
    )
    return latest.select(
        "title",
        "content",
        "first_seq",
        "last_seq",
        "last_sent_at",
        "version",
        "n_contents",
    )


def estimate_distinct(requests: DataFrame) -> DataFrame:
    """Estimate distinct title and content counts per UTC day and overall (period ``all``).

    The messages are read once; the overall estimates come from merging the daily sketches.
    """
    fields = {"titles": "title", "contents": "content"}
    daily = requests.groupBy(utc_day("sent_at").alias("day")).agg(
        F.count("*").alias("n_messages"),
        *(
            F.hll_sketch_agg(null_if_empty(field), _SKETCH_BITS).alias(name)
            for name, field in fields.items()
        ),
    )
    periods = daily.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    return periods.groupBy("period").agg(
        F.sum("n_messages").alias("n_messages"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in fields),
    )
