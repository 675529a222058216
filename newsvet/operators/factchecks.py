"""Parse fact-check service responses, extract their claims and build reports on both."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.json import (
    raw_json_elements,
    array_elements,
    raw_json_at,
    value_at,
)
from newsvet.functions.ratings import (
    CLAIM_FIELDS,
    FALSE,
    HTTP_OK,
    TRUE,
    UNVERIFIABLE,
    VERDICTS,
    claim_field,
    count_verdicts,
    needs_source,
    verdict,
)
from newsvet.functions.times import utc_hour
from newsvet.operators.ordering import forward_fill, latest_by_key
from newsvet.operators.parsing import with_json_object
from newsvet.scratch import materialize

REPLY_SCHEMA = "claims variant"

# Takes distinct headlines in a ``title`` column. Returns at most one row per headline with ``title``,
# ``response_id``, ``status`` and ``body``. Failed calls are returned as rows rather than raised.
FactCheckSource = Callable[[DataFrame], DataFrame]


def get_latest_replies(responses: DataFrame) -> DataFrame:
    """Return the latest response for each headline, even if that call failed."""
    titled_responses = responses.where(F.isnotnull("title")).select(
        "title", "response_id", "status", "body"
    )
    return latest_by_key(titled_responses, ["title"], ["response_id"])


def _parse_replies(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``reply`` struct with ``claims``; null if the call failed or it is not a JSON object."""
    return with_json_object(
        responses,
        F.when(F.col("status") == HTTP_OK, F.col("body")),
        REPLY_SCHEMA,
        "reply",
    )


def extract_ratings(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with ``fake_news_rating``, using the first claim rather than a majority vote."""
    rating = claim_field(
        "rating",
        value_at(F.col("reply.claims"), "$[0]"),
        raw_json_at(F.col("body"), "claims", 0),
    )
    return (
        _parse_replies(responses)
        .withColumn("fake_news_rating", rating)
        .drop("body", "reply")
    )


def flatten_claims(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per claim, numbered from 1, with defaults for missing fields."""
    parsed = _parse_replies(responses).select(
        "title", "body", array_elements(F.col("reply.claims")).alias("claim")
    )
    raw_claims = F.when(
        F.exists("claim", needs_source),
        raw_json_elements(raw_json_at(F.col("body"), "claims")),
    )
    zipped = F.arrays_zip("claim", raw_claims.otherwise(F.array()).alias("text"))
    claims = parsed.select("title", F.posexplode(zipped).alias("position", "each"))
    fields = {
        name: claim_field(name, F.col("each.claim"), F.col("each.text"))
        for name in CLAIM_FIELDS
    }
    return claims.withColumns(fields).select(
        "title",
        (F.col("position") + 1).alias("claim_no"),
        "claim_text",
        "rating",
        verdict("rating").alias("verdict"),
        "source",
        "url",
    )


def look_up_headlines(
    headlines: DataFrame, factcheck_source: FactCheckSource
) -> DataFrame:
    """Join distinct headlines to their responses, with an ``outcome`` that flags failed or missing responses."""
    responses = factcheck_source(headlines.select("title"))
    responses = responses.withColumn(
        "outcome", F.when(F.col("status") == HTTP_OK, "answered").otherwise("failed")
    )
    return headlines.join(responses, "title", "left").fillna({"outcome": "no_reply"})


def rating_changes(responses: DataFrame) -> DataFrame:
    """Return successful responses whose rating differs from the headline's previous successful response."""
    successful = responses.where(F.isnotnull("title") & (F.col("status") == HTTP_OK))
    ratings = (
        extract_ratings(successful)
        .withColumnRenamed("fake_news_rating", "new_rating")
        .distinct()
    )
    history = forward_fill(
        ratings, "title", ["response_id"], "new_rating", "old_rating"
    )
    old_verdict = verdict("old_rating")
    new_verdict = verdict("new_rating")
    is_overturned = (
        (old_verdict != new_verdict)
        & (old_verdict != UNVERIFIABLE)
        & (new_verdict != UNVERIFIABLE)
    )
    return history.where(F.col("old_rating") != F.col("new_rating")).select(
        "response_id",
        "title",
        "fetched_at",
        "old_rating",
        "new_rating",
        is_overturned.alias("overturned"),
    )


def publisher_verdicts(claims: DataFrame) -> DataFrame:
    """Count each publisher's claims by verdict and compute its share of first claims, which determine ratings."""
    publisher_stats = materialize(
        claims.groupBy("source").agg(
            F.count("*").alias("n_claims"),
            F.count_distinct("title").alias("n_titles"),
            *count_verdicts(*VERDICTS),
            F.count_if(F.col("claim_no") == 1).alias("n_first"),
        )
    )
    return publisher_stats.withColumn(
        "first_share", F.col("n_first") / publisher_stats.agg(F.sum("n_first")).scalar()
    )


def disputed_headlines(claims: DataFrame, request_counts: DataFrame) -> DataFrame:
    """Return headlines with both false and true claims, a conflict that the first claim's rating does not show."""
    claim_counts = claims.groupBy("title").agg(
        F.count("*").alias("n_claims"),
        *count_verdicts(FALSE, TRUE),
        F.count_distinct("source").alias("n_sources"),
        F.min_by("verdict", "claim_no").alias("first_verdict"),
    )
    n_false = F.col("n_false")
    n_true = F.col("n_true")
    majority = (
        F.when(n_false > n_true, FALSE).when(n_true > n_false, TRUE).otherwise("tie")
    )
    disputed = claim_counts.where((n_false > 0) & (n_true > 0)).withColumn(
        "majority", majority
    )
    return disputed.join(request_counts, "title", "left").fillna({"n_requests": 0})


def hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Count service calls by UTC hour and outcome, distinguishing outages from headlines with no fact-check."""
    failure_cols = ("n_timeouts", "n_errors", "n_unreadable")
    success_cols = ("n_with_claims", "n_without_claims")
    outcome = (
        F.when(F.isnull("status"), "n_timeouts")
        .when(F.col("status") != HTTP_OK, "n_errors")
        .when(F.isnull("reply"), "n_unreadable")
        .when(F.size(array_elements(F.col("reply.claims"))) > 0, "n_with_claims")
        .otherwise("n_without_claims")
    )
    calls = (
        _parse_replies(responses)
        .select(
            "response_id",
            utc_hour("fetched_at").alias("hour_start"),
            outcome.alias("outcome"),
        )
        .distinct()
    )
    counts = (
        F.count_if(F.col("outcome") == name).alias(name)
        for name in failure_cols + success_cols
    )
    hourly = calls.groupBy("hour_start").agg(F.count("*").alias("n_calls"), *counts)
    return hourly.withColumn(
        "failure_rate", sum(map(F.col, failure_cols)) / F.col("n_calls")
    )
