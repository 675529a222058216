"""Expressions that extract fact-check claim fields and map free-text ratings to verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvet.functions.json import is_rewritten, raw_json_at, original_text, value_at

HTTP_OK = 200
UNKNOWN_RATING = "Unknown"

# Claim fields included in reports: column name -> (path within the claim, default if missing).
CLAIM_FIELDS = {
    "claim_text": (("text",), "N/A"),
    "rating": (("claimReview", 0, "textualRating"), UNKNOWN_RATING),
    "source": (("claimReview", 0, "publisher", "name"), "Unknown Source"),
    "url": (("claimReview", 0, "url"), "#"),
}

FALSE, TRUE, UNVERIFIABLE = VERDICTS = ("false", "true", "unverifiable")


def _claim_value(name: str, claim: Column) -> Column:
    steps = (
        f"[{step}]" if isinstance(step, int) else f".{step}"
        for step in CLAIM_FIELDS[name][0]
    )
    return value_at(claim, f"${''.join(steps)}")


def needs_source(claim: Column) -> Column:
    """Check whether ``claim_field`` needs the claim's raw JSON."""
    return F.exists(
        F.array(*(_claim_value(name, claim) for name in CLAIM_FIELDS)), is_rewritten
    )


def claim_field(name: str, claim: Column, raw_json: Column) -> Column:
    """Extract one of ``CLAIM_FIELDS`` from a parsed claim and its ``raw_json``. Only the first review is read."""
    path, default = CLAIM_FIELDS[name]
    return F.coalesce(
        original_text(_claim_value(name, claim), raw_json_at(raw_json, *path)),
        F.lit(default),
    )


def or_unknown(rating: Column | str) -> Column:
    return F.coalesce(rating, F.lit(UNKNOWN_RATING))


def verdict(rating: Column | str) -> Column:
    """Classify a free-text rating as ``false``, ``true`` or ``unverifiable``.

    This display heuristic only matches the two English substrings, checking "false" first. As a
    result, "Not true" maps to true, and ratings in other languages map to unverifiable.
    """
    rating_lower = F.lower(rating)
    return (
        F.when(rating_lower.contains(FALSE), FALSE)
        .when(rating_lower.contains(TRUE), TRUE)
        .otherwise(UNVERIFIABLE)
    )


def count_verdicts(*verdicts: str) -> list[Column]:
    """Build an ``n_<verdict>`` count aggregate for each given value of the ``verdict`` column."""
    return [
        F.count_if(F.col("verdict") == name).alias(f"n_{name}") for name in verdicts
    ]
