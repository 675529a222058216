"""Content resolution and verification reports for submitted headlines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.sequence import LAST_ERA, seq_in_era
from newsvet.functions.text import is_non_empty, null_if_empty
from newsvet.operators.factchecks import FactCheckSource, flatten_claims
from newsvet.operators.graphs import find_roots
from newsvet.operators.ordering import forward_fill
from newsvet.operators.partitioning import skew_join
from newsvet.operators.requests import distinct_titles, filter_valid_titles
from newsvet.operators.search import TitleSearch
from newsvet.operators.title_index import TitleIndex
from newsvet.scratch import materialize

# Fallback content for a headline with no stored or claim text; %s is replaced with the headline.
PLACEHOLDER = "⚠ Nessun contenuto disponibile per '%s'."


def get_accepted_submissions(submissions: DataFrame) -> DataFrame:
    """Return submissions with a valid title, deduplicating redelivered rows."""
    return filter_valid_titles(submissions).distinct()


def as_requests(resolved: DataFrame) -> DataFrame:
    """Convert resolved submissions to requests, with the id as ``seq`` and the submission time as ``sent_at``."""
    return resolved.withColumn("seq", F.col("submission_id")).withColumnRenamed(
        "submitted_at", "sent_at"
    )


def _fill_missing_content(
    df: DataFrame, checker: FactCheckSource, placeholder: str
) -> DataFrame:
    """Fill null or empty ``content`` with the first claim's text, falling back to the placeholder.

    Only headlines without content are sent to the fact-check source. ``origin`` records which text was used.
    """
    df = materialize(df)
    claims = flatten_claims(
        checker(distinct_titles(df.where(~is_non_empty("content"))))
    )
    first_claims = claims.where(F.col("claim_no") == 1).select("title", "claim_text")
    content = F.coalesce(
        null_if_empty("content"),
        null_if_empty("claim_text"),
        F.format_string(placeholder, "title"),
    )
    origin = (
        F.when(is_non_empty("content"), "stored")
        .when(is_non_empty("claim_text"), "claim")
        .otherwise("placeholder")
    )
    return (
        skew_join(df, first_claims, "title")
        .withColumns({"content": content, "origin": origin})
        .drop("claim_text")
    )


def resolve_content(
    submissions: DataFrame,
    matches: DataFrame,
    checker: FactCheckSource,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Add ``content`` and its ``origin`` to accepted submissions, using a single store snapshot.

    ``matches`` is the ``ArticleMatcher`` output for their distinct titles. Content comes from the top
    stored match if it has any. Lower-ranked matches are never used as a fallback.
    """
    matched_content = matches.select("title", "hit.content")
    return skew_join(
        submissions,
        _fill_missing_content(matched_content, checker, placeholder),
        "title",
    )


def _find_sequential_hits(submissions: DataFrame, index: TitleIndex) -> DataFrame:
    """Add the ``doc_id`` of the best match among the documents that exist as of each submission.

    A submission creates a document keyed by its title; ``is_first`` flags the first submission per title.
    """
    submission_seq = seq_in_era(LAST_ERA, F.col("submission_id"))
    first_ids = submissions.groupBy("title").agg(
        F.min("submission_id").alias("submission_id")
    )
    new_docs = first_ids.select(
        F.col("title").alias("doc_id"), "title", submission_seq.alias("seq")
    )
    search = TitleSearch(index.with_uncounted(new_docs), earlier_only=True)
    hits = search.hits(
        submissions.withColumn("before", submission_seq), "submission_id"
    )
    joined = submissions.join(hits, "submission_id", "left")
    flagged = joined.join(
        first_ids.select("submission_id", F.lit(True).alias("is_first")),
        "submission_id",
        "left",
    )
    return materialize(
        flagged.select(
            *submissions.columns, "doc_id", F.isnotnull("is_first").alias("is_first")
        )
    )


def _build_sequential_parent_links(hits: DataFrame) -> DataFrame:
    """Link each submission to the latest earlier submission that changed its matched document's content."""
    is_noop_write = F.col("doc_id").eqNullSafe(F.col("title")) & ~F.col("is_first")
    writes = hits.where(~is_noop_write).select(
        F.col("title").alias("doc_id"),
        "submission_id",
        F.col("submission_id").alias("writer"),
    )
    reads = hits.where(F.isnotnull("doc_id")).select("doc_id", "submission_id")
    # Reads have a null writer, so a submission's read sorts before its own write.
    events = writes.unionByName(reads, allowMissingColumns=True)
    filled = forward_fill(
        events, "doc_id", ["submission_id", "writer"], "writer", "parent"
    )
    linked_reads = filled.where(F.isnull("writer") & F.isnotnull("parent"))
    return materialize(
        linked_reads.select(F.col("submission_id").alias("node"), "parent")
    )


def resolve_content_sequentially(
    submissions: DataFrame,
    index: TitleIndex,
    read_articles: Callable[[DataFrame], DataFrame],
    checker: FactCheckSource,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Resolve content like ``resolve_content``, but also match documents written by earlier submissions.

    Processing submissions one at a time would not scale. Instead, a single batch search matches each
    against the documents that precede it, and content is propagated from the root of each dependency chain.
    ``borrowed_from`` is the submission that stored the content. ``read_articles`` fetches indexed
    articles by ``doc_id``.

    Term statistics come from ``index`` as of before the first submission, so no result depends
    on a later submission. Ties are broken in favor of the earliest created document.
    """
    hits = _find_sequential_hits(submissions, index)
    parent_links = _build_sequential_parent_links(hits)
    lineage = parent_links.join(find_roots(parent_links), "node").withColumnRenamed(
        "node", "submission_id"
    )
    roots = hits.join(lineage, "submission_id", "left_anti")
    articles = read_articles(hits.select("doc_id").distinct())
    roots = skew_join(roots, articles.select("doc_id", "content"), "doc_id").select(
        *submissions.columns, "content"
    )
    roots = materialize(_fill_missing_content(roots, checker, placeholder))
    root_content = roots.select(F.col("submission_id").alias("root"), "content")
    descendants = skew_join(
        hits.join(lineage, "submission_id"), root_content, "root"
    ).select(
        *submissions.columns,
        "content",
        F.lit("stored").alias("origin"),
        F.col("parent").alias("borrowed_from"),
    )
    return descendants.unionByName(roots, allowMissingColumns=True)


def verification_report(
    headlines: DataFrame, matches: DataFrame, checker: FactCheckSource
) -> DataFrame:
    """Return one row per distinct headline and claim, with the headline's best stored match.

    A headline without claims has one row with ``claim_no`` 0. The match and the claims are both optional.
    """
    matches = matches.select(
        "title",
        F.isnotnull("score").alias("found"),
        F.col("hit.doc_id").alias("hit_doc_id"),
        F.col("hit.content").alias("hit_content"),
    )
    report = matches.join(flatten_claims(checker(headlines)), "title", "left").fillna(
        {"claim_no": 0}
    )
    return report.select(
        "title",
        "claim_no",
        "found",
        "hit_doc_id",
        "hit_content",
        "claim_text",
        "rating",
        "verdict",
        "source",
        "url",
    )
