"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from newsvet.plans import (
    files,
    files_sql,
    ratings,
    ratings_sql,
    requests,
    requests_sql,
    search,
    search_sql,
    service,
    service_sql,
    stores,
    stores_sql,
    text,
    text_sql,
    topics,
    topics_sql,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    service.live_service_dashboard: service_sql.LIVE_PANELS,
    service.serve_from_kept_index: service_sql.ANSWERS_FROM_UPDATED_STORE,
    service.request_fan_in: service_sql.STORE_AFTER_ALL_PUBLISHERS,
    search.check_headlines_end_to_end: search_sql.CHECKED_HEADLINES,
    search.submit_headlines: search_sql.SUBMITTED_HEADLINES,
    search.submission_stream: search_sql.SERVED_SUBMISSIONS,
    search.verification_report: search_sql.VERIFICATION_REPORT,
    search.title_index: search_sql.TITLE_INDEX,
    search.title_index_stream: search_sql.TERMS_AFTER_REQUESTS,
    search.title_search: search_sql.TITLE_SEARCH,
    search.best_hits: search_sql.BEST_HITS,
    search.strict_best_hits: search_sql.STRICT_BEST_HITS,
    search.stop_word_matches: search_sql.STOP_WORD_MATCHES,
    search.related_articles: search_sql.RELATED_ARTICLES,
    search.content_lineage: search_sql.CONTENT_LINEAGE,
    topics.request_fan_out: topics_sql.STORES_BY_TITLE,
    requests.decode_requests: requests_sql.DECODE_REQUESTS,
    requests.request_rejects: requests_sql.REQUEST_REJECTS,
    requests.latest_requests: requests_sql.LATEST_REQUESTS,
    requests.headline_families: requests_sql.HEADLINE_FAMILIES,
    requests.intake_counts_stream: requests_sql.INTAKE_COUNTS,
    requests.trending_headlines_stream: requests_sql.TRENDING_HEADLINES,
    requests.request_result_match_stream: requests_sql.REQUEST_RESULT_MATCHES,
    ratings.rating_stream: ratings_sql.RATINGS_STORE_AFTER_REQUESTS,
    ratings.rating_stream_from_latest: ratings_sql.RATINGS_STORE_WITHOUT_BACKLOG,
    ratings.rating_share_stream: ratings_sql.RATING_SHARE_AFTER_REQUESTS,
    ratings.factcheck_lookup: ratings_sql.FACTCHECK_LOOKUP,
    ratings.first_ratings: ratings_sql.FIRST_RATINGS,
    ratings.flatten_claims: ratings_sql.FLATTEN_CLAIMS,
    ratings.enrich_requests: ratings_sql.ENRICH_REQUESTS,
    ratings.headline_verdicts: ratings_sql.HEADLINE_VERDICTS,
    ratings.rating_as_of_request: ratings_sql.RATING_AS_OF_REQUEST,
    ratings.refresh_stored_ratings: ratings_sql.REFRESHED_RATINGS,
    ratings.rating_changes: ratings_sql.RATING_CHANGES,
    ratings.publisher_verdicts: ratings_sql.PUBLISHER_VERDICTS,
    ratings.disputed_headlines: ratings_sql.DISPUTED_HEADLINES,
    ratings.factcheck_outcomes_hourly: ratings_sql.FACTCHECK_OUTCOMES_HOURLY,
    text.content_tokens: text_sql.CONTENT_TOKENS,
    text.content_lemmas: text_sql.CONTENT_LEMMAS,
    text.content_bigrams: text_sql.CONTENT_BIGRAMS,
    text.lemma_gaps: text_sql.LEMMA_GAPS,
    text.bigram_vocabulary: text_sql.BIGRAM_VOCABULARY,
    text.bigram_count_vectors: text_sql.BIGRAM_COUNT_VECTORS,
    text.vocabulary_drift: text_sql.VOCABULARY_DRIFT,
    files.restore_stores_from_exports: files_sql.RESTORED_STORES,
    files.export_audit: files_sql.EXPORT_AUDIT,
    files.export_hits: files_sql.EXPORT_HITS,
    files.export_field_profile: files_sql.EXPORT_FIELD_PROFILE,
    files.bulk_rejects: files_sql.BULK_REJECTS,
    files.bulk_merge_ratings: files_sql.RATINGS_STORE_AFTER_BULK,
    files.reconcile_exports_with_bulk: files_sql.EXPORTS_AGAINST_BULK,
    files.dump_stores_to_bulk: stores_sql.UNION_STORES,
    stores.union_stores: stores_sql.UNION_STORES,
    stores.dashboard_refresh: stores_sql.DASHBOARD_PANELS,
    stores.title_key_variants: stores_sql.TITLE_KEY_VARIANTS,
    stores.store_consistency: stores_sql.STORE_CONSISTENCY,
    stores.shared_content_groups: stores_sql.SHARED_CONTENT_GROUPS,
    stores.rating_share: stores_sql.RATING_SHARE,
    stores.verdict_counts: stores_sql.VERDICT_COUNTS,
    stores.top_titles: stores_sql.TOP_TITLES,
    stores.top_bigrams: stores_sql.TOP_BIGRAMS,
    stores.rating_topic_matrix: stores_sql.RATING_TOPIC_MATRIX,
    stores.topic_weight_histogram: stores_sql.TOPIC_WEIGHT_HISTOGRAM,
    stores.dominant_topics: stores_sql.DOMINANT_TOPICS,
    stores.topic_top_bigrams: stores_sql.TOPIC_TOP_BIGRAMS,
    stores.topic_instability: stores_sql.TOPIC_INSTABILITY,
}


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected = dict.fromkeys(item.callspec.params["query"] for item in module_tests)
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, data_dir).toArrow(), query)
        for query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_rows(results[query].result(), run_sql(data_dir, STATEMENTS[query]))
