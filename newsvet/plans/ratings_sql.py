"""DuckDB SQL equivalents of the queries in ``plans.ratings``."""

from newsvet.plans.requests_sql import (
    CURRENT_REPLIES,
    RATED_REQUESTS,
    REPLIES,
    REQUESTS,
    verdict_sql,
)

FIRST_RATINGS = (
    f"SELECT title, response_id, status, fake_news_rating FROM ({CURRENT_REPLIES})"
)

FLATTEN_CLAIMS = f"""
SELECT title, claim_no::INT AS claim_no,
       coalesce(claim ->> '$.text', 'N/A') AS claim_text,
       coalesce(claim ->> '$.claimReview[0].textualRating', 'Unknown') AS rating,
       {verdict_sql("rating")} AS verdict,
       coalesce(claim ->> '$.claimReview[0].publisher.name', 'Unknown Source') AS source,
       coalesce(claim ->> '$.claimReview[0].url', '#') AS url
FROM (SELECT title, unnest(claims) AS claim, generate_subscripts(claims, 1) AS claim_no FROM ({CURRENT_REPLIES}))
"""

PUBLISHER_VERDICTS = f"""
SELECT *, n_first / sum(n_first) OVER () AS first_share
FROM (SELECT source, count(*) AS n_claims, count(DISTINCT title) AS n_titles,
             count(*) FILTER (verdict = 'false') AS n_false,
             count(*) FILTER (verdict = 'true') AS n_true,
             count(*) FILTER (verdict = 'unverifiable') AS n_unverifiable,
             count(*) FILTER (claim_no = 1) AS n_first
      FROM ({FLATTEN_CLAIMS}) GROUP BY source)
"""

_REQUEST_COUNTS = (
    f"SELECT title, count(*) AS n_requests FROM ({REQUESTS}) GROUP BY title"
)

DISPUTED_HEADLINES = f"""
SELECT t.*, CASE WHEN n_false > n_true THEN 'false' WHEN n_true > n_false THEN 'true' ELSE 'tie' END AS majority,
       coalesce(n_requests, 0) AS n_requests
FROM (SELECT title, count(*) AS n_claims, count(*) FILTER (verdict = 'false') AS n_false,
             count(*) FILTER (verdict = 'true') AS n_true, count(DISTINCT source) AS n_sources,
             arg_min(verdict, claim_no) AS first_verdict
      FROM ({FLATTEN_CLAIMS}) GROUP BY title) t
LEFT JOIN ({_REQUEST_COUNTS}) USING (title)
WHERE n_false > 0 AND n_true > 0
"""

FACTCHECK_LOOKUP = f"""
SELECT title, n_requests, response_id, status, body,
       CASE WHEN response_id IS NULL THEN 'no_reply' WHEN status = 200 THEN 'answered' ELSE 'failed' END AS outcome
FROM ({_REQUEST_COUNTS}) LEFT JOIN ({CURRENT_REPLIES}) USING (title)
WHERE title <> ''
"""

FACTCHECK_OUTCOMES_HOURLY = f"""
SELECT *, (n_timeouts + n_errors + n_unreadable) / n_calls AS failure_rate
FROM (SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_calls,
             count(*) FILTER (status IS NULL) AS n_timeouts,
             count(*) FILTER (status <> 200) AS n_errors,
             count(*) FILTER (status = 200 AND reply IS NULL) AS n_unreadable,
             count(*) FILTER (len(claims) > 0) AS n_with_claims,
             count(*) FILTER (reply IS NOT NULL AND len(claims) = 0) AS n_without_claims
      FROM ({REPLIES}) GROUP BY hour_start)
"""

RATING_CHANGES = f"""
SELECT *, list_sort([{verdict_sql("old_rating")}, {verdict_sql("new_rating")}]) = ['false', 'true'] AS overturned
FROM (SELECT response_id, title, fetched_at,
             lag(fake_news_rating) OVER (PARTITION BY title ORDER BY response_id) AS old_rating,
             fake_news_rating AS new_rating
      FROM ({REPLIES}) WHERE title IS NOT NULL AND status = 200)
WHERE old_rating <> new_rating
"""

ENRICH_REQUESTS = (
    f"SELECT seq, title, content, fake_news_rating, verdict FROM ({RATED_REQUESTS})"
)

HEADLINE_VERDICTS = f"""
SELECT title, count(*) AS n_requests, fake_news_rating, verdict FROM ({RATED_REQUESTS}) WHERE title <> '' GROUP BY ALL
"""

RATING_AS_OF_REQUEST = f"""
WITH replies AS (
    SELECT * FROM ({REPLIES}) QUALIFY response_id = max(response_id) OVER (PARTITION BY title, fetched_at))
SELECT m.seq, m.title, r.response_id, coalesce(r.fake_news_rating, 'Unknown') AS rating_then,
       m.fake_news_rating AS rating_now, rating_then <> rating_now AS changed
FROM (SELECT * FROM ({RATED_REQUESTS}) WHERE title <> '') m
ASOF LEFT JOIN replies r ON m.title = r.title AND m.sent_at >= r.fetched_at
"""

REFRESHED_RATINGS = f"""
WITH fresh AS (SELECT title, arg_max(fake_news_rating, response_id) AS rating
               FROM ({REPLIES}) WHERE fake_news_rating <> 'Unknown' GROUP BY title)
SELECT doc_id, old_rating, coalesce(rating, old_rating) AS fake_news_rating, version + updated::INT AS version, updated
FROM (SELECT doc_id, version, fake_news_rating AS old_rating, rating,
             rating IS NOT NULL AND rating IS DISTINCT FROM fake_news_rating AS updated
      FROM rated_articles LEFT JOIN fresh USING (title))
"""


def _written_documents_sql(condition: str) -> str:
    return f"""
SELECT title, arg_max_null(content, seq) AS content, max(seq) AS last_seq, fake_news_rating, count(*) AS version
FROM ({RATED_REQUESTS}) WHERE title <> '' AND {condition} GROUP BY title, fake_news_rating
"""


RATINGS_STORE_AFTER_REQUESTS = f"""
WITH written AS ({_written_documents_sql("true")})
SELECT w.title AS doc_id, w.title, w.content, w.fake_news_rating, w.version + coalesce(a.version, 0) AS version
FROM written w LEFT JOIN rated_articles a ON a.doc_id = w.title
UNION ALL
SELECT doc_id, a.title, a.content, a.fake_news_rating, a.version
FROM rated_articles a ANTI JOIN written w ON a.doc_id = w.title
"""

RATINGS_STORE_WITHOUT_BACKLOG = _written_documents_sql(
    f"seq >= (SELECT min(seq) FROM ({REQUESTS}) GROUP BY sent_at::DATE ORDER BY sent_at::DATE DESC LIMIT 1)"
)

RATING_SHARE_AFTER_REQUESTS = f"""
SELECT coalesce(fake_news_rating, 'Unknown') AS rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({RATINGS_STORE_AFTER_REQUESTS}) GROUP BY rating
"""
