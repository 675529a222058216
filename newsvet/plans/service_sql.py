"""DuckDB SQL equivalents of the ``plans.service`` queries."""

from newsvet.plans.files_sql import LOADED_DOCUMENTS
from newsvet.plans.ratings_sql import (
    FIRST_RATINGS,
    FLATTEN_CLAIMS,
    HEADLINE_VERDICTS,
    RATINGS_STORE_WITHOUT_BACKLOG,
)
from newsvet.plans.requests_sql import LATEST_REQUESTS, REQUESTS, RESULTS
from newsvet.plans.search_sql import SERVED_SUBMISSIONS, hits_sql
from newsvet.plans.stores_sql import DASHBOARD_PANELS
from newsvet.plans.text_sql import CONTENT_BIGRAMS

_RELAYED_RESULTS = f"""
SELECT seq, title, content, doc ->> '$.fake_news_rating' AS fake_news_rating FROM ({RESULTS}) WHERE doc IS NOT NULL
"""

LIVE_PANELS = f"""
WITH written AS MATERIALIZED (SELECT title AS doc_id, fake_news_rating FROM ({RATINGS_STORE_WITHOUT_BACKLOG})),
final_ratings AS MATERIALIZED (
    SELECT * FROM rated_articles ANTI JOIN written USING (doc_id)
    UNION ALL BY NAME SELECT * FROM written
    UNION ALL BY NAME SELECT * FROM ({_RELAYED_RESULTS})),
final_topics AS MATERIALIZED (
    SELECT * FROM topic_articles
    UNION ALL BY NAME SELECT title, bigrams FROM ({REQUESTS}) JOIN ({CONTENT_BIGRAMS}) USING (seq))
SELECT * FROM ({DASHBOARD_PANELS.replace("rated_articles", "final_ratings").replace("topic_articles", "final_topics")})
WHERE panel IN ('rating_share', 'verdict_counts', 'top_titles', 'top_bigrams')
"""

ANSWERS_FROM_UPDATED_STORE = f"""
WITH written AS MATERIALIZED (
    SELECT seq, title, content FROM ({REQUESTS}) WHERE title <> '' QUALIFY seq = max(seq) OVER (PARTITION BY title)),
updated AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY era, seq) AS place, *
    FROM (SELECT 1 AS era, 'rated_articles' AS source, a.seq, a.title, a.content
          FROM rated_articles a ANTI JOIN written w ON w.title = doc_id
          UNION ALL SELECT 2, 'result_messages', seq, title, content FROM ({_RELAYED_RESULTS})
          UNION ALL SELECT 3, 'request_messages', * FROM written))
SELECT submission_id, s.title, u.source AS hit_source, u.seq AS hit_seq, u.title AS hit_title,
       u.content AS hit_content, score,
       coalesce(nullif(u.content, ''), nullif(claim_text, ''),
                '⚠ Nessun contenuto disponibile per ''' || s.title || '''.') AS content,
       CASE WHEN u.content <> '' THEN 'stored' WHEN claim_text <> '' THEN 'claim' ELSE 'placeholder' END AS origin
FROM (SELECT DISTINCT submission_id, title FROM submissions WHERE title <> '') s
LEFT JOIN ({hits_sql(1, documents="SELECT place AS doc_id, place AS seq, title FROM updated")}) h ON h.title = s.title
LEFT JOIN updated u ON u.place = h.doc_id
LEFT JOIN ({FLATTEN_CLAIMS}) c ON c.title = s.title AND claim_no = 1
"""

STORE_AFTER_ALL_PUBLISHERS = f"""
WITH published AS (
    SELECT 1 AS turn, 'republished' AS last_source, seq, title, content FROM rated_articles
    UNION ALL SELECT 2, 'submitted', submission_id, title, content FROM ({SERVED_SUBMISSIONS})
    UNION ALL SELECT 3, 'sent', seq, title, content FROM ({REQUESTS})),
written AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY title) AS n_archived FROM published WHERE title <> ''
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY turn DESC, seq DESC) = 1)
SELECT w.title AS doc_id, w.title, w.content, coalesce(r.fake_news_rating, 'Unknown') AS fake_news_rating,
       n_archived + coalesce(a.version, 0) AS version, last_source, n_archived
FROM written w LEFT JOIN ({FIRST_RATINGS}) r ON r.title = w.title LEFT JOIN rated_articles a ON a.doc_id = w.title
UNION ALL
SELECT doc_id, a.title, a.content, fake_news_rating, version, NULL, 0
FROM rated_articles a ANTI JOIN written w ON w.title = doc_id
"""

# Excludes implementation-dependent columns: generated IDs, positions and learned weights.
DOCUMENTS_AFTER_RESUMING = f"""
WITH loaded AS MATERIALIZED (SELECT doc_id AS ref, * EXCLUDE (doc_id, topic_distribution) FROM ({LOADED_DOCUMENTS})),
written AS MATERIALIZED (
    SELECT 'rated_articles' AS index_name, title AS ref, version, title, content, fake_news_rating
    FROM ({LATEST_REQUESTS}) JOIN ({HEADLINE_VERDICTS}) USING (title))
SELECT 'bulk' AS source, * FROM loaded ANTI JOIN written USING (index_name, ref)
UNION ALL BY NAME
SELECT 'request' AS source, w.* REPLACE (w.version + coalesce(l.version, 0) AS version)
FROM written w LEFT JOIN loaded l ON l.index_name = w.index_name AND l.ref = w.ref
UNION ALL BY NAME
SELECT 'request' AS source, 'topic_articles' AS index_name, seq::VARCHAR AS ref, 1 AS version, title, content, bigrams
FROM ({REQUESTS}) JOIN ({CONTENT_BIGRAMS}) USING (seq)
"""
