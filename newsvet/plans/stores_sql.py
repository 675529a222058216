"""DuckDB SQL equivalents of the ``plans.stores`` queries."""

from newsvet.plans.requests_sql import verdict_sql
from newsvet.plans.search_sql import terms_sql
from newsvet.plans.text_sql import STORED_BIGRAMS

_VALID_TOPIC_ARTICLES = """
SELECT *, (list_position(weights, list_max(weights)) - 1)::INT AS topic
FROM (SELECT doc_id, title, content, topic_distribution AS weights FROM topic_articles)
WHERE len(weights) = 5 AND list_count(weights) = 5 AND list_min(weights) >= 0
  AND list_max(weights) > 0 AND list_max(weights) <= 1
"""

RATING_SHARE = """
SELECT coalesce(fake_news_rating, 'Unknown') AS rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM rated_articles GROUP BY rating
"""

VERDICT_COUNTS = f"""
SELECT {verdict_sql("fake_news_rating")} AS verdict, count(*) AS n, sum(version)::BIGINT AS writes
FROM rated_articles GROUP BY verdict
"""

TOP_TITLES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, title))::INT AS rank, title, count(*) AS n
FROM topic_articles WHERE title <> '' GROUP BY title QUALIFY rank <= 20
"""

TOP_BIGRAMS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, bigram))::INT AS rank, bigram,
       count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM ({STORED_BIGRAMS}) GROUP BY bigram QUALIFY rank <= 100
"""

RATING_TOPIC_MATRIX = f"""
SELECT coalesce(fake_news_rating, 'Unknown') AS rating, topic, count(*) AS n
FROM ({_VALID_TOPIC_ARTICLES}) t JOIN rated_articles a ON a.doc_id = t.title GROUP BY ALL
"""

TOPIC_WEIGHT_HISTOGRAM = f"""
SELECT topic, least(floor(weight * 10), 9)::INT AS bucket, count(*) AS n
FROM (SELECT (generate_subscripts(weights, 1) - 1)::INT AS topic, unnest(weights) AS weight FROM ({_VALID_TOPIC_ARTICLES}))
GROUP BY ALL
"""

DASHBOARD_PANELS = f"""
SELECT 'rating_share' AS panel, rating AS label, 0 AS slot, n FROM ({RATING_SHARE})
UNION ALL SELECT 'verdict_counts', verdict, 0, n FROM ({VERDICT_COUNTS})
UNION ALL SELECT 'top_titles', title, rank, n FROM ({TOP_TITLES})
UNION ALL SELECT 'top_bigrams', bigram, rank, n FROM ({TOP_BIGRAMS})
UNION ALL SELECT 'rating_topic_matrix', rating, topic, n FROM ({RATING_TOPIC_MATRIX})
UNION ALL SELECT 'topic_weight_histogram', topic::VARCHAR, bucket, n FROM ({TOPIC_WEIGHT_HISTOGRAM})
"""

DOMINANT_TOPICS = f"""
SELECT doc_id, a.title, topic, list_max(weights) AS weight, weight - list_sort(weights)[4] AS margin
FROM topic_articles a LEFT JOIN ({_VALID_TOPIC_ARTICLES}) USING (doc_id)
"""

TOPIC_TOP_BIGRAMS = f"""
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, bigram))::INT AS rank, bigram,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY bigram) AS exclusivity
FROM ({_VALID_TOPIC_ARTICLES}) JOIN ({STORED_BIGRAMS}) USING (doc_id) GROUP BY topic, bigram QUALIFY rank <= 10
"""

TOPIC_INSTABILITY = f"""
SELECT content, list(topic ORDER BY topic) AS topics, sum(n)::BIGINT AS n_rows,
       first(topic ORDER BY n DESC, topic) AS usual_topic, max(n) / sum(n) AS agreement
FROM (SELECT content, topic, count(*) AS n FROM ({_VALID_TOPIC_ARTICLES}) WHERE content <> '' GROUP BY ALL)
GROUP BY content HAVING count(*) > 1
"""

UNION_STORES = """
SELECT 'rated_articles' AS index_name, doc_id, title, content, fake_news_rating FROM rated_articles
UNION ALL BY NAME
SELECT 'topic_articles' AS index_name, doc_id, title, content, bigrams, topic_distribution FROM topic_articles
"""

TITLE_KEY_VARIANTS = f"""
SELECT array_to_string({terms_sql("title")}, ' ') AS canonical, count(DISTINCT title) AS n_titles,
       count(*) AS n_docs, sum(version)::BIGINT AS writes,
       count(DISTINCT coalesce(fake_news_rating, 'Unknown')) AS n_ratings, arg_max(doc_id, seq) AS latest_doc_id
FROM rated_articles WHERE canonical <> '' GROUP BY canonical HAVING n_titles > 1
"""

STORE_CONSISTENCY = """
SELECT title, coalesce(version, 0) AS writes, coalesce(n, 0) AS topic_rows,
       CASE WHEN version IS NULL THEN 'topics_only' WHEN n IS NULL THEN 'ratings_only' WHEN n = version THEN 'equal'
            WHEN n > version THEN 'more_topics' ELSE 'fewer_topics' END AS status
FROM (SELECT title, version FROM rated_articles WHERE doc_id = title)
FULL JOIN (SELECT title, count(*) AS n FROM topic_articles GROUP BY title) USING (title)
WHERE title <> ''
"""

SHARED_CONTENT_GROUPS = f"""
SELECT arg_min(doc_id, seq) AS first_doc_id, arg_min_null(title, seq) AS first_title, content, count(*) AS n_docs,
       count(DISTINCT title) AS n_titles, count(*) FILTER (verdict = 'false') AS n_false,
       count(*) FILTER (verdict = 'true') AS n_true, n_false > 0 AND n_true > 0 AS conflict
FROM (SELECT *, {verdict_sql("fake_news_rating")} AS verdict FROM rated_articles WHERE content <> '')
GROUP BY content HAVING n_titles > 1
"""
