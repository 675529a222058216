"""DuckDB SQL equivalents of the model-independent parts of ``plans.topics``."""

from newsvet.plans.ratings_sql import HEADLINE_VERDICTS
from newsvet.plans.requests_sql import REQUESTS
from newsvet.plans.text_sql import CONTENT_BIGRAMS

STORES_BY_TITLE = f"""
WITH topics AS (
    SELECT coalesce(title, '') AS title, count(*) AS n_rows, count(*) FILTER (n_bigrams > 0) AS n_with_bigrams
    FROM ({REQUESTS}) JOIN ({CONTENT_BIGRAMS}) USING (seq) GROUP BY ALL)
SELECT title, coalesce(n_requests, 0) AS version, fake_news_rating,
       coalesce(n_rows, 0) AS topic_rows, coalesce(n_with_bigrams, 0) AS bigram_rows
FROM ({HEADLINE_VERDICTS}) FULL JOIN topics USING (title)
"""
