"""DuckDB SQL equivalents of the ``plans.search`` queries, scoring every query-document pair that shares a term."""

from newsvet.plans.ratings_sql import (
    FIRST_RATINGS,
    FLATTEN_CLAIMS,
    RATINGS_STORE_AFTER_REQUESTS,
)
from newsvet.plans.requests_sql import verdict_sql

_STOP_WORDS = "(SELECT lower(word) FROM stop_words)"
_STORED_ARTICLES = "SELECT * FROM rated_articles"
_SUBMITTED_TITLES = "SELECT DISTINCT title FROM submissions WHERE title <> ''"


def terms_sql(title: str) -> str:
    return rf"regexp_extract_all(lower({title}), '[\p{{L}}\p{{N}}]+')"


def _postings(documents: str, kept: str = "true") -> str:
    return f"""
WITH counts AS (SELECT doc_id, seq, term, count(*) AS tf
                FROM (SELECT doc_id, seq, unnest({terms_sql("title")}) AS term FROM ({documents}))
                WHERE {kept} GROUP BY ALL),
sized AS (SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS dl, count(*) OVER (PARTITION BY term) AS df,
                 (SELECT count(DISTINCT doc_id) FROM counts) AS n, (SELECT sum(tf) FROM counts) AS n_terms
          FROM counts)
SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
       idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / (n_terms / n))) AS weight
FROM sized
"""


def _scores_sql(titles: str, documents: str, kept: str = "true") -> str:
    return f"""
SELECT title, doc_id, seq, sum(weight) AS score
FROM (SELECT title, unnest({terms_sql("title")}) AS term FROM ({titles}))
JOIN ({_postings(documents, kept)}) USING (term)
GROUP BY ALL
"""


def hits_sql(
    k: int,
    titles: str = _SUBMITTED_TITLES,
    documents: str = _STORED_ARTICLES,
    kept: str = "true",
) -> str:
    return f"""
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY round(score, 6) DESC, seq))::INT AS rank, doc_id, score
FROM ({_scores_sql(titles, documents, kept)}) QUALIFY rank <= {k}
"""


_BEST_ARTICLES = f"""
SELECT h.title, doc_id, a.title AS hit_title, a.content, a.fake_news_rating, score,
       list_sort(list_intersect({terms_sql("h.title")}, {terms_sql("a.title")})) AS shared
FROM ({hits_sql(1)}) h JOIN rated_articles a USING (doc_id)
"""

TITLE_INDEX = f"SELECT term, doc_id, tf::INT AS tf, dl::INT AS dl, df, weight FROM ({_postings(_STORED_ARTICLES)})"

TERMS_AFTER_REQUESTS = f"""
SELECT term, df, sum(tf)::BIGINT AS total_tf, idf
FROM ({_postings(f"SELECT *, 0 AS seq FROM ({RATINGS_STORE_AFTER_REQUESTS})")}) GROUP BY ALL
"""

TITLE_SEARCH = hits_sql(10)

BEST_HITS = f"""
SELECT submission_id, title, doc_id, hit_title, fake_news_rating, score,
       coalesce(len(shared), 0)::INT AS shared_terms, coalesce(title = hit_title, false) AS same_title
FROM (SELECT DISTINCT submission_id, title FROM submissions WHERE title <> '')
LEFT JOIN ({_BEST_ARTICLES}) USING (title)
"""

STRICT_BEST_HITS = f"""
SELECT title, max(doc_id) FILTER (is_strict) AS doc_id, max(score) FILTER (is_strict) AS score,
       max(doc_id) FILTER (is_strict) IS DISTINCT FROM max(doc_id) FILTER (NOT is_strict) AS changed
FROM (SELECT title FROM submissions WHERE title <> ''
      UNION ALL BY NAME SELECT *, false AS is_strict FROM ({hits_sql(1)})
      UNION ALL BY NAME SELECT *, true AS is_strict FROM ({hits_sql(1, kept=f"term NOT IN {_STOP_WORDS}")})
                        WHERE round(score, 6) >= 5)
GROUP BY title
"""

STOP_WORD_MATCHES = f"""
SELECT title, doc_id, hit_title, score, shared AS shared_terms, n_submissions
FROM ({_BEST_ARTICLES})
JOIN (SELECT title, count(DISTINCT submission_id) AS n_submissions FROM submissions GROUP BY title) USING (title)
WHERE list_has_all((SELECT list(lower(word)) FROM stop_words), shared)
"""

_STORED_TITLES = "SELECT DISTINCT title FROM rated_articles"

RELATED_ARTICLES = f"""
SELECT a.doc_id, (row_number() OVER own)::INT AS rank, h.doc_id AS related_doc_id, score,
       {verdict_sql("a.fake_news_rating")} = {verdict_sql("b.fake_news_rating")} AS same_verdict
FROM rated_articles a
JOIN ({hits_sql(4, _STORED_TITLES)}) h ON h.title = a.title AND h.doc_id <> a.doc_id
JOIN rated_articles b ON b.doc_id = h.doc_id
WINDOW own AS (PARTITION BY a.doc_id ORDER BY h.rank)
QUALIFY row_number() OVER own <= 3
"""

CONTENT_LINEAGE = f"""
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT a.doc_id, first(b.doc_id ORDER BY round(score, 6) DESC, b.seq) AS parent_doc_id
    FROM rated_articles a
    JOIN rated_articles b ON b.content = a.content AND b.seq < a.seq
    JOIN ({_scores_sql(_STORED_TITLES, _STORED_ARTICLES)}) s ON s.title = a.title AND s.doc_id = b.doc_id
    WHERE a.content <> '' GROUP BY a.doc_id),
lineage AS (
    SELECT doc_id, NULL::VARCHAR AS parent_doc_id, doc_id AS root_doc_id, 0 AS depth
    FROM rated_articles ANTI JOIN parents USING (doc_id) WHERE content <> ''
    UNION ALL
    SELECT p.doc_id, p.parent_doc_id, root_doc_id, depth + 1
    FROM parents p JOIN lineage l ON l.doc_id = p.parent_doc_id)
SELECT * FROM lineage
"""

SERVED_SUBMISSIONS = f"""
SELECT submission_id, make_timestamp(epoch_us(submitted_at)) AS submitted_at, s.title,
       coalesce(nullif(content, ''), nullif(claim_text, ''),
                '⚠ Nessun contenuto disponibile per ''' || s.title || '''.') AS content,
       CASE WHEN b.content <> '' THEN 'stored' WHEN claim_text <> '' THEN 'claim' ELSE 'placeholder' END AS origin
FROM (SELECT DISTINCT * FROM submissions WHERE title <> '') s
LEFT JOIN ({_BEST_ARTICLES}) b ON b.title = s.title
LEFT JOIN ({FLATTEN_CLAIMS}) c ON c.title = s.title AND claim_no = 1
"""

SUBMITTED_HEADLINES = (
    f"SELECT submission_id, title, content, origin FROM ({SERVED_SUBMISSIONS})"
)

VERIFICATION_REPORT = f"""
SELECT title, coalesce(claim_no, 0) AS claim_no, doc_id IS NOT NULL AS found, doc_id AS hit_doc_id,
       content AS hit_content, claim_text, rating, verdict, source, url
FROM ({_SUBMITTED_TITLES}) LEFT JOIN ({_BEST_ARTICLES}) USING (title) LEFT JOIN ({FLATTEN_CLAIMS}) USING (title)
"""

CHECKED_HEADLINES = f"""
WITH written AS MATERIALIZED (
    SELECT s.title, s.content, origin, coalesce(r.fake_news_rating, 'Unknown') AS fake_news_rating,
           n + coalesce(a.version, 0) AS version, last_id
    FROM (SELECT title, content, origin, count(*) AS n, max(submission_id) AS last_id
          FROM ({SERVED_SUBMISSIONS}) GROUP BY ALL) s
    LEFT JOIN ({FIRST_RATINGS}) r ON r.title = s.title
    LEFT JOIN rated_articles a ON a.doc_id = s.title),
updated AS MATERIALIZED (
    SELECT doc_id, title, content, row_number() OVER (ORDER BY rewritten, place) AS seq
    FROM (SELECT title AS doc_id, title, content, true AS rewritten, last_id AS place FROM written
          UNION ALL
          SELECT doc_id, a.title, a.content, false, seq FROM rated_articles a ANTI JOIN written w ON w.title = doc_id))
SELECT w.* EXCLUDE (last_id), h.doc_id AS hit_doc_id, u.content AS hit_content
FROM written w
LEFT JOIN ({hits_sql(1, documents="SELECT * FROM updated")}) h ON h.title = w.title
LEFT JOIN updated u ON u.doc_id = h.doc_id
"""
