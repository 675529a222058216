"""DuckDB SQL equivalents of the ``plans.requests`` queries, plus SQL fragments shared with other modules."""


def json_object_sql(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, yielding null unless it is a single JSON object."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


def json_list_sql(value: str) -> str:
    """Return SQL that extracts the elements of a JSON array, yielding an empty list for any other value."""
    return f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') ELSE [] END"


def verdict_sql(rating: str) -> str:
    return (
        f"CASE WHEN lower({rating}) LIKE '%false%' THEN 'false' "
        f"WHEN lower({rating}) LIKE '%true%' THEN 'true' ELSE 'unverifiable' END"
    )


def _decode_messages_sql(table: str) -> str:
    return f"""
SELECT seq, sent_at, value, doc, doc ->> '$.title' AS title, doc ->> '$.content' AS content
FROM (SELECT seq, make_timestamp(epoch_us(sent_at)) AS sent_at, value,
             {json_object_sql("try(decode(value))")} AS doc
      FROM {table})
"""


REQUESTS = _decode_messages_sql("request_messages")
RESULTS = _decode_messages_sql("result_messages")

REPLIES = f"""
SELECT *, coalesce(claims[1] ->> '$.claimReview[0].textualRating', 'Unknown') AS fake_news_rating
FROM (SELECT *, CASE WHEN status = 200 THEN {json_list_sql("json_extract(reply, '$.claims')")} END AS claims
      FROM (SELECT DISTINCT response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, title, status, body,
                   {json_object_sql("body")} AS reply
            FROM factcheck_responses))
"""

CURRENT_REPLIES = f"""
SELECT * FROM ({REPLIES}) WHERE title IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY title)
"""

RATED_REQUESTS = f"""
SELECT m.*, coalesce(r.fake_news_rating, 'Unknown') AS fake_news_rating,
       {verdict_sql("r.fake_news_rating")} AS verdict
FROM ({REQUESTS}) m LEFT JOIN ({CURRENT_REPLIES}) r ON m.title = r.title
"""

DECODE_REQUESTS = (
    f"SELECT seq, sent_at, doc IS NOT NULL AS parsed, title, content FROM ({REQUESTS})"
)

REQUEST_REJECTS = f"""
WITH requests AS ({REQUESTS})
SELECT seq, job,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN needed IS NULL THEN 'missing' ELSE 'empty' END AS reason,
       octet_length(value)::INT AS n_bytes
FROM (SELECT *, 'ratings' AS job, title AS needed FROM requests
      UNION ALL SELECT *, 'topics', content FROM requests)
WHERE coalesce(needed, '') = ''
"""

LATEST_REQUESTS = f"""
SELECT title, arg_max_null(content, seq) AS content, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max(sent_at, seq) AS last_sent_at, count(*) AS version, count(DISTINCT content) AS n_contents
FROM ({REQUESTS}) WHERE title <> '' GROUP BY title
"""

HEADLINE_FAMILIES = f"""
WITH RECURSIVE requests AS (SELECT * FROM ({REQUESTS}) WHERE title <> ''),
headlines AS (SELECT title, min(seq) AS node, count(*) AS n FROM requests GROUP BY title),
links AS (SELECT DISTINCT node AS a, min(node) OVER (PARTITION BY content) AS b
          FROM requests JOIN headlines USING (title) WHERE content <> ''),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(node, origin) AS (
    SELECT node, node FROM headlines ANTI JOIN edges ON a = node AND b < node
    UNION SELECT b, origin FROM reached JOIN edges ON a = node AND origin < b)
SELECT title, family_id, count(*) OVER family AS n_titles, (sum(n) OVER family)::BIGINT AS n_messages
FROM headlines JOIN (SELECT node, min(origin) AS family_id FROM reached GROUP BY node) USING (node)
WINDOW family AS (PARTITION BY family_id)
"""

INTAKE_COUNTS = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (doc IS NULL) AS n_malformed,
       count(*) FILTER (content <> '') AS n_articles,
       count(*) FILTER (title <> '' AND verdict = 'false') AS n_false,
       count(*) FILTER (title <> '' AND verdict = 'true') AS n_true,
       count(*) FILTER (title <> '' AND verdict = 'unverifiable') AS n_unverifiable
FROM ({RATED_REQUESTS}) GROUP BY hour_start
"""

TRENDING_HEADLINES = f"""
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, title))::INT AS rank,
       title, n, fake_news_rating
FROM (SELECT date_trunc('hour', sent_at) - to_hours(back) AS window_start, title, fake_news_rating, count(*) AS n
      FROM (SELECT *, unnest(range(6)) AS back FROM ({RATED_REQUESTS}) WHERE title <> '')
      GROUP BY ALL)
QUALIFY rank <= 5
"""

REQUEST_RESULT_MATCHES = f"""
WITH results AS (SELECT title, sent_at, min(seq) AS seq FROM ({RESULTS}) GROUP BY ALL),
following AS (
    SELECT q.seq, q.title, r.seq AS result_seq, epoch_us(r.sent_at) - epoch_us(q.sent_at) AS wait
    FROM (SELECT * FROM ({REQUESTS}) WHERE title <> '') q
    ASOF LEFT JOIN results r ON q.title = r.title AND q.sent_at <= r.sent_at)
SELECT seq, title, CASE WHEN wait <= 5000000 THEN result_seq END AS result_seq,
       CASE WHEN wait <= 5000000 THEN wait END AS wait_micros
FROM following
"""
