"""DuckDB SQL equivalents of the ``plans.text`` queries."""

from newsvet.plans.requests_sql import REQUESTS

_TEXTS = rf"""
SELECT seq, sent_at, len(pieces)::INT AS n_raw,
       list_filter([regexp_replace(piece, '\P{{L}}', '', 'g') FOR piece IN pieces], lambda t: t <> '') AS tokens
FROM (SELECT *, regexp_extract_all(content, '[^ \t\n\v\f\r]+') AS pieces FROM ({REQUESTS}) WHERE content <> '')
"""

_PREPROCESSING_CTES = f"""
texts AS MATERIALIZED ({_TEXTS}),
words AS (
    SELECT seq, place, token, coalesce(lemma, token) AS lemma
    FROM (SELECT seq, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts)
    LEFT JOIN (SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form) ON form = token
    WHERE lower(token) NOT IN (SELECT lower(word) FROM stop_words)),
pairs AS (
    SELECT seq, place, lemma || ' ' || lead(lemma) OVER (PARTITION BY seq ORDER BY place) AS bigram
    FROM words QUALIFY bigram IS NOT NULL),
vocabulary AS (
    SELECT bigram, (row_number() OVER (ORDER BY count(*) DESC, bigram) - 1)::INT AS idx,
           count(*) AS tf, count(DISTINCT seq) AS df
    FROM pairs GROUP BY bigram QUALIFY idx < 262144)
"""

STORED_BIGRAMS = """
SELECT * FROM (SELECT doc_id, unnest(string_split(bigrams, ', ')) AS bigram FROM topic_articles) WHERE bigram <> ''
"""

CONTENT_TOKENS = f"SELECT seq, n_raw, tokens FROM ({_TEXTS})"

CONTENT_LEMMAS = f"""
WITH {_PREPROCESSING_CTES}
SELECT seq, coalesce(kept, []) AS lemmas, (len(tokens) - len(lemmas))::INT AS n_stop,
       coalesce(changed, 0)::INT AS n_changed
FROM texts LEFT JOIN (SELECT seq, list(lemma ORDER BY place) AS kept, count(*) FILTER (lemma <> token) AS changed
                      FROM words GROUP BY seq) USING (seq)
"""

CONTENT_BIGRAMS = f"""
WITH {_PREPROCESSING_CTES}
SELECT seq, coalesce(string_agg(bigram, ', ' ORDER BY place), '') AS bigrams, count(bigram)::INT AS n_bigrams
FROM texts LEFT JOIN pairs USING (seq) GROUP BY seq
"""

LEMMA_GAPS = f"""
WITH {_PREPROCESSING_CTES}
SELECT token, count(*) AS n, count(DISTINCT seq) AS n_messages,
       lower(token) IN (SELECT form FROM lemma_forms) AS lower_known
FROM words WHERE token NOT IN (SELECT form FROM lemma_forms) GROUP BY token
"""

BIGRAM_VOCABULARY = f"WITH {_PREPROCESSING_CTES} SELECT * FROM vocabulary"

BIGRAM_COUNT_VECTORS = f"""
WITH {_PREPROCESSING_CTES}
SELECT seq, coalesce(list(idx ORDER BY idx) FILTER (idx IS NOT NULL), []) AS indices,
       coalesce(list(n::INT ORDER BY idx) FILTER (idx IS NOT NULL), []) AS counts,
       coalesce(sum(n) FILTER (idx IS NULL), 0)::INT AS n_unknown
FROM texts
LEFT JOIN (SELECT seq, idx, count(*) AS n FROM pairs LEFT JOIN vocabulary USING (bigram) GROUP BY ALL) USING (seq)
GROUP BY seq
"""

VOCABULARY_DRIFT = f"""
WITH {_PREPROCESSING_CTES},
stored AS (SELECT bigram AS known FROM ({STORED_BIGRAMS}) GROUP BY bigram ORDER BY count(*) DESC, bigram LIMIT 262144),
messages AS (SELECT seq, sent_at::DATE AS day, count(bigram) AS n, count(known) AS found
             FROM texts LEFT JOIN pairs USING (seq) LEFT JOIN stored ON known = bigram GROUP BY ALL)
SELECT day, count(*) AS n_messages, sum(n)::BIGINT AS n_bigrams, sum(found)::BIGINT AS n_known,
       count(*) FILTER (found = 0) AS n_unscorable, sum(found) / nullif(sum(n), 0) AS coverage
FROM messages GROUP BY day
"""
