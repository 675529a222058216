"""DuckDB SQL equivalents of the export and bulk file queries."""

from newsvet.plans.requests_sql import json_list_sql, json_object_sql

_INTEGER_TYPES = "('UBIGINT', 'BIGINT')"


def _as_integer(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN {_INTEGER_TYPES} THEN try_cast({value} AS BIGINT) END"


def _as_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast({value} AS DOUBLE) END"


def _as_list(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') ELSE [{value}] END"


def _as_numbers(value: str) -> str:
    numbers = f"[{_as_number('item')} FOR item IN ({_as_list(value)})]"
    return f"CASE WHEN list_count({numbers}) = len({numbers}) THEN {numbers} END"


def _field(name: str) -> str:
    return f"json_extract(hit, '$.fields.{name}')"


def _first_text(name: str, default: str) -> str:
    return f"coalesce(({_as_list(_field(name))})[1] ->> '$', '{default}') AS {name}"


_EXPORTS = f"""
SELECT *, json_extract(doc, '$.response.hits.hits') AS listed, {json_list_sql("listed")} AS hits
FROM (SELECT file_id, kind, {json_object_sql("body")} AS doc FROM export_files)
"""

_HITS = f"""
SELECT *, hit ->> '$._index' AS index_name, hit ->> '$._id' AS doc_id,
       coalesce(list_distinct(json_keys(hit, '$.fields')), []) AS names
FROM (SELECT file_id, kind, generate_subscripts(hits, 1)::INT AS hit_no, unnest(hits) AS hit FROM ({_EXPORTS}))
"""

EXPORT_AUDIT = f"""
SELECT file_id, kind,
       CASE WHEN doc IS NULL THEN 'invalid' WHEN len(hits) > 0 THEN 'ok'
            WHEN json_type(listed) NOT IN ('ARRAY', 'NULL') THEN 'bad_hits' ELSE 'no_hits' END AS status,
       len(hits)::INT AS n_hits, (len(hits) - coalesce(n_keyed, 0))::INT AS n_unkeyed,
       coalesce(n_keyed - n_keys, 0)::INT AS n_repeats,
       coalesce('true' IN (json_extract(doc, '$.is_partial')::VARCHAR,
                           json_extract(doc, '$.response.timed_out')::VARCHAR), false) AS incomplete,
       epoch_ms({_as_integer("json_extract(doc, '$.start_time_in_millis')")}) AS started_at
FROM ({_EXPORTS})
LEFT JOIN (SELECT file_id, count(*) AS n_keyed, count(DISTINCT (index_name, doc_id)) AS n_keys
           FROM ({_HITS}) WHERE index_name IS NOT NULL AND doc_id IS NOT NULL GROUP BY file_id) USING (file_id)
"""

EXPORT_HITS = f"""
SELECT *, index_name IS NOT NULL AND doc_id IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY index_name, doc_id ORDER BY version DESC NULLS LAST, file_id DESC, hit_no DESC) AS newest
FROM (SELECT file_id, hit_no, index_name, doc_id, {_as_integer("json_extract(hit, '$._version')")} AS version,
             len(names)::INT AS n_fields
      FROM ({_HITS}))
"""

EXPORT_FIELD_PROFILE = f"""
WITH hits AS (SELECT coalesce(index_name, 'unknown_index') AS index_name, hit, names FROM ({_HITS})),
fields AS (SELECT index_name, field_name, json_extract(hit, '$.fields."' || field_name || '"') AS held,
                  json_type(held) AS shape, json_array_length(held) AS length
           FROM (SELECT *, unnest(names) AS field_name FROM hits))
SELECT index_name, field_name, count(*) FILTER (length = 1) AS n_single, count(*) FILTER (length > 1) AS n_multi,
       count(*) FILTER (shape = 'ARRAY' AND length = 0) AS n_empty, count(*) FILTER (shape = 'NULL') AS n_null,
       count(*) FILTER (shape NOT IN ('ARRAY', 'NULL')) AS n_lone, n_hits - count(*) AS n_absent
FROM fields JOIN (SELECT index_name, count(*) AS n_hits FROM hits GROUP BY index_name) USING (index_name)
GROUP BY index_name, field_name, n_hits
"""

_TITLE_AND_CONTENT = (
    f"{_first_text('title', 'No Title')}, {_first_text('content', 'No Content')}"
)

CONVERTED_RATING_EXPORTS = f"""
SELECT file_id, hit_no, coalesce(index_name, 'unknown_index') AS index_name, coalesce(doc_id, 'unknown_id') AS doc_id,
       {_TITLE_AND_CONTENT}, {_first_text("fake_news_rating", "Unknown")}
FROM ({_HITS}) WHERE kind = 'ratings'
"""

CONVERTED_TOPIC_EXPORTS = f"""
SELECT file_id, hit_no, index_name, doc_id, {_TITLE_AND_CONTENT}, {_first_text("bigrams", "")},
       coalesce({_as_number(f"({_as_list(_field('topicDistribution'))})[1]")}, 0) AS topic_weight
FROM ({_HITS}) WHERE kind = 'topics' AND index_name IS NOT NULL AND doc_id IS NOT NULL
"""

CONVERTED_MIXED_EXPORTS = f"""
SELECT file_id, hit_no, coalesce(index_name, 'unknown-index') AS index_name, coalesce(doc_id, 'unknown-id') AS doc_id,
       {_TITLE_AND_CONTENT}, {_first_text("bigrams", "")},
       coalesce({_as_numbers(_field("topicDistribution"))}, [0]) AS topic_distribution
FROM ({_HITS}) WHERE kind = 'mixed'
"""

RESTORED_STORES = f"""
SELECT index_name, doc_id, count(*) OVER document AS version, file_id,
       title, content, fake_news_rating, bigrams, topic_distribution
FROM (SELECT * FROM ({CONVERTED_RATING_EXPORTS})
      UNION ALL BY NAME SELECT *, [topic_weight] AS topic_distribution FROM ({CONVERTED_TOPIC_EXPORTS})
      UNION ALL BY NAME SELECT * FROM ({CONVERTED_MIXED_EXPORTS}))
WINDOW document AS (PARTITION BY index_name, doc_id)
QUALIFY row_number() OVER (document ORDER BY file_id DESC, hit_no DESC) = 1
"""

_PAIRS = f"""
WITH lines AS (
    SELECT *, row_number() OVER in_file AS place, lead(line) OVER in_file AS next_line
    FROM (SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
          FROM (SELECT file_id, string_split(body, chr(10)) AS parts FROM bulk_files))
    WHERE trim(line, ' ' || chr(9) || chr(13)) <> ''
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no))
SELECT file_id, ((place + 1) // 2)::INT AS pair_no, line_no,
       json_extract({json_object_sql("line")}, '$.index') AS target, {json_object_sql("next_line")} AS doc,
       CASE WHEN next_line IS NULL THEN 'no_document'
            WHEN json_type(target) IS DISTINCT FROM 'OBJECT' THEN 'bad_action'
            WHEN json_type(target, '$._index') IS DISTINCT FROM 'VARCHAR'
              OR json_type(target, '$._id') IS DISTINCT FROM 'VARCHAR' THEN 'no_key'
            WHEN doc IS NULL THEN 'bad_document' END AS reason
FROM lines WHERE place & 1 = 1
"""

BULK_REJECTS = (
    f"SELECT file_id, pair_no, line_no, reason FROM ({_PAIRS}) WHERE reason IS NOT NULL"
)

LOADED_DOCUMENTS = f"""
SELECT index_name, doc_id, count(*) OVER document AS version, doc ->> '$.title' AS title,
       doc ->> '$.content' AS content, doc ->> '$.fake_news_rating' AS fake_news_rating,
       doc ->> '$.bigrams' AS bigrams, {_as_numbers("json_extract(doc, '$.topicDistribution')")} AS topic_distribution
FROM (SELECT *, target ->> '$._index' AS index_name, target ->> '$._id' AS doc_id FROM ({_PAIRS}) WHERE reason IS NULL)
WINDOW document AS (PARTITION BY index_name, doc_id)
QUALIFY row_number() OVER (document ORDER BY file_id DESC, pair_no DESC) = 1
"""

_LOADED_RATINGS = (
    f"SELECT * FROM ({LOADED_DOCUMENTS}) WHERE index_name = 'rated_articles'"
)

_DIFFERING_FIELDS = """
list_filter([CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
             CASE WHEN a.content IS DISTINCT FROM b.content THEN 'content' END,
             CASE WHEN a.fake_news_rating IS DISTINCT FROM b.fake_news_rating THEN 'fake_news_rating' END],
            lambda field: field IS NOT NULL)
"""

RATINGS_STORE_AFTER_BULK = f"""
WITH loaded AS ({_LOADED_RATINGS})
SELECT doc_id, b.title, b.content, b.fake_news_rating, b.version + coalesce(a.version, 0) AS version,
       CASE WHEN a.version IS NULL THEN 'created' WHEN len({_DIFFERING_FIELDS}) = 0 THEN 'same' ELSE 'replaced' END AS change
FROM loaded b LEFT JOIN rated_articles a USING (doc_id)
UNION ALL
SELECT doc_id, title, content, fake_news_rating, version, 'untouched'
FROM rated_articles ANTI JOIN loaded USING (doc_id)
"""

EXPORTS_AGAINST_BULK = f"""
WITH exported AS (SELECT * FROM ({CONVERTED_RATING_EXPORTS}) WHERE index_name = 'rated_articles'
                  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY file_id DESC, hit_no DESC) = 1)
SELECT doc_id,
       CASE WHEN b.doc_id IS NULL THEN 'export_only' WHEN a.doc_id IS NULL THEN 'bulk_only'
            WHEN len({_DIFFERING_FIELDS}) > 0 THEN 'differs' ELSE 'same' END AS status,
       CASE WHEN status = 'differs' THEN {_DIFFERING_FIELDS} ELSE [] END AS differing,
       a.fake_news_rating AS export_rating, b.fake_news_rating AS bulk_rating
FROM exported a FULL JOIN ({_LOADED_RATINGS}) b USING (doc_id)
"""
