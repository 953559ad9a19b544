"""DuckDB SQL equivalents of the :mod:`housemill.plans.retrieval` queries that need no encoder."""

from housemill.plans.reports_sql import FLAT_LISTINGS

IS_USABLE_EMBEDDING = "coalesce(len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64, false)"

_STRINGIFIED_LISTINGS = f"""
SELECT coalesce(COLUMNS(*)::TEXT, 'None') FROM (
    SELECT * REPLACE (price::DECIMAL(38, 1) AS price, long::DECIMAL(38, 6) AS long,
                      lat::DECIMAL(38, 6) AS lat,
                      strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') AS timestamp)
    FROM ({FLAT_LISTINGS})
)
"""

PLAIN_DOCUMENTS = f"""
SELECT id::BIGINT AS id,
       concat_ws(' ', title, description, price, subcategory, area, nearby, city, neighborhood,
                 floor, furnished, number_of_floors) || chr(10) AS text
FROM ({_STRINGIFIED_LISTINGS})
"""

LABELLED_DOCUMENTS = f"""
SELECT id[5:]::BIGINT AS id, concat_ws(chr(10), *COLUMNS(*)) AS text
FROM (SELECT alias(COLUMNS(*)) || ': ' || COLUMNS(*) FROM ({_STRINGIFIED_LISTINGS}))
"""

PACKED_DOCUMENTS = f"""
SELECT doc_no, min(id) AS first_id, max(id) AS last_id, count(*)::INT AS listings,
       string_agg(text, '' ORDER BY id) AS text
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 100 AS doc_no FROM ({PLAIN_DOCUMENTS}))
GROUP BY doc_no
"""

DESCRIPTION_CHUNKS = """
SELECT property_id, (start // 3800)::INT AS chunk_no, start::INT AS start_offset,
       substring(description, start + 1, 4000) AS chunk
FROM (SELECT *, unnest(range(0, length(description), 3800)) AS start FROM dim_property)
WHERE start = 0 OR start + 200 < length(description)
"""

HISTORY_QUERIES = """
WITH last_copies AS (
    FROM chat_messages QUALIFY message_id = max(message_id) OVER (PARTITION BY conv_id, turn)
)
SELECT message_id, conv_id, turn, (count(*) OVER so_far - 1)::INT AS history_turns,
       string_agg(role || ': ' || text, chr(10)) OVER so_far AS query
FROM last_copies WHERE replace(text, ' ', '') <> ''
WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn)
QUALIFY role = 'user'
"""

VECTOR_REFRESH = f"""
SELECT id, 'add' AS action FROM fact_listing ANTI JOIN listing_vectors USING (id)
UNION ALL
SELECT id, 'delete' FROM listing_vectors ANTI JOIN fact_listing USING (id)
UNION ALL
SELECT id, 'replace' FROM listing_vectors SEMI JOIN fact_listing USING (id) WHERE NOT {IS_USABLE_EMBEDDING}
"""

TOP_KEYWORD_MATCHES = rf"""
WITH texts AS ({PLAIN_DOCUMENTS}), counts AS (
    SELECT asked, id, term, count(*) AS repeats
    FROM (
        SELECT asked, id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term
        FROM (SELECT false AS asked, id, text FROM texts
              UNION ALL SELECT true, message_id, text FROM chat_messages WHERE role = 'user')
    )
    GROUP BY ALL
), rarities AS (
    SELECT term, ln((SELECT count(*) + 1 FROM texts) / count(*)) AS rarity
    FROM counts WHERE NOT asked GROUP BY term
), weights AS (
    SELECT asked, id, term, repeats * rarity AS raw,
           raw / sqrt(sum(raw * raw) OVER (PARTITION BY asked, id)) AS weight
    FROM counts JOIN rarities USING (term)
), scores AS (
    SELECT question.id AS message_id, found.id, sum(question.weight * found.weight) AS score
    FROM weights question JOIN weights found USING (term)
    WHERE question.asked AND NOT found.asked GROUP BY ALL
)
SELECT message_id,
       row_number() OVER (PARTITION BY message_id ORDER BY round(score, 9) DESC, id)::INT AS rank,
       id, score, text
FROM scores JOIN texts USING (id) QUALIFY rank <= 5
"""


def _brute_force_knn_sql(corpus: str) -> str:
    """Build a k-NN query that deliberately uses brute force as an independent cross-check."""
    squared_diffs = "[(pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2 FOR pair IN list_zip(asked, embedding)]"
    return f"""
    SELECT message_id, nearest.*
    FROM (
        SELECT message_id, embedding AS asked FROM chat_messages WHERE role = 'user' AND {IS_USABLE_EMBEDDING}
    ), LATERAL (
        SELECT row_number() OVER (ORDER BY squared_distance, id)::INT AS rank, *
        FROM (SELECT id, list_sum({squared_diffs}) AS squared_distance FROM {corpus} WHERE {IS_USABLE_EMBEDDING})
        QUALIFY rank <= 5
    ) nearest
    """


NEAREST_LISTINGS = _brute_force_knn_sql("listing_vectors")

PROMPTS = f"""
WITH contexts AS (
    SELECT message_id, list(id ORDER BY rank) AS ids, string_agg(text, ' ' ORDER BY rank) AS context
    FROM ({_brute_force_knn_sql("listing_vectors SEMI JOIN fact_listing USING (id)")})
    JOIN ({PLAIN_DOCUMENTS}) USING (id)
    GROUP BY message_id
)
SELECT message_id, coalesce(ids, []) AS listing_ids,
       concat('Answer This Question: ', text, 'Only depending on this text ', context) AS prompt
FROM chat_messages LEFT JOIN contexts USING (message_id)
WHERE role = 'user' AND text IS NOT NULL AND {IS_USABLE_EMBEDDING}
"""
