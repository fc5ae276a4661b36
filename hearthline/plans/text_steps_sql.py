"""DuckDB statements of the queries in :mod:`hearthline.plans.text_steps`."""

from hearthline.plans.shared_sql import tokens, words

_WITH_DESCRIPTIONS = f"""
    WITH docs AS (SELECT id, description FROM listings WHERE description IS NOT NULL),
    placed AS (
        SELECT id, generate_subscripts(t, 1)::INT - 1 AS position, unnest(t) AS term
        FROM (SELECT id, {tokens("description")} AS t FROM docs)),
    counts AS (
        SELECT *, count(*) AS occurrences
        FROM (SELECT id, unnest({words("description")}) AS term FROM docs) GROUP BY ALL),
    terms AS (
        SELECT term, sum(occurrences) AS total,
            ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
        FROM counts GROUP BY term),
    kept AS (
        SELECT term, idf, row_number() OVER (ORDER BY term) - 1 AS term_index
        FROM (SELECT * FROM terms ORDER BY total DESC, term LIMIT 5000))"""

_TFIDF_WEIGHT = (
    "occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY id))"
)

MESSAGES_WITHOUT_SYMBOLS = """
    SELECT id, regexp_replace(m.message, '[^a-zA-Z0-9]', ' ', 'g') AS message FROM messages m"""

LOWER_CASE_TOKENS = (
    f"SELECT id, [lower(t) FOR t IN {tokens('message')}] AS tokens FROM messages"
)

TRANSLATION_LENGTHS = f"""
    SELECT id, len({tokens("message")})::INT AS message_tokens,
        len({tokens("original")})::INT AS original_tokens
    FROM messages"""

MESSAGE_TERMS = f"""
    SELECT id, w || [w[k] || ' ' || w[k + 1] FOR k IN range(1, len(w))] AS terms
    FROM (SELECT id, {words("message")} AS w FROM messages)"""

MESSAGE_CHARACTERS = "SELECT id, length(message)::INT AS characters FROM messages"

DESCRIPTION_TOKENS = f"{_WITH_DESCRIPTIONS} SELECT * FROM placed"

DESCRIPTIONS_WITHOUT_STOP_WORDS = f"""{_WITH_DESCRIPTIONS}
    SELECT id, coalesce(list(term ORDER BY position) FILTER (term NOTNULL), []) AS tokens
    FROM docs LEFT JOIN (FROM placed ANTI JOIN stop_words ON term = word) USING (id) GROUP BY id"""

LEMMATIZED_DESCRIPTIONS = f"""{_WITH_DESCRIPTIONS}
    SELECT id,
        coalesce(list(coalesce(lemma, term) ORDER BY position) FILTER (term NOTNULL), []) AS tokens
    FROM docs LEFT JOIN placed USING (id) LEFT JOIN lemmas ON term = form GROUP BY id"""

DESCRIPTION_WORD_COUNTS = f"""{_WITH_DESCRIPTIONS}
    SELECT id, term, occurrences, term_index FROM counts JOIN kept USING (term)"""

DESCRIPTION_TFIDF = f"""{_WITH_DESCRIPTIONS}
    SELECT id, term, {_TFIDF_WEIGHT} AS weight FROM counts JOIN terms USING (term)"""

DESCRIPTION_FEATURES = f"""{_WITH_DESCRIPTIONS}
    SELECT id, term_index AS feature_index, {_TFIDF_WEIGHT} AS value FROM counts JOIN kept USING (term)
    UNION ALL
    SELECT id, (SELECT count(*) FROM kept), count(*)::DOUBLE FROM placed GROUP BY id"""
