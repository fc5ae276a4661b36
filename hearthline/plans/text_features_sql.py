"""DuckDB statements of the queries in :mod:`hearthline.plans.text_features`."""

from hearthline.plans.shared_sql import WITH_DOCUMENTS, tokens, words

_IDF = "ln((1 + (SELECT count(*) FROM docs)) / (1 + documents)) + 1"

_WITH_TERMS = f"""{WITH_DOCUMENTS},
    split AS (SELECT id, variant, {words("message")} AS w FROM docs),
    counts AS (
        SELECT *, count(*) AS occurrences FROM (
            SELECT id, variant, unnest(w) AS term, 1 AS ngram FROM split
            UNION ALL
            SELECT id, variant, unnest([w[k] || ' ' || w[k + 1] FOR k IN range(1, len(w))]), 2
            FROM split)
        GROUP BY ALL),
    terms AS (
        SELECT *, {_IDF} AS idf
        FROM (SELECT term, ngram, sum(occurrences)::BIGINT AS total, count(*) AS documents
              FROM counts GROUP BY ALL))"""

_WITH_KEYWORDS = f"""{WITH_DOCUMENTS},
    keywords AS (
        SELECT id, variant, position, trim(lower(coalesce(lemma, token)), ' ') AS term
        FROM (SELECT id, variant, unnest(t) AS token, generate_subscripts(t, 1) AS position
              FROM (SELECT *, regexp_extract_all(message, '[a-zA-Z0-9]+') AS t FROM docs))
            LEFT JOIN lemmas ON token = form
        WHERE token NOT IN (SELECT word FROM stop_words))"""


def _l2_normalize(weight: str, partition_by: str = "id, variant") -> str:
    return f"{weight} / sqrt(sum(pow({weight}, 2)) OVER (PARTITION BY {partition_by}))"


MESSAGE_TOKENS = f"""{WITH_DOCUMENTS}
    SELECT id, variant, {tokens("message")} AS tokens, len(tokens)::INT AS token_count FROM docs"""

NORMALIZED_MESSAGE_TOKENS = f"""{_WITH_KEYWORDS}
    SELECT id, variant, coalesce(list(term ORDER BY position) FILTER (term NOTNULL), []) AS tokens
    FROM docs LEFT JOIN keywords USING (id, variant) GROUP BY ALL"""

MESSAGE_NGRAM_COUNTS = f"{_WITH_TERMS} SELECT * FROM counts"

CAPPED_VOCABULARY = f"""{_WITH_TERMS}
    SELECT ngram_max, max_features, term,
        (row_number() OVER (PARTITION BY ngram_max, max_features ORDER BY term) - 1)::INT
            AS term_index,
        total AS occurrences, documents
    FROM (SELECT *
          FROM terms, (VALUES (1), (2)) n(ngram_max), (VALUES (5000), (10000)) m(max_features)
          WHERE ngram <= ngram_max
          QUALIFY row_number() OVER (PARTITION BY ngram_max, max_features ORDER BY total DESC, term)
              <= max_features)"""

MESSAGE_TFIDF = f"""{_WITH_TERMS}
    SELECT id, variant, term, idf, {_l2_normalize("occurrences * idf")} AS tfidf_weight,
        {_l2_normalize("occurrences")} AS tf_weight
    FROM counts JOIN terms USING (term, ngram) WHERE ngram = 1"""

KEYWORD_TFIDF = f"""{_WITH_KEYWORDS},
    counts AS (
        SELECT *, count(*) OVER (PARTITION BY term) AS documents
        FROM (SELECT id, variant, term, count(*) AS occurrences FROM keywords GROUP BY ALL))
    SELECT id, variant, term, occurrences, {_l2_normalize("occurrences * idf")} AS weight
    FROM (SELECT *, {_IDF} AS idf FROM counts)"""

MESSAGE_FEATURE_VECTORS = f"""{_WITH_TERMS},
    kept AS (
        SELECT term, idf, (row_number() OVER (ORDER BY term) - 1)::INT AS feature_index
        FROM (SELECT * FROM terms ORDER BY total DESC, term LIMIT 5000))
    SELECT id, variant, feature_index, {_l2_normalize("occurrences * idf")} AS value
    FROM counts JOIN kept USING (term)
    UNION ALL
    SELECT id, variant, (SELECT count(*) FROM kept)::INT, len({tokens("message")})::DOUBLE AS value
    FROM docs WHERE value > 0"""

INCOMING_MESSAGE_FEATURES = f"""{_WITH_TERMS},
    kept AS (SELECT term, idf FROM terms WHERE ngram = 1 ORDER BY total DESC, term LIMIT 10000),
    arrived AS (
        SELECT *, count(*) AS occurrences
        FROM (SELECT delivery_id, unnest({words("message")}) AS term
              FROM (SELECT DISTINCT delivery_id, message FROM incoming_messages))
        GROUP BY ALL)
    SELECT delivery_id, term, {_l2_normalize("occurrences * idf", "delivery_id")} AS weight
    FROM arrived JOIN kept USING (term)"""
