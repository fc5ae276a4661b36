"""DuckDB statements of the queries in :mod:`hearthline.plans.data_quality`."""

from hearthline.plans.shared_sql import (
    RENTAL_FIELDS,
    money,
    parse_percent_sql,
    nan_to_null,
    parse_date_sql,
    union_all,
)

_COLUMN_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
        '{data_type}' AS data_type, count(*) AS total_rows, count(v) AS filled_rows,
        count(*) - count(v) AS missing_rows,
        count(DISTINCT v) + (count(*) > count(v))::INT AS distinct_values
    FROM (SELECT {nan_to_null(name, data_type)} AS v FROM {table})"""
    for table, fields in RENTAL_FIELDS.items()
    for ordinal, (name, data_type) in enumerate(fields)
)

_JOINED_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS missing_rows,
        count(DISTINCT v) + (count(*) > count(v))::INT AS distinct_values
    FROM calendar LEFT JOIN (SELECT id, {nan_to_null(name, data_type)} AS v FROM listings)
        ON listing_id = id"""
    for name, data_type in RENTAL_FIELDS["listings"]
)

MISSING_REPORT = f"""
    SELECT table_name, column_name, total_rows, missing_rows,
        100 * missing_rows / total_rows AS missing_pct,
        row_number() OVER (PARTITION BY table_name ORDER BY missing_rows DESC, column_name)::INT
            AS place
    FROM ({_COLUMN_COUNTS}) WHERE missing_rows > 0"""

JOINED_MISSING_PROFILE = f"""
    WITH own AS ({_COLUMN_COUNTS}),
    kept AS (
        SELECT table_name, column_name, ordinal, total_rows, missing_rows
        FROM own WHERE table_name = 'calendar'
        UNION ALL
        SELECT table_name, column_name, ordinal, j.total_rows, j.missing_rows
        FROM own JOIN ({_JOINED_COUNTS}) j USING (column_name)
        WHERE table_name = 'listings' AND 2 * own.missing_rows <= own.total_rows)
    SELECT column_name || if(count(*) OVER (PARTITION BY column_name) = 1, '',
            if(table_name = 'calendar', '_x', '_y')) AS column_name,
        (row_number() OVER (ORDER BY table_name, kept.ordinal) - 1)::INT AS ordinal,
        missing_rows, 100 * missing_rows / nullif(total_rows, 0) AS missing_pct
    FROM kept"""

SCHEMA_PROFILE = f"""
    SELECT table_name, column_name, ordinal, data_type, data_type <> 'string' AS is_numeric,
        total_rows, filled_rows, distinct_values
    FROM ({_COLUMN_COUNTS})"""

DUPLICATE_ROW_COUNT = union_all(
    f"""WITH folded AS (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
        count(*) AS distinct_rows, coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
        coalesce(max(copies), 0) AS max_copies,
        (SELECT count(*) FROM (SELECT 1 FROM folded GROUP BY {key_cols} HAVING count(*) > 1))
            AS conflicting_keys
    FROM folded"""
    for table, key_cols in (
        ("calendar", "listing_id, date"),
        ("messages", "id"),
        ("categories", "id"),
    )
)

SPARSE_COLUMN_PRUNE = f"""
    SELECT table_name, column_name, 100 * missing_rows / nullif(total_rows, 0) AS missing_pct, kept,
        if(kept, row_number() OVER (PARTITION BY table_name, kept ORDER BY ordinal) - 1, NULL)::INT
            AS new_ordinal
    FROM (SELECT *, 2 * missing_rows <= total_rows AS kept FROM ({_COLUMN_COUNTS}))"""

CONSTANT_COLUMN_PRUNE = union_all(
    f"""SELECT '{scope}' AS scope, column_name, distinct_values <> 1 AS kept,
        total_rows > 0 AND missing_rows = total_rows AS all_missing
    FROM {counts_sql}"""
    for scope, counts_sql in (
        ("listings", f"({_COLUMN_COUNTS}) WHERE table_name = 'listings'"),
        ("joined", f"({_JOINED_COUNTS})"),
    )
)

_PARSED_FLAG = "if(v IN ('t', 'f'), v, NULL)"

RENTAL_PARSE_AUDIT = union_all(
    f"""WITH cells AS (
        SELECT v, v IS NOT NULL AND {parse_expr} IS NULL AS bad FROM (SELECT {name} AS v FROM {table}))
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count(v) AS null_values,
        count(v) FILTER (NOT bad) AS valid_values, count(*) FILTER (bad) AS bad_values,
        (SELECT v FROM cells WHERE bad GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)
            AS top_bad_value
    FROM cells"""
    for table, name, parse_expr in (
        ("calendar", "date", parse_date_sql("v")),
        ("calendar", "available", _PARSED_FLAG),
        ("calendar", "price", money("v")),
        ("listings", "price", money("v")),
        ("listings", "weekly_price", money("v")),
        ("listings", "cleaning_fee", money("v")),
        ("listings", "extra_people", money("v")),
        ("listings", "host_response_rate", parse_percent_sql("v")),
        ("listings", "host_is_superhost", _PARSED_FLAG),
    )
)

PACKED_LABEL_VALIDATION = """
    WITH split AS (SELECT *, string_split(categories, ';') AS items FROM categories),
    checked AS (
        SELECT *, [left(item, -2) FOR item IN items] AS names,
            list_bool_and([regexp_matches(item, '-[0-9]$') FOR item IN items]) AS well_formed,
            list_max([right(item, 1) FOR item IN items]) AS top_digit
        FROM split),
    expected AS (
        SELECT names FROM checked WHERE len(items) = 36 AND well_formed
        ORDER BY id, categories LIMIT 1),
    faults AS (
        SELECT id, CASE
            WHEN categories IS NULL THEN 'missing'
            WHEN len(items) <> 36 THEN 'wrong_count'
            WHEN NOT well_formed THEN 'bad_value'
            WHEN names <> (SELECT names FROM expected) THEN 'wrong_name'
            WHEN top_digit > '1' THEN 'not_binary' END AS fault
        FROM checked)
    SELECT id, fault, count(*) AS faulty_rows FROM faults WHERE fault IS NOT NULL GROUP BY ALL"""

MESSAGE_JOIN_COVERAGE = """
    WITH counts AS (
        SELECT id,
            (SELECT count(*) FROM messages t WHERE t.id = j.id) AS message_rows,
            (SELECT count(*) FROM categories t WHERE t.id = j.id) AS category_rows,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM messages) t WHERE t.id = j.id)
                AS message_versions,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM categories) t WHERE t.id = j.id)
                AS category_versions,
            joined_rows
        FROM (SELECT id, count(*) AS joined_rows
              FROM messages FULL JOIN categories USING (id) GROUP BY id) j)
    SELECT id, CASE WHEN category_rows = 0 THEN 'message_only'
        WHEN message_rows = 0 THEN 'categories_only' ELSE 'matched' END AS status, * EXCLUDE (id)
    FROM counts"""
