"""DuckDB SQL fragments shared by the queries in this package."""

from hearthline.sources import schemas


def get_schema_fields(schema: str) -> list[tuple[str, str]]:
    """Parse a DDL schema string into ``(name, type)`` pairs."""
    return [tuple(field.split()) for field in schema.split(",")]


def union_all(statements) -> str:
    """Combine SQL statements with ``UNION ALL``."""
    return "\nUNION ALL ".join(f"({statement})" for statement in statements)


def nan_to_null(column: str, data_type: str) -> str:
    """Return SQL that replaces NaN with null in a double column; other types are unchanged."""
    return f"if(isnan({column}), NULL, {column})" if data_type == "double" else column


def _parse_number_sql(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    return rf"if(regexp_full_match({trimmed}, '-?[0-9]+(\.[0-9]+)?'), {trimmed}::DOUBLE, NULL)"


def money(expr: str) -> str:
    """Return SQL that parses a currency string as a double."""
    return _parse_number_sql(f"replace(replace({expr}, '$', ''), ',', '')")


def parse_percent_sql(expr: str) -> str:
    """Return SQL that parses a percentage string as a double."""
    return _parse_number_sql(f"replace({expr}, '%', '')")


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a ``YYYY-MM-DD`` string as a date."""
    is_valid_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"if({is_valid_format}, TRY_CAST({expr} AS DATE), NULL)"


def decode_flag_sql(flag: str, true_label: str, false_label: str) -> str:
    """Return SQL that maps a ``t``/``f`` flag to the given labels."""
    return f"CASE {flag} WHEN 't' THEN '{true_label}' WHEN 'f' THEN '{false_label}' ELSE {flag} END"


def tokens(expr: str) -> str:
    """Return SQL that splits text into a list of word and punctuation tokens."""
    return rf"regexp_extract_all({expr}, '[\p{{L}}\p{{N}}]+|[^\p{{Z}}\t-\r\x85]')"


def words(expr: str) -> str:
    """Return SQL that extracts a list of lowercase words from text."""
    return rf"regexp_extract_all(lower({expr}), '[\p{{L}}\p{{N}}_]{{2,}}')"


def label_values(expr: str) -> str:
    """Return SQL that parses a delimited label string into 36 digits, null where one is missing."""
    last_char = f"right(string_split({expr}, ';')[k], 1)"
    return f"[if({last_char} BETWEEN '0' AND '9', {last_char}::INT, NULL) FOR k IN range(1, 37)]"


def valid_labels_sql(table: str) -> str:
    """Return a query for the distinct ``id, targets`` of rows that have all 36 label values."""
    return f"""
        SELECT DISTINCT id, targets
        FROM (SELECT id, {label_values("categories")} AS targets FROM {table})
        WHERE list_count(targets) = 36"""


NULL_MARKERS = """
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
"""
RENTAL_FIELDS = {
    "calendar": get_schema_fields(schemas.CALENDAR),
    "listings": get_schema_fields(schemas.LISTINGS),
}
DAY_STATE = decode_flag_sql("available", "free", "booked")
HOST_TYPE = decode_flag_sql("host_is_superhost", "superhost", "regular")

TYPED_LISTINGS = f"""
    SELECT * REPLACE (
        {money("price")} AS price, {money("weekly_price")} AS weekly_price,
        {money("cleaning_fee")} AS cleaning_fee, {money("extra_people")} AS extra_people,
        {parse_percent_sql("host_response_rate")} / 100 AS host_response_rate)
    FROM (SELECT {", ".join(f"{nan_to_null(*field)} AS {field[0]}" for field in RENTAL_FIELDS["listings"])}
          FROM listings)"""

TYPED_CALENDAR = f"""
    SELECT *, year(date)::INT AS year, month(date)::INT AS month
    FROM (SELECT listing_id, {parse_date_sql("c.date")} AS date, available, {money("c.price")} AS price
          FROM calendar c)"""

# ``days``: calendar rows joined to listings. ``priced``: the subset with a valid date and price.
WITH_PRICED = f"""
    WITH days AS (
        SELECT c.*, l.* EXCLUDE (price), {HOST_TYPE} AS host_type
        FROM ({TYPED_CALENDAR}) c JOIN ({TYPED_LISTINGS}) l ON listing_id = id),
    priced AS (SELECT * FROM days WHERE date IS NOT NULL AND price IS NOT NULL)"""

WITH_BOOKINGS = """
    WITH counted AS (
        SELECT *,
            (SELECT count(*) FROM calendar WHERE listing_id = id AND available = 'f') booked_days,
            (SELECT count(*) FROM calendar WHERE listing_id = id AND available = 't') free_days
        FROM listings),
    bookings AS (
        SELECT *, booked_days / nullif(booked_days + free_days, 0) AS booked_ratio FROM counted)"""

WITH_DOCUMENTS = """
    WITH docs AS (
        SELECT id, row_number() OVER (PARTITION BY id ORDER BY message)::INT AS variant, message
        FROM (SELECT DISTINCT id, message FROM messages WHERE message IS NOT NULL))"""

WITH_EXAMPLES = f"""
    WITH examples AS (
        SELECT DISTINCT m.*, targets
        FROM messages m JOIN ({valid_labels_sql("categories")}) USING (id)
        WHERE message IS NOT NULL)"""

LABEL_NAMES = f"""
    SELECT k::INT AS label_no, left(string_split(categories, ';')[k], -2) AS label
    FROM range(1, 37) numbers(k), (
        SELECT categories FROM categories WHERE list_count({label_values("categories")}) = 36
        ORDER BY id, categories LIMIT 1)"""
