"""DuckDB statements of the queries in :mod:`hearthline.plans.values`."""

from hearthline.plans.shared_sql import TYPED_CALENDAR, money, parse_percent_sql

ITEM_SPELLINGS = """
    SELECT left(item, -2) AS name, right(item, 1) AS value, count(*) AS items
    FROM (SELECT unnest(string_split(categories, ';')) AS item FROM categories) GROUP BY ALL"""

NUMERIC_ZIPCODES = r"""
    SELECT id, zipcode,
        if(regexp_full_match(zipcode, '\s*[-+]?[0-9]+\s*'), TRY_CAST(zipcode AS INT), NULL)
            AS zip_number
    FROM listings"""

CALENDAR_AMOUNTS = f"SELECT *, {money('price')} AS amount FROM calendar"

HOST_RATES = f"""
    SELECT id, {parse_percent_sql("l.host_response_rate")} / 100 AS host_response_rate,
        {parse_percent_sql("l.host_acceptance_rate")} / 100 AS host_acceptance_rate
    FROM listings l"""

CALENDAR_MONTHS = f"SELECT listing_id, date, year, month FROM ({TYPED_CALENDAR})"

DAILY_OCCUPANCY = """
    SELECT date, count(*) FILTER (available = 'f') AS booked_days,
        count(*) FILTER (available = 't') AS free_days,
        avg((available = 'f')::INT) FILTER (available IN ('t', 'f')) AS occupancy
    FROM calendar GROUP BY date"""

PRICE_PER_GUEST = f"""
    SELECT id, round_even({money("price")} / nullif(accommodates, 0) * 100, 0) / 100
        AS price_per_guest
    FROM listings"""

TAGGED_PROPERTY_TYPES = """
    SELECT id, property_type,
        if(property_type IN ('Apartment', 'Condominium', 'House', 'Townhouse'), 'main', 'other') tag
    FROM listings"""

COMPOSED_MESSAGES = "SELECT id, nfc_normalize(m.message) AS message FROM messages m"
