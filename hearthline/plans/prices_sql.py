"""DuckDB statements of the queries in :mod:`hearthline.plans.prices`."""

from hearthline.plans.shared_sql import DAY_STATE, WITH_PRICED, union_all

DAY_CATEGORICAL_COLUMNS = """
    available host_response_time host_is_superhost host_has_profile_pic host_identity_verified
    property_type room_type bed_type instant_bookable cancellation_policy
    require_guest_profile_picture require_guest_phone_verification
""".split()

PRICED_DAYS = f"""{WITH_PRICED}
    SELECT listing_id, date, year, month, {DAY_STATE} AS available, price,
        host_type AS host_is_superhost, property_type, room_type, cancellation_policy, accommodates,
        bedrooms
    FROM priced"""

PRICED_DAY_SELF_JOIN = f"""{WITH_PRICED},
    numbered AS MATERIALIZED (
        SELECT listing_id, date, available, price, row_number() OVER () AS row_no FROM days)
    SELECT listing_id, date, d.available, d.price, count(DISTINCT row_no) AS input_rows,
        count(*) AS joined_rows
    FROM numbered d JOIN priced USING (listing_id, date) GROUP BY ALL"""

_LEVEL_COUNTS = union_all(
    f"""SELECT {position} AS position, '{name}' AS source_column, {name} AS level, count(*) AS ones
    FROM worded WHERE {name} IS NOT NULL GROUP BY {name}"""
    for position, name in enumerate(DAY_CATEGORICAL_COLUMNS)
)

PRICED_DAY_INDICATORS = f"""{WITH_PRICED},
    worded AS (
        SELECT {", ".join(DAY_CATEGORICAL_COLUMNS)}
        FROM (SELECT * REPLACE ({DAY_STATE} AS available, host_type AS host_is_superhost)
              FROM priced))
    SELECT source_column, level, source_column || '_' || level AS indicator,
        (row_number() OVER (ORDER BY position, level) - 1)::INT AS ordinal, ones,
        (SELECT count(*) FROM worded) - ones AS zeros
    FROM ({_LEVEL_COUNTS})"""

CUSTOM_AGGREGATE_TABLE = f"""{WITH_PRICED}
    SELECT neighbourhood_cleansed, room_type, count(*) AS len_price,
        count(DISTINCT price) AS nunique_price, avg(price) AS mean_price, min(price) AS min_price,
        max(price) AS max_price, max(price) - min(price) AS range_price
    FROM days WHERE neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL GROUP BY ALL"""

MONTHLY_PRICE_BY_PROPERTY_TYPE = f"""{WITH_PRICED}
    SELECT year, month, property_type, avg(price) AS mean_price
    FROM priced WHERE property_type IS NOT NULL GROUP BY ALL"""

MONTHLY_PRICE_BY_ROOM_TYPE = f"""{WITH_PRICED}
    SELECT year, month, room_type, avg(price) AS mean_price
    FROM priced WHERE room_type IS NOT NULL GROUP BY ALL"""

DAILY_PROPERTY_TYPE_PROFILE = f"""{WITH_PRICED}
    SELECT date, property_type, avg(price) AS mean_price, count(DISTINCT listing_id) AS listings
    FROM priced WHERE property_type IS NOT NULL GROUP BY ALL"""

DAILY_PRICE_BY_ROOM_TYPE = f"""{WITH_PRICED}
    SELECT date,
        avg(price) FILTER (room_type = 'Entire home/apt') AS entire_home,
        avg(price) FILTER (room_type = 'Private room') AS private_room,
        avg(price) FILTER (room_type = 'Shared room') AS shared_room,
        avg(price) FILTER (room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room'))
            AS other_rooms
    FROM priced WHERE room_type IS NOT NULL GROUP BY ALL"""

PROPERTY_TYPE_SHARE = f"""{WITH_PRICED}
    SELECT *, 100 * listings / sum(listings) OVER () AS listing_pct,
        row_number() OVER (ORDER BY listings DESC, property_type)::INT AS place
    FROM (SELECT property_type, count(DISTINCT listing_id) AS listings
          FROM priced WHERE property_type IS NOT NULL GROUP BY ALL)"""

LISTINGS_BY_REVIEW_SCORE = f"""{WITH_PRICED}
    SELECT review_scores_rating, count(DISTINCT listing_id) AS listings
    FROM priced WHERE review_scores_rating IS NOT NULL GROUP BY ALL"""

CAPACITY_PROFILE = f"""{WITH_PRICED}
    SELECT accommodates, count(DISTINCT listing_id) AS listings, avg(price) AS mean_price
    FROM priced WHERE accommodates IS NOT NULL GROUP BY ALL"""

CANCELLATION_PROFILE = f"""{WITH_PRICED}
    SELECT year, month, cancellation_policy, avg(price) AS mean_price,
        count(DISTINCT listing_id) AS listings, policy_listings
    FROM (SELECT year, month, cancellation_policy, price, listing_id,
              count(DISTINCT listing_id) OVER (PARTITION BY cancellation_policy) AS policy_listings
          FROM priced WHERE cancellation_policy IS NOT NULL)
    GROUP BY ALL"""
