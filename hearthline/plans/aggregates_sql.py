"""DuckDB statements of the queries in :mod:`hearthline.plans.aggregates`."""

from hearthline.messages.labels import MESSAGE_COLUMNS
from hearthline.plans.shared_sql import (
    HOST_TYPE,
    TYPED_LISTINGS,
    WITH_PRICED,
    union_all,
)

MESSAGE_MISSING_PROFILE = union_all(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, count(*) AS total_rows,
        count(*) - count({name}) AS missing_rows,
        100 * avg(({name} IS NULL)::INT) AS missing_pct
    FROM messages""" for ordinal, name in enumerate(MESSAGE_COLUMNS)
)

DISTINCT_NEIGHBOURHOODS = "SELECT DISTINCT neighbourhood_cleansed FROM listings"

REDELIVERED_UPDATES = """
    SELECT count(*) AS total_rows, count(DISTINCT update_id) AS distinct_rows,
        count(*) - count(DISTINCT update_id) AS duplicate_rows,
        coalesce(max(copies), 0) AS max_copies,
        count(DISTINCT (listing_id, date)) FILTER (changes > 1) AS conflicting_keys
    FROM (SELECT *, count(*) OVER (PARTITION BY update_id) AS copies,
              count(DISTINCT update_id) OVER (PARTITION BY listing_id, date) AS changes
          FROM calendar_updates)"""

RATING_BY_HOST_TYPE = f"""
    SELECT {HOST_TYPE} AS host_type, avg(review_scores_rating) AS mean_review_scores_rating
    FROM ({TYPED_LISTINGS}) WHERE host_type NOTNULL AND review_scores_rating NOTNULL GROUP BY ALL"""

HOSTS_BY_NEIGHBOURHOOD = """
    SELECT neighbourhood_cleansed, count(DISTINCT host_id) AS nunique_host_id
    FROM listings WHERE neighbourhood_cleansed IS NOT NULL GROUP BY ALL"""

DAYS_BY_STATE = """
    SELECT available, count(*) AS len_price FROM calendar WHERE available NOTNULL GROUP BY ALL"""

PRICE_RANGE_BY_HOST_TYPE = f"""{WITH_PRICED}
    SELECT host_type, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
    FROM priced WHERE host_type IS NOT NULL GROUP BY ALL"""

FEES_BY_ROOM_TYPE = f"""
    SELECT room_type, avg(cleaning_fee) AS mean_cleaning_fee,
        avg(extra_people) AS mean_extra_people,
        count(DISTINCT cleaning_fee) AS nunique_cleaning_fee,
        count(DISTINCT extra_people) AS nunique_extra_people
    FROM ({TYPED_LISTINGS}) WHERE room_type IS NOT NULL GROUP BY ALL"""

ROOM_TYPE_SHARES = """
    SELECT room_type, count(*) AS listings,
        100 * count(*) / (SELECT count(room_type) FROM listings) AS pct
    FROM listings WHERE room_type IS NOT NULL GROUP BY room_type"""

POLICY_TOTALS = f"""{WITH_PRICED}
    SELECT cancellation_policy, count(DISTINCT listing_id) AS listings
    FROM priced WHERE cancellation_policy IS NOT NULL GROUP BY ALL"""

DAY_STATES_BY_LISTING = """
    SELECT listing_id, nullif(count(*) FILTER (available = 'f'), 0) AS booked,
        nullif(count(*) FILTER (available = 't'), 0) AS free
    FROM calendar WHERE available IS NOT NULL GROUP BY ALL"""

OVERALL_PRICE_SUMMARY = f"""{WITH_PRICED}
    SELECT count(*) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
        quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
        quantile_cont(price, 0.75) AS q3, max(price) AS max
    FROM priced HAVING n > 0"""
