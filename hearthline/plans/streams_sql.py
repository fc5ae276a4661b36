"""DuckDB statements of the tables that the streams in :mod:`hearthline.plans.streams` end with."""

from hearthline.plans.shared_sql import (
    DAY_STATE,
    WITH_PRICED,
    label_values,
    money,
    parse_date_sql,
    tokens,
)

STREAM_BOOKED_RATIO = """
    SELECT listing_id, count(*) FILTER (available = 'f') AS booked_days,
        count(*) FILTER (available = 't') AS free_days,
        booked_days / nullif(booked_days + free_days, 0) AS booked_ratio
    FROM calendar GROUP BY listing_id"""

STREAM_MONTHLY_HOST_PRICES = f"""{WITH_PRICED}
    SELECT year, month, host_type, count(*) AS priced_days, avg(price) AS mean_price,
        stddev_samp(price) AS std_price, min(price) AS min_price, max(price) AS max_price
    FROM priced WHERE host_type IS NOT NULL GROUP BY ALL"""

STREAM_CALENDAR_LATEST = f"""
    SELECT listing_id, {parse_date_sql("u.date")} AS date, update_id, {DAY_STATE} AS available,
        {money("u.price")} AS price, count(*) OVER (PARTITION BY listing_id, u.date) AS changes
    FROM (SELECT DISTINCT * FROM calendar_updates) u
    WHERE {parse_date_sql("u.date")} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, u.date ORDER BY changed_at DESC, update_id DESC) = 1"""

STREAM_MESSAGE_LABELLING = f"""
    SELECT DISTINCT m.*,
        array_to_string([coalesce(v::VARCHAR, '?') FOR v IN {label_values("c.categories")}], '')
            AS label_values
    FROM (SELECT DISTINCT * FROM messages) m
        JOIN (SELECT DISTINCT * FROM categories) c USING (id)"""

STREAM_MESSAGE_VOLUME = f"""
    SELECT coalesce(sent_at, received_at)::DATE AS sent_day, coalesce(d.genre, 'unknown') AS genre,
        count(*) AS deliveries,
        count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_deliveries,
        avg(len({tokens("message")})) AS mean_tokens
    FROM (SELECT DISTINCT * FROM incoming_messages) d GROUP BY ALL"""
