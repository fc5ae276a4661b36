"""DuckDB statements of the queries in :mod:`hearthline.plans.upkeep`."""

from hearthline.plans.shared_sql import money, parse_date_sql

_CALENDAR_WINNERS = """
    WITH winners AS (
        SELECT * FROM calendar_updates QUALIFY row_number() OVER (
            PARTITION BY listing_id, date ORDER BY changed_at DESC, update_id DESC) = 1)"""

CALENDAR_TABLE_REPLACE = f"""
    SELECT year(day)::INT AS year, month(day)::INT AS month, count(*) AS stored_rows,
        count(DISTINCT listing_id) AS listings, count(amount) AS priced_rows,
        sum(amount) AS price_total
    FROM (SELECT listing_id, {parse_date_sql("date")} AS day, {money("price")} AS amount
          FROM (SELECT DISTINCT * FROM calendar))
    WHERE day IS NOT NULL GROUP BY ALL"""

CALENDAR_UPSERT = f"""{_CALENDAR_WINNERS}
    SELECT DISTINCT *, NULL::BIGINT AS update_id, 'kept' AS outcome
    FROM calendar ANTI JOIN winners USING (listing_id, date)
    UNION ALL
    SELECT listing_id, date, available, price, update_id,
        if(EXISTS (FROM calendar c WHERE c.listing_id = w.listing_id AND c.date = w.date),
            'updated', 'inserted')
    FROM winners w"""

MESSAGE_UPSERT = """
    WITH winners AS (
        SELECT * FROM incoming_messages QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY sent_at DESC NULLS LAST, delivery_id DESC) = 1)
    SELECT DISTINCT *, NULL::BIGINT AS delivery_id, 'kept' AS outcome
    FROM messages ANTI JOIN winners USING (id)
    UNION ALL
    SELECT id, message, original, genre, delivery_id,
        if(id IN (SELECT id FROM messages), 'updated', 'inserted')
    FROM winners"""

BOOKED_RATIO_REFRESH = f"""{_CALENDAR_WINNERS},
    renewed AS (
        SELECT listing_id, available FROM calendar ANTI JOIN winners USING (listing_id, date)
        UNION ALL SELECT listing_id, available FROM winners),
    counts AS (
        SELECT id,
            (SELECT count(*) FROM calendar WHERE listing_id = id AND available = 'f') AS old_booked,
            (SELECT count(*) FROM calendar WHERE listing_id = id AND available = 't') AS old_free,
            (SELECT count(*) FROM renewed WHERE listing_id = id AND available = 'f') AS new_booked,
            (SELECT count(*) FROM renewed WHERE listing_id = id AND available = 't') AS new_free
        FROM listings WHERE id IN (SELECT listing_id FROM winners))
    SELECT id, old_booked, old_free, old_booked / nullif(old_booked + old_free, 0) AS old_ratio,
        new_booked, new_free, new_booked / nullif(new_booked + new_free, 0) AS new_ratio
    FROM counts"""
