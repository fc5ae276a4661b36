"""DuckDB statements of the queries in :mod:`hearthline.plans.joins`."""

MESSAGES_WITH_CATEGORIES = """
    SELECT * FROM (SELECT *, count(*) AS copies_x FROM messages GROUP BY ALL)
        FULL JOIN (SELECT *, count(*) AS copies_y FROM categories GROUP BY ALL) USING (id)"""

DAYS_WITH_USUAL_PRICE = """
    SELECT listing_id, date, available, c.price AS price_x, id, l.price AS price_y
    FROM calendar c LEFT JOIN listings l ON listing_id = id"""

CHANGED_DAYS = """
    SELECT listing_id, date, c.available AS available_x, c.price AS price_x,
        u.available AS available_y, u.price AS price_y
    FROM calendar c JOIN (
        SELECT * FROM calendar_updates QUALIFY row_number() OVER (
            PARTITION BY listing_id, date ORDER BY changed_at DESC, update_id DESC) = 1
    ) u USING (listing_id, date)"""

LISTING_CHANGE_ACTIVITY = """
    SELECT id, property_type, nullif(count(DISTINCT update_id), 0) AS changes,
        nullif(count(DISTINCT date), 0) AS changed_days
    FROM listings LEFT JOIN calendar_updates ON listing_id = id GROUP BY ALL"""

ROWS_PER_LISTING = """
    SELECT *
    FROM (SELECT listing_id, count(*) AS calendar_rows FROM calendar GROUP BY ALL)
        FULL JOIN (
            SELECT listing_id, count(*) AS calendar_updates_rows FROM calendar_updates GROUP BY ALL
        ) USING (listing_id)"""
