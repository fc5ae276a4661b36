"""DuckDB statements of the queries in :mod:`hearthline.plans.row_filters`."""

from hearthline.plans.shared_sql import DAY_STATE, TYPED_LISTINGS, nan_to_null

BOOKED_DAYS = "SELECT * FROM calendar WHERE available = 'f'"

MULTI_NIGHT_LISTINGS = """
    SELECT id, minimum_nights FROM listings WHERE minimum_nights BETWEEN 2 AND 99"""

FULLY_SIZED_LISTINGS = f"""
    SELECT id, accommodates, bathrooms, bedrooms, beds FROM ({TYPED_LISTINGS})
    WHERE accommodates + bathrooms + bedrooms + beds IS NOT NULL"""

LISTINGS_WITH_DEFAULTS = f"""
    SELECT id, coalesce({nan_to_null("l.bedrooms", "double")}, 0) AS bedrooms,
        coalesce(l.cleaning_fee, '$0.00') AS cleaning_fee,
        coalesce(l.host_response_time, 'unknown') AS host_response_time
    FROM listings l"""

CALENDAR_IN_WORDS = f"SELECT * REPLACE ({DAY_STATE} AS available) FROM calendar"

DISTINCT_MESSAGES = "SELECT *, count(*) AS copies FROM messages GROUP BY ALL"

LISTINGS_BY_RATING = f"""
    SELECT id, review_scores_rating FROM ({TYPED_LISTINGS})
    ORDER BY review_scores_rating DESC NULLS LAST, id"""

MOST_REVIEWED_LISTINGS = """
    SELECT id, number_of_reviews,
        row_number() OVER (ORDER BY number_of_reviews DESC NULLS LAST, id)::INT AS place
    FROM listings QUALIFY place <= 10"""

FIRST_PACKED_LABELS = (
    "SELECT * FROM categories c WHERE c.categories NOTNULL ORDER BY ALL LIMIT 1"
)
