"""DuckDB statements of the queries in :mod:`hearthline.plans.popularity`."""

from hearthline.plans.shared_sql import WITH_BOOKINGS, money, parse_percent_sql

BOOKED_RATIO = f"""{WITH_BOOKINGS}
    SELECT id, booked_days, free_days, booked_ratio, {money("b.price")} AS price,
        {money("b.weekly_price")} AS weekly_price, {money("b.cleaning_fee")} AS cleaning_fee,
        {money("b.extra_people")} AS extra_people,
        {parse_percent_sql("b.host_response_rate")} / 100 AS host_response_rate
    FROM bookings b"""

POPULARITY_BY_PROPERTY_TYPE = f"""{WITH_BOOKINGS}
    SELECT *, if(property_type IN ('House', 'Townhouse', 'Apartment', 'Condominium'),
            'main', 'other') AS tag,
        row_number() OVER (ORDER BY round(mean_ratio, 9) NULLS LAST, property_type)::INT AS place
    FROM (SELECT property_type, count(*) AS listings, avg(booked_ratio) AS mean_ratio
          FROM bookings WHERE property_type IS NOT NULL GROUP BY ALL)"""

POPULARITY_BY_ROOM_TYPE = f"""{WITH_BOOKINGS}
    SELECT *, row_number() OVER (ORDER BY round(mean_ratio, 9), room_type)::INT AS place
    FROM (SELECT room_type, avg(booked_ratio) AS mean_ratio
          FROM bookings WHERE room_type IS NOT NULL AND booked_ratio IS NOT NULL GROUP BY ALL)"""

TOP_NEIGHBOURHOODS = f"""{WITH_BOOKINGS}
    SELECT *, row_number() OVER (
        ORDER BY round(booked_pct, 7) DESC NULLS LAST, neighbourhood_cleansed)::INT AS place
    FROM (SELECT neighbourhood_cleansed, 100 * avg(booked_ratio) AS booked_pct,
              100 * count(*) / (SELECT count(neighbourhood_cleansed) FROM listings) AS listing_pct
          FROM bookings WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed)
    QUALIFY place <= 10"""

POPULARITY_BY_POLICY = f"""{WITH_BOOKINGS}
    SELECT cancellation_policy, avg(booked_ratio) AS mean_ratio
    FROM bookings WHERE cancellation_policy IS NOT NULL AND booked_ratio IS NOT NULL GROUP BY ALL"""

POPULARITY_BY_RESPONSE_RATE = f"""{WITH_BOOKINGS}
    SELECT response_pct, response_pct / 100 AS response_rate, avg(booked_ratio) AS mean_ratio
    FROM (SELECT {parse_percent_sql("host_response_rate")} AS response_pct, booked_ratio FROM bookings)
    WHERE response_pct IS NOT NULL AND booked_ratio IS NOT NULL GROUP BY ALL"""

POPULARITY_BY_CAPACITY = f"""{WITH_BOOKINGS}
    SELECT accommodates, avg(booked_ratio) AS mean_ratio
    FROM bookings WHERE accommodates < 7 AND booked_ratio IS NOT NULL GROUP BY ALL"""

MIN_NIGHTS_POINTS = f"""{WITH_BOOKINGS}
    SELECT id, minimum_nights, booked_ratio FROM bookings WHERE minimum_nights < 100"""

MIN_NIGHTS_PROFILE = f"""{WITH_BOOKINGS}
    SELECT *, row_number() OVER (
        ORDER BY round(mean_booked_ratio, 9) NULLS LAST, minimum_nights)::INT AS place
    FROM (SELECT minimum_nights, avg(booked_ratio) AS mean_booked_ratio, avg(amount) AS mean_price,
              count(DISTINCT booked_ratio) AS nunique_booked_ratio,
              count(DISTINCT amount) AS nunique_price
          FROM (SELECT *, {money("price")} AS amount FROM bookings)
          WHERE minimum_nights IS NOT NULL GROUP BY ALL)"""
