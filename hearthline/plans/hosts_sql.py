"""DuckDB statements of the queries in :mod:`hearthline.plans.hosts`."""

from hearthline.plans.shared_sql import WITH_PRICED

HOST_TYPE_SHARE = f"""{WITH_PRICED}
    SELECT *, round_even(10000 * listings / sum(listings) OVER (), 0) / 100 AS host_pct
    FROM (SELECT host_type, count(DISTINCT listing_id) AS listings
          FROM priced WHERE host_type IS NOT NULL GROUP BY ALL)"""

MONTHLY_PRICE_BY_HOST_TYPE = f"""{WITH_PRICED}
    SELECT year, month, host_type, avg(price) AS mean_price
    FROM priced WHERE host_type IS NOT NULL GROUP BY ALL"""

PRICE_BY_PROPERTY_AND_HOST = f"""{WITH_PRICED}
    SELECT year, month,
        avg(price) FILTER (cell = 'Apartment f') AS apartment_regular,
        avg(price) FILTER (cell = 'Apartment t') AS apartment_superhost,
        avg(price) FILTER (cell = 'House f') AS house_regular,
        avg(price) FILTER (cell = 'House t') AS house_superhost
    FROM (SELECT *, property_type || ' ' || host_is_superhost AS cell FROM priced)
    WHERE property_type IN ('House', 'Apartment') AND host_is_superhost IN ('t', 'f')
    GROUP BY ALL"""

BOOKED_PCT_BY_HOST_TYPE = f"""{WITH_PRICED},
    counts AS (
        SELECT year, month,
            nullif(count(*) FILTER (cell = 'ff'), 0) AS regular_booked,
            nullif(count(*) FILTER (cell = 'ft'), 0) AS regular_free,
            nullif(count(*) FILTER (cell = 'tf'), 0) AS superhost_booked,
            nullif(count(*) FILTER (cell = 'tt'), 0) AS superhost_free
        FROM (SELECT *, host_is_superhost || available AS cell FROM days)
        WHERE date IS NOT NULL AND available IN ('t', 'f') AND host_is_superhost IN ('t', 'f')
        GROUP BY ALL)
    SELECT *, 100 * regular_booked / (regular_booked + regular_free) AS regular_booked_pct,
        100 * superhost_booked / (superhost_booked + superhost_free) AS superhost_booked_pct
    FROM counts"""

HOST_PRICE_SUMMARY = f"""{WITH_PRICED}
    SELECT host_type, count(*) AS n, avg(price) AS mean_price, stddev_samp(price) AS std_price,
        min(price) AS min_price, quantile_cont(price, 0.25) AS q1,
        quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3,
        max(price) AS max_price
    FROM priced WHERE host_type IS NOT NULL GROUP BY ALL"""

HOST_PRICE_DENSITY = f"""{WITH_PRICED},
    samples AS (SELECT host_type, price FROM priced WHERE host_is_superhost IN ('t', 'f')),
    grid AS (
        SELECT host_type, h, point::INT AS point,
            low - 3 * h + point * (high - low + 6 * h) / 199 AS x
        FROM range(200) points(point), (
            SELECT host_type, stddev_samp(price) * pow(count(*), -0.2) AS h, min(price) AS low,
                max(price) AS high
            FROM samples GROUP BY ALL HAVING low < high))
    SELECT host_type, point, x, if(mean < 1e-12, 0, mean) AS density
    FROM (SELECT host_type, point, x,
              avg(exp(-pow((x - price) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS mean
          FROM grid JOIN samples USING (host_type) GROUP BY ALL)"""
