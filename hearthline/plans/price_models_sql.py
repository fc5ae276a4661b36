"""DuckDB statements of the queries in :mod:`hearthline.plans.price_models`."""

from hearthline.plans.shared_sql import WITH_PRICED

DAY_NUMERIC_COLUMNS = """
    listing_id price id host_id host_response_rate host_listings_count accommodates bathrooms
    bedrooms beds weekly_price cleaning_fee guests_included extra_people minimum_nights
    maximum_nights number_of_reviews review_scores_rating year month
""".split()

_FINITE_COLUMNS = ", ".join(
    f"if(isfinite(p.{name}::DOUBLE), p.{name}::DOUBLE, NULL) AS {name}"
    for name in DAY_NUMERIC_COLUMNS
)

_CORRELATION_CELLS = ",\n".join(
    f"{{'col_a': '{col_a}', 'col_b': '{col_b}', 'later': {i > j}, 'n': regr_count({col_a}, {col_b})::BIGINT,"
    f" 'r': nullif(corr({col_a}, {col_b}), 'NaN'::DOUBLE)}}"
    for i, col_a in enumerate(DAY_NUMERIC_COLUMNS)
    for j, col_b in enumerate(DAY_NUMERIC_COLUMNS)
)

_WITH_CORRELATION_MATRIX = f"""{WITH_PRICED},
    matrix AS (
        SELECT unnest(cells, recursive := true)
        FROM (SELECT [{_CORRELATION_CELLS}] AS cells FROM (SELECT {_FINITE_COLUMNS} FROM priced p)))"""

CORRELATION_MATRIX = f"{_WITH_CORRELATION_MATRIX} SELECT col_a, col_b, n, r FROM matrix"

STRONG_CORRELATIONS = f"""{_WITH_CORRELATION_MATRIX}
    SELECT col_a, col_b, r, 'price' IN (col_a, col_b) AS with_price
    FROM matrix WHERE later AND r > 0.6"""
