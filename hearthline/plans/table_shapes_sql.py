"""DuckDB statements of the queries in :mod:`hearthline.plans.table_shapes`."""

from hearthline.plans.shared_sql import (
    RENTAL_FIELDS,
    TYPED_LISTINGS,
    WITH_EXAMPLES,
    nan_to_null,
)
from hearthline.rentals.fields import UNUSED_COLUMNS

_UNUSED_COLUMNS_SQL = ", ".join(UNUSED_COLUMNS)
_URL_COLUMNS_SQL = "listing_url, picture_url, host_url"
_NUMERIC_COLUMNS_SQL = ", ".join(
    f"{nan_to_null(name, dtype)} AS {name}"
    for name, dtype in RENTAL_FIELDS["listings"]
    if dtype != "string"
)

STORED_UPDATES = "SELECT * FROM calendar_updates"

STORE_TYPED_LISTINGS = f"SELECT * EXCLUDE ({_UNUSED_COLUMNS_SQL}, {_URL_COLUMNS_SQL}) FROM ({TYPED_LISTINGS})"

CALENDAR_BY_POSITION = "SELECT price, date, listing_id FROM calendar"

RENAMED_CALENDAR = (
    "SELECT listing_id AS id, date, available, price AS nightly_price FROM calendar"
)

LISTINGS_WITHOUT_UNUSED = f"SELECT * EXCLUDE ({_UNUSED_COLUMNS_SQL}) FROM listings"

LISTINGS_WITHOUT_LINKS = f"SELECT * EXCLUDE ({_URL_COLUMNS_SQL}) FROM listings"

LISTING_NUMBERS = f"SELECT {_NUMERIC_COLUMNS_SQL} FROM listings"

SPLIT_FEATURES_LABELS = f"{WITH_EXAMPLES} SELECT id, message, targets FROM examples"
