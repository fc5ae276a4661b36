"""Column groups and flag values for the calendar and listings tables."""

FREE, BOOKED = "t", "f"
SUPERHOST, REGULAR = "t", "f"

# Labels that replace flag values in reports. Unmapped values are left unchanged.
FLAG_LABELS = {
    "available": {FREE: "free", BOOKED: "booked"},
    "host_is_superhost": {SUPERHOST: "superhost", REGULAR: "regular"},
}

# Listing columns that contain currency amounts, and the one that contains a percentage.
MONEY_COLUMNS = ("price", "weekly_price", "cleaning_fee", "extra_people")
RESPONSE_RATE = "host_response_rate"

# Listing columns that no analysis uses, in source file order: URLs (matched by name substring),
# free text, addresses and the listing price, which is superseded by the calendar price.
URL_COLUMN_SUBSTRING = "url"
UNUSED_COLUMNS = (
    "name",
    "summary",
    "space",
    "description",
    "neighborhood_overview",
    "notes",
    "transit",
    "host_name",
    "host_location",
    "host_about",
    "host_acceptance_rate",
    "street",
    "neighbourhood",
    "city",
    "state",
    "zipcode",
    "smart_location",
    "latitude",
    "longitude",
    "is_location_exact",
    "price",
    "calendar_updated",
)

# Categorical columns to one-hot encode. Listing-days also include the availability flag.
LISTING_CATEGORICAL_COLUMNS = (
    "host_response_time",
    "host_is_superhost",
    "host_has_profile_pic",
    "host_identity_verified",
    "property_type",
    "room_type",
    "bed_type",
    "instant_bookable",
    "cancellation_policy",
    "require_guest_profile_picture",
    "require_guest_phone_verification",
)
DAY_CATEGORICAL_COLUMNS = ("available", *LISTING_CATEGORICAL_COLUMNS)

# Numeric columns of the cleaned listing-day table.
DAY_NUMERIC_COLUMNS = (
    "listing_id",
    "price",
    "id",
    "host_id",
    "host_response_rate",
    "host_listings_count",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "weekly_price",
    "cleaning_fee",
    "guests_included",
    "extra_people",
    "minimum_nights",
    "maximum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "year",
    "month",
)

# The property types that are common enough to compare.
MAIN_PROPERTY_TYPES = ("Apartment", "Condominium", "House", "Townhouse")

MONTH_COLUMNS = ("year", "month")
NEIGHBOURHOOD = "neighbourhood_cleansed"
