"""DDL schemas for the CSV and streaming inputs and for the listing-day table."""

CALENDAR = "listing_id bigint, date string, available string, price string"

CALENDAR_UPDATES = (
    f"update_id bigint, {CALENDAR}, changed_at timestamp_ntz, received_at timestamp_ntz"
)

LISTINGS = """
    id bigint, listing_url string, last_scraped string, name string, summary string, space string,
    description string, neighborhood_overview string, notes string, transit string,
    picture_url string, host_id bigint, host_url string, host_name string, host_since string,
    host_location string, host_about string, host_response_time string, host_response_rate string,
    host_acceptance_rate string, host_is_superhost string, host_listings_count double,
    host_verifications string, host_has_profile_pic string, host_identity_verified string,
    street string, neighbourhood string, neighbourhood_cleansed string, district string,
    city string, state string, zipcode string, smart_location string, country string,
    latitude double, longitude double, is_location_exact string, property_type string,
    room_type string, accommodates bigint, bathrooms double, bedrooms double, beds double,
    bed_type string, square_feet double, price string, weekly_price string, monthly_price string,
    security_deposit string, cleaning_fee string, guests_included bigint, extra_people string,
    minimum_nights bigint, maximum_nights bigint, calendar_updated string,
    has_availability string, number_of_reviews bigint, review_scores_rating double,
    license string, instant_bookable string, cancellation_policy string,
    require_guest_profile_picture string, require_guest_phone_verification string
"""

LISTING_DAYS = """
    listing_id bigint, date date, available string, price double, id bigint, last_scraped string,
    host_id bigint, host_since string, host_response_time string, host_response_rate double,
    host_is_superhost string, host_listings_count double, host_verifications string,
    host_has_profile_pic string, host_identity_verified string, neighbourhood_cleansed string,
    district string, country string, property_type string, room_type string, accommodates bigint,
    bathrooms double, bedrooms double, beds double, bed_type string, weekly_price double,
    cleaning_fee double, guests_included bigint, extra_people double, minimum_nights bigint,
    maximum_nights bigint, has_availability string, number_of_reviews bigint,
    review_scores_rating double, instant_bookable string, cancellation_policy string,
    require_guest_profile_picture string, require_guest_phone_verification string, year int,
    month int
"""

MESSAGES = "id bigint, message string, original string, genre string"

CATEGORIES = "id bigint, categories string"

INCOMING_MESSAGES = (
    f"delivery_id bigint, {MESSAGES}, sent_at timestamp_ntz, received_at timestamp_ntz"
)
