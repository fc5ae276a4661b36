"""Test the queries on a small synthetic dataset against hand-computed expected values.

The priced days are 100, 100 (January) and 160 (February) for listing 1, 40 (January) for listing 2
and 60 (January) for listing 3. The booked ratios of listings 1 to 4 are 1/2, 1/4, 0 and null.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import exp, hypot, log, pi, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthline.cli import find_query
from tests.data_folders import NAN, pack_labels
from tests.support import assert_same_rows, collect_rows

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)
HOME, ROOM = "Entire home/apt", "Private room"
LISTINGS = {
    "id": [1, 2, 3, 4],
    "host_response_rate": ["80%", "80", None, None],
    "host_is_superhost": ["t", "f", "f", None],
    "neighbourhood_cleansed": ["North", "North", "South", "East"],
    "country": ["Here"] * 4,
    "property_type": ["House", "Apartment", "House", "Boat"],
    "room_type": [HOME, ROOM, "Tent", None],
    "accommodates": [4, 2, 7, 2],
    "price": ["$100.00", "$40.00", "N/A", None],
    "minimum_nights": [2, 2, 100, 1],
    "review_scores_rating": [90, 80, NAN, 90],
    "cancellation_policy": ["strict", "flexible", "strict", None],
}
TABLES = {
    "calendar": [
        *[(1, "2024-01-01", "t", "$100")] * 2,
        (1, "2024-01-01", "f", None),
        (1, "2024-02-01", "f", "$160"),
        (2, "2024-01-01", "t", "$40"),
        (2, "2024-02-30", "f", "$999"),
        (2, "2024-02-01", "t", "free"),
        (2, "2024-02-02", "t", None),
        (3, "2024-01-01", "t", "$60"),
        (9, "2024-01-01", "t", "$10"),
    ],
    "calendar_updates": [
        (1, 1, "2024-01-01", "f", None, LATE, EARLY),
        (2, 1, "2024-01-01", "t", "$5", EARLY, LATE),
        *[(3, 4, "2024-03-01", "f", None, EARLY, EARLY)] * 2,
    ],
    "messages": [
        *[(1, "need water", None, "sms")] * 2,
        (1, "the dogs need", None, "forum"),
        (2, "water, water!", None, "sms"),
        (3, None, None, "sms"),
    ],
    "categories": [(1, pack_labels({0: "1"})), (2, pack_labels({1: "2"})), (4, None)],
    "triage_tags": [(1, pack_labels({0: "1"})), (2, pack_labels({0: "1"}))],
    "incoming_messages": [
        (7, 2, "need need dogs cats", None, "sms", LATE, LATE),
        (8, 2, None, None, "sms", EARLY, LATE),
        (9, 5, "", None, None, None, LATE),
    ],
    "stop_words": [("the",)],
    "lemmas": [("dogs", "dog")],
}

JAN, FEB = (2024, 1), (2024, 2)
JAN_1, FEB_1 = date(2024, 1, 1), date(2024, 2, 1)
# IDF of a term that appears in two (COMMON) or one (RARE) of the three documents.
COMMON, RARE = log(4 / 3) + 1, log(2) + 1
# KDE bandwidth for the regular hosts' prices, 40 and 60.
KDE_BANDWIDTH = sqrt(200) * 2**-0.2

# EXPECTED maps each query name to a SQL filter on its output and the expected rows.
ALL_ROWS_FILTER = "true"
EXPECTED = {
    "data_quality.missing_report": (
        "table_name = 'calendar'",
        [("calendar", "price", 10, 2, 20.0, 1)],
    ),
    "data_quality.joined_missing_profile": (
        "column_name IN ('price_x', 'id', 'price_y', 'name')",
        [("price_x", 3, 2, 20.0), ("id", 4, 1, 10.0), ("price_y", 12, 1, 10.0)],
    ),
    "data_quality.schema_profile": (
        "table_name = 'calendar' AND ordinal IN (0, 3)",
        [
            ("calendar", "listing_id", 0, "bigint", True, 10, 10, 4),
            ("calendar", "price", 3, "string", False, 10, 8, 8),
        ],
    ),
    "data_quality.duplicate_row_count": (
        ALL_ROWS_FILTER,
        [
            ("calendar", 10, 9, 1, 2, 1),
            ("messages", 5, 4, 1, 2, 1),
            ("categories", 3, 3, 0, 1, 0),
        ],
    ),
    "data_quality.sparse_column_prune": (
        "column_name IN ('name', 'host_response_rate')",
        [
            ("listings", "name", 100.0, False, None),
            ("listings", "host_response_rate", 50.0, True, 1),
        ],
    ),
    "data_quality.constant_column_prune": (
        "column_name = 'country'",
        [("listings", "country", False, False), ("joined", "country", True, False)],
    ),
    "data_quality.rental_parse_audit": (
        "bad_values > 0",
        [
            ("calendar", "date", 0, 9, 1, "2024-02-30"),
            ("calendar", "price", 2, 7, 1, "free"),
            ("listings", "price", 1, 2, 1, "N/A"),
        ],
    ),
    "data_quality.packed_label_validation": (
        ALL_ROWS_FILTER,
        [(2, "not_binary", 1), (4, "missing", 1)],
    ),
    "data_quality.message_join_coverage": (
        "id <> 2",
        [
            (1, "matched", 3, 1, 2, 1, 3),
            (3, "message_only", 1, 0, 1, 0, 1),
            (4, "categories_only", 0, 1, 0, 1, 1),
        ],
    ),
    "upkeep.calendar_table_replace": (
        ALL_ROWS_FILTER,
        [(*JAN, 5, 4, 4, 210.0), (*FEB, 3, 2, 1, 160.0)],
    ),
    "upkeep.calendar_upsert": (
        "listing_id IN (1, 4)",
        [
            (1, "2024-01-01", "f", None, 1, "updated"),
            (1, "2024-02-01", "f", "$160", None, "kept"),
            (4, "2024-03-01", "f", None, 3, "inserted"),
        ],
    ),
    "upkeep.message_upsert": (
        "id > 1",
        [
            (2, "need need dogs cats", None, "sms", 7, "updated"),
            (3, None, None, "sms", None, "kept"),
            (5, "", None, None, 9, "inserted"),
        ],
    ),
    "upkeep.booked_ratio_refresh": (
        ALL_ROWS_FILTER,
        [(1, 2, 2, 0.5, 2, 0, 1.0), (4, 0, 0, None, 1, 0, 1.0)],
    ),
    "prices.priced_days": (
        "month = 2",
        [
            (
                1,
                FEB_1,
                *FEB,
                "booked",
                160.0,
                "superhost",
                "House",
                HOME,
                "strict",
                4,
                None,
            )
        ],
    ),
    "prices.priced_day_self_join": (
        "joined_rows > 1",
        [(1, JAN_1, "t", 100.0, 2, 4), (1, JAN_1, "f", None, 1, 2)],
    ),
    "prices.priced_day_indicators": (
        "ordinal IN (0, 3, 5)",
        [
            ("available", "booked", "available_booked", 0, 1, 4),
            ("host_is_superhost", "superhost", "host_is_superhost_superhost", 3, 3, 2),
            ("property_type", "House", "property_type_House", 5, 4, 1),
        ],
    ),
    "prices.custom_aggregate_table": (
        "neighbourhood_cleansed = 'North'",
        [
            ("North", HOME, 4, 2, 120, 100, 160, 60),
            ("North", ROOM, 4, 2, 519.5, 40, 999, 959),
        ],
    ),
    "prices.monthly_price_by_property_type": (
        ALL_ROWS_FILTER,
        [(*JAN, "Apartment", 40.0), (*JAN, "House", 260 / 3), (*FEB, "House", 160.0)],
    ),
    "prices.monthly_price_by_room_type": (
        ALL_ROWS_FILTER,
        [
            (*JAN, HOME, 100.0),
            (*JAN, ROOM, 40.0),
            (*JAN, "Tent", 60.0),
            (*FEB, HOME, 160.0),
        ],
    ),
    "prices.daily_property_type_profile": (
        ALL_ROWS_FILTER,
        [
            (JAN_1, "Apartment", 40.0, 1),
            (JAN_1, "House", 260 / 3, 2),
            (FEB_1, "House", 160.0, 1),
        ],
    ),
    "prices.daily_price_by_room_type": (
        ALL_ROWS_FILTER,
        [(JAN_1, 100.0, 40.0, None, 60.0), (FEB_1, 160.0, None, None, None)],
    ),
    "prices.property_type_share": (
        ALL_ROWS_FILTER,
        [("House", 2, 200 / 3, 1), ("Apartment", 1, 100 / 3, 2)],
    ),
    "prices.listings_by_review_score": (ALL_ROWS_FILTER, [(80.0, 1), (90.0, 1)]),
    "prices.capacity_profile": (
        ALL_ROWS_FILTER,
        [(2, 1, 40.0), (4, 1, 120.0), (7, 1, 60.0)],
    ),
    "prices.cancellation_profile": (
        ALL_ROWS_FILTER,
        [(*JAN, "flexible", 40.0, 1, 1), (*JAN, "strict", 260 / 3, 2, 2)]
        + [(*FEB, "strict", 160.0, 1, 2)],
    ),
    "hosts.host_type_share": (
        ALL_ROWS_FILTER,
        [("regular", 2, 66.67), ("superhost", 1, 33.33)],
    ),
    "hosts.monthly_price_by_host_type": (
        ALL_ROWS_FILTER,
        [
            (*JAN, "regular", 50.0),
            (*JAN, "superhost", 100.0),
            (*FEB, "superhost", 160.0),
        ],
    ),
    "hosts.price_by_property_and_host": (
        ALL_ROWS_FILTER,
        [(*JAN, 40.0, None, 60.0, 100.0), (*FEB, None, None, None, 160.0)],
    ),
    "hosts.booked_pct_by_host_type": (
        ALL_ROWS_FILTER,
        [(*JAN, None, 2, 1, 2, None, 100 / 3), (*FEB, None, 2, 1, None, None, None)],
    ),
    "hosts.host_price_summary": (
        ALL_ROWS_FILTER,
        [
            ("regular", 2, 50, sqrt(200), 40, 45, 50, 55, 60),
            ("superhost", 3, 120, sqrt(1200), 100, 100, 100, 130, 160),
        ],
    ),
    "hosts.host_price_density": (
        "host_type = 'regular' AND point = 0",
        [
            (
                "regular",
                0,
                40 - 3 * KDE_BANDWIDTH,
                (exp(-9 / 2) + exp(-((3 + 20 / KDE_BANDWIDTH) ** 2) / 2))
                / (2 * KDE_BANDWIDTH * sqrt(2 * pi)),
            )
        ],
    ),
    "popularity.booked_ratio": (
        "id > 1",
        [(2, 1, 3, 0.25, 40.0, None, None, None, 0.8), (3, 0, 1, 0.0, *[None] * 5)]
        + [(4, 0, 0, *[None] * 6)],
    ),
    "popularity.popularity_by_property_type": (
        ALL_ROWS_FILTER,
        [("Apartment", 1, 0.25, "main", 1), ("House", 2, 0.25, "main", 2)]
        + [("Boat", 1, None, "other", 3)],
    ),
    "popularity.popularity_by_room_type": (
        ALL_ROWS_FILTER,
        [("Tent", 0.0, 1), (ROOM, 0.25, 2), (HOME, 0.5, 3)],
    ),
    "popularity.top_neighbourhoods": (
        ALL_ROWS_FILTER,
        [("North", 37.5, 50.0, 1), ("South", 0.0, 25.0, 2), ("East", None, 25.0, 3)],
    ),
    "popularity.popularity_by_policy": (
        ALL_ROWS_FILTER,
        [("flexible", 0.25), ("strict", 0.25)],
    ),
    "popularity.popularity_by_response_rate": (ALL_ROWS_FILTER, [(80.0, 0.8, 0.375)]),
    "popularity.popularity_by_capacity": (ALL_ROWS_FILTER, [(2, 0.25), (4, 0.5)]),
    "popularity.min_nights_points": (
        ALL_ROWS_FILTER,
        [(1, 2, 0.5), (2, 2, 0.25), (4, 1, None)],
    ),
    "popularity.min_nights_profile": (
        ALL_ROWS_FILTER,
        [
            (100, 0.0, None, 1, 0, 1),
            (2, 0.375, 70.0, 2, 2, 2),
            (1, None, None, 0, 0, 3),
        ],
    ),
    # Centered sums of squares: price 8480, accommodates 12.8. Their sum of cross products is 8.
    "price_models.correlation_matrix": (
        "col_a = 'price' AND col_b IN ('accommodates', 'year')",
        [
            ("price", "accommodates", 5, 8 / sqrt(8480 * 12.8)),
            ("price", "year", 5, None),
        ],
    ),
    # For price and review score, over the four days with a score, these sums are 7200, 75 and 600.
    "price_models.strong_correlations": (
        "with_price",
        [
            ("review_scores_rating", "price", 600 / sqrt(7200 * 75), True),
            ("month", "price", 68 / sqrt(8480 * 0.8), True),
        ],
    ),
    "text_features.message_tokens": (
        "id > 1",
        [(2, 1, ["water", ",", "water", "!"], 4)],
    ),
    "text_features.normalized_message_tokens": (
        ALL_ROWS_FILTER,
        [
            (1, 1, ["need", "water"]),
            (1, 2, ["dog", "need"]),
            (2, 1, ["water", "water"]),
        ],
    ),
    "text_features.message_ngram_counts": (
        "id = 2",
        [(2, 1, "water", 1, 2), (2, 1, "water water", 2, 1)],
    ),
    "text_features.capped_vocabulary": (
        "term = 'water' AND max_features = 5000",
        [(1, 5000, "water", 3, 3, 2), (2, 5000, "water", 6, 3, 2)],
    ),
    "text_features.message_tfidf": (
        "term = 'need'",
        [
            (1, 1, "need", COMMON, sqrt(1 / 2), sqrt(1 / 2)),
            (1, 2, "need", COMMON, COMMON / hypot(COMMON, RARE, RARE), sqrt(1 / 3)),
        ],
    ),
    "text_features.keyword_tfidf": (
        "id = 2 OR term IN ('dog', 'the')",
        [(1, 2, "dog", 1, RARE / hypot(COMMON, RARE)), (2, 1, "water", 2, 1.0)],
    ),
    "text_features.message_feature_vectors": (
        "id = 2",
        [
            (2, 1, 6, 2 * COMMON / hypot(2 * COMMON, RARE)),
            (2, 1, 7, RARE / hypot(2 * COMMON, RARE)),
            (2, 1, 8, 4.0),
        ],
    ),
    "text_features.incoming_message_features": (
        "term <> 'need'",
        [(7, "dogs", RARE / hypot(2 * COMMON, RARE))],
    ),
    "labels.label_prevalence": (
        "label_no = 2",
        [("forum", 2, "asks_help", 1, 0, 0.0), ("sms", 2, "asks_help", 2, 1, 0.5)],
    ),
    "labels.top_keywords_by_label": (
        "label_no = 1",
        [(1, 1, "need", 2, 0, 1.0), (1, 2, "dogs", 1, 0, 0.5)]
        + [(1, 3, "the", 1, 0, 0.5), (1, 4, "water", 1, 1, -0.5)],
    ),
    "labels.label_metrics": (
        "label_no <= 2",
        [
            (1, "relevant", 2, 0.5, 0.5, 1.0, 2 / 3),
            (2, "asks_help", 2, 0.5, 0.0, 0.0, 0.0),
        ],
    ),
    "labels.confusion_report": (
        "label_no = 1",
        [(1, 0, 1, 0, 1, 0.0, 0.0, 0.0), (1, 1, 1, 0, 1, 0.5, 1.0, 2 / 3)],
    ),
    "labels.subset_accuracy_by_genre": (
        ALL_ROWS_FILTER,
        [("forum", 1, 1, 1.0, 0.0), ("sms", 2, 1, 0.5, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in {**TABLES, "listings": zip(*LISTINGS.values())}.items():
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        records = [
            dict(zip(LISTINGS if name == "listings" else schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )

    def run_query(name: str) -> list[tuple]:
        return collect_rows(
            find_query(name)(spark, str(data_dir)).where(EXPECTED[name][0])
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1])
