"""Test data directories: the smallest provided tables, either with edge-case rows added or empty.

All added rows, including their corrupted text values, are synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthline.messages.labels import LABELS

TABLES = (
    "listings",
    "calendar",
    "calendar_updates",
    "messages",
    "categories",
    "triage_tags",
    "incoming_messages",
    "csv_uploads",
    "stop_words",
    "lemmas",
)
NAN, INFINITY = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2024, 2, 1, 12)

EDGE_CASE_DATES = (
    "2024-02-29",
    "2023-02-29",
    "2024-2-03",
    "2024-03-1",
    "2024-03-1 ",
    " 2024-03-01",
    "2024-03-1T",
    "2024-03-01\n",
    "2024-03-01 10:00",
    "0000-01-01",
    "+2024-03-1",
    "2024",
    "",
    "1999-12-31",
)
EDGE_CASE_PRICES = (
    "$1,250.00",
    " $ 88.50 ",
    "-$15",
    "0",
    "-0",
    "$5\n",
    "\t$5",
    "1e3",
    "5.",
    ".5",
    "NaN",
    "5d",
    "+5",
    "٣",
    "$1,2,3",
    "",
    None,
)
EDGE_CASE_TEXTS = (
    "",
    " \t  \u0085",
    "x",
    "NA",
    "The dogs, the Cats!",
    "don't re_use é ２３ 🌊🌊",
    'say "no",\r\nthen\rgo\\ \\"',
    " padded ",
    "aa aa aa",
    "￿ last",
    "\U0001d4b3\U0001d4b4 far",
    "need water " * 3000,
)


def pack_labels(values: dict[int, str] | None = None, names=LABELS) -> str:
    """Build a packed label string, using 0 for every position not set in ``values``."""
    return ";".join(
        f"{name}-{(values or {}).get(i, '0')}" for i, name in enumerate(names)
    )


EDGE_CASE_PACKED_LABELS = (
    pack_labels(),
    pack_labels({0: "1", 4: "2"}),
    pack_labels({0: "10", 1: "11"}),
    pack_labels({3: "x"}),
    pack_labels({35: "1"}) + ";",
    pack_labels() + " ",
    pack_labels() + ";extra-1",
    pack_labels({7: "1"}) + "\n",
    pack_labels(names=LABELS[:35]),
    pack_labels({2: "1"}, names=LABELS[::-1]),
    pack_labels({5: "٣"}),
    "",
    None,
)

EDGE_CASE_CSV_BODIES = (
    None,
    "",
    "\r\n\n",
    "id,message,original,genre",
    '\nid,message,original,genre\n1,"",NA,"n/a"\n',
    'id,message,original,genre\r\n2," a ""b""\r\n\r\nc\\",\\,sms \r\n\r\n3,x\r\n4,a,b,c,d',
    f'id,message,original,genre\n-5,a,b,c\n{"9" * 19},a,b,c\n"007","""",",",\n ,a,b,c\n""\n',
    'id,message,original,genre\n6,"' + 'long, ""quoted""\n' * 5000 + '",,forum\n',
)


def _build_edge_case_rows(base_listing: dict) -> dict[str, list]:
    overrides = [
        {
            "property_type": "house",
            "room_type": "year",
            "host_is_superhost": "superhost",
        },
        {
            "property_type": "a.`b` & c/d",
            "bedrooms": INFINITY,
            "review_scores_rating": NAN,
        },
        {
            "property_type": "",
            "bedrooms": -0.0,
            "accommodates": 0,
            "minimum_nights": -1,
        },
        {"neighbourhood_cleansed": "N/A", "host_response_rate": " 80 ", "price": "$-0"},
        {
            "cancellation_policy": "STRICT",
            "description": "",
            "host_response_rate": "8%0",
        },
        dict.fromkeys(base_listing),
        {
            "neighbourhood_cleansed": "Nowhere",
            "property_type": "Igloo",
            "minimum_nights": 77,
        },
    ]
    listing_ids = range(1, len(overrides) + 1)
    availability_flags = ("t", "f", "t", "booked", None)
    calendar = [
        (listing_id, date, availability_flags[(i + j) % len(availability_flags)], price)
        for listing_id in (*listing_ids[:-1], -99)
        for i, date in enumerate(EDGE_CASE_DATES)
        for j, price in enumerate(EDGE_CASE_PRICES)
    ]
    updates = [
        (1, 1, "2024-02-29", "t", "$10", BASE_TIMESTAMP, BASE_TIMESTAMP),
        (2, 1, "2024-02-29", None, None, BASE_TIMESTAMP, BASE_TIMESTAMP),
        (
            3,
            1,
            "2024-02-29",
            "f",
            "$30",
            BASE_TIMESTAMP - timedelta(1),
            BASE_TIMESTAMP + timedelta(9),
        ),
        (4, 7, "2030-01-01", "f", "bad", BASE_TIMESTAMP, BASE_TIMESTAMP),
        (5, 2, "2023-02-29", "t", "$50", BASE_TIMESTAMP, BASE_TIMESTAMP),
        (6, -7, "2024-02-29", "t", "$60", BASE_TIMESTAMP, BASE_TIMESTAMP),
    ]
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    sent_times = (
        None,
        BASE_TIMESTAMP,
        BASE_TIMESTAMP,
        BASE_TIMESTAMP - hour,
        BASE_TIMESTAMP - hour - microsecond,
        BASE_TIMESTAMP + timedelta(2),
    )
    return {
        "listings": [
            tuple({**base_listing, **override, "id": i}.values())
            for i, override in zip(listing_ids, overrides)
        ],
        "calendar": calendar + calendar[:40],
        "calendar_updates": updates + updates[1:5],
        "messages": 2
        * [
            (i % 5, text, original, (None, "sms", "SMS")[i % 3])
            for i, text in enumerate((*EDGE_CASE_TEXTS, None))
            for original in (None, "")
        ],
        "categories": 2
        * [(i % 6, text) for i, text in enumerate(EDGE_CASE_PACKED_LABELS)],
        "triage_tags": [
            (i % 3, text) for i, text in enumerate(EDGE_CASE_PACKED_LABELS)
        ],
        "incoming_messages": 2
        * [
            (
                i,
                i % 7,
                text,
                None,
                (None, "unknown")[i % 2],
                sent_times[i % len(sent_times)],
                BASE_TIMESTAMP,
            )
            for i, text in enumerate((*EDGE_CASE_TEXTS, None))
        ],
        "csv_uploads": [
            (i, "messages", body) for i, body in enumerate(EDGE_CASE_CSV_BODIES)
        ]
        + [
            (-1, "Messages", "a,b,c,d,e\n1,1,1e3,,x\n-2,,.5,NA,1\n"),
            (-2, "bare", "a,b"),
        ],
        "lemmas": [("dogs", "dog"), ("cats", "cat"), ("aa", " The "), ("dog", "hound")],
    }


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    """Write each table as a directory of two Parquet files: source rows and edge-case rows."""
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLES}
    edge_case_rows = _build_edge_case_rows(
        tables["listings"].slice(0, 1).to_pylist()[0]
    )
    known_forms = set(tables["lemmas"]["form"].to_pylist())
    edge_case_rows["lemmas"] = [
        row for row in edge_case_rows["lemmas"] if row[0] not in known_forms
    ]
    for name, table in tables.items():
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in edge_case_rows.get(name, [])
        ]
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(table, table_dir / "given.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_dir / "added.parquet"
        )


def write_empty_tables(source_dir: Path, output_dir: Path) -> None:
    """Write an empty table with the schema of each source table."""
    for name in TABLES:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
