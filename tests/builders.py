"""Builders for synthetic test data."""

import csv
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabcordon.config import DEFAULTS, FLEETS, YELLOW
from cabcordon.operators import cleaning, zones
from cabcordon.schemas import OTHER_CHARGES, get_trip_fields
from cabcordon.session import create_small_df

EXTRAS = ("source_file", "vendor_id", "rate_code", "payment_type", *OTHER_CHARGES)

# Locations 1, 2 and 7 form the congestion zone; 3 to 6 and 9 form its border.
LOOKUP = [
    (1, "Manhattan", "Midtown"),
    (2, "Manhattan", "SoHo"),
    (3, "Manhattan", "East Harlem North"),
    (4, "Manhattan", "Inwoodside"),
    (5, "Manhattan", "Washington Heights South"),
    (6, "Manhattan", None),
    (7, "Manhattan", "harlem yard"),
    (8, "Queens", "Astoria"),
    (9, "Manhattan", ""),
    (10, "manhattan", "Chelsea"),
    (11, "Manhattan ", ' The "Mint", Café\nRow\\ '),
    (12, None, "N/A"),
    (0, "", "null"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(iso_string):
    return datetime.fromisoformat(iso_string)


def trip(pickup="2025-02-03 09:00", seconds=600, **overrides):
    """Build a unified-schema trip with extra columns. The default is a valid zone entry that paid the surcharge."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    file_prefix = overrides.get("taxi_type", "Yellow").lower()
    return {
        "taxi_type": "Yellow",
        "pickup_time": start,
        "dropoff_time": (
            None
            if start is None or seconds is None
            else start + timedelta(seconds=seconds)
        ),
        "pickup_loc": 8,
        "dropoff_loc": 1,
        "trip_distance": 2.0,
        "fare": 10.0,
        "tip_amount": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 2.5,
        "source_file": f"{file_prefix}_tripdata_{start or date(2025, 1, 1):%Y-%m}.parquet",
        "vendor_id": 1,
        "rate_code": 1,
        "payment_type": 1,
        **dict.fromkeys(OTHER_CHARGES, 0.0),
        **overrides,
    }


def make_trips_df(spark, trips, extra_columns=EXTRAS):
    columns = {"taxi_type": "string"} | {
        field.name: field.type for field in get_trip_fields(YELLOW, extra_columns)
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return create_small_df(
        spark, [[row[name] for name in columns] for row in trips], schema
    )


def make_clean_trips_df(spark, trips):
    return cleaning.clean_trips(cleaning.trip_metrics(make_trips_df(spark, trips)))


def make_lookup_df(spark, lookup=LOOKUP):
    return create_small_df(
        spark, lookup, "locationid bigint, borough string, zone_name string"
    )


def make_zone_df(spark, lookup=LOOKUP):
    return zones.congestion_zone(make_lookup_df(spark, lookup))


def make_filenames_df(spark, *filenames):
    return create_small_df(spark, zip(filenames), "filename string")


def make_weather_body(readings):
    daily = {
        "time": [day for day, _ in readings],
        "precipitation_sum": [mm for _, mm in readings],
    }
    return json.dumps({"daily": daily})


def make_raw_table(fleet, trips, extra_columns=EXTRAS):
    """Build an Arrow table of the given fleet's trips, using its raw column names."""
    rows = [row for row in trips if row["taxi_type"] == fleet.taxi_type]
    fields = get_trip_fields(fleet, extra_columns)
    return pa.table(
        {
            f.raw_name: pa.array([row[f.name] for row in rows], _ARROW_TYPES[f.type])
            for f in fields
        }
    )


def cast_column(table, column, arrow_type):
    return table.set_column(
        table.column_names.index(column), column, table[column].cast(arrow_type)
    )


def make_arrow_table(rows, schema):
    columns = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[t])
            for i, (name, t) in enumerate(columns)
        }
    )


def make_pages_table(pages):
    return make_arrow_table(
        pages, "page_id bigint, fetched_at timestamp_ntz, html string"
    )


def write_lookup_csv(folder):
    """Write the lookup CSV in the publisher's format, with reordered columns and an extra one, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / "taxi_zone_lookup.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        rows = [
            (zone_name, "", location_id, borough)
            for location_id, borough, zone_name in LOOKUP
        ]
        csv.writer(file).writerows([("Zone", "Notes", "LocationID", "Borough"), *rows])
    return str(path)


def write_tables(
    folder,
    trips=(),
    reissues=(),
    lookup=LOOKUP,
    landed=None,
    pages=(),
    responses=(),
    weather=(),
):
    """Write the input tables to ``folder`` and return its path. ``landed`` defaults to the donor files."""
    tables = {
        f"{fleet.file_prefix}_trips": make_raw_table(fleet, trips) for fleet in FLEETS
    } | {
        "yellow_reissues": make_raw_table(YELLOW, reissues, (*EXTRAS, "issued_at")),
        "zone_lookup": make_arrow_table(
            lookup, "locationid bigint, borough string, zone_name string"
        ),
        "landed_files": make_arrow_table(
            list(zip(DEFAULTS.donor_files if landed is None else landed)),
            "filename string",
        ),
        "listing_pages": make_pages_table(pages),
        "weather_responses": make_arrow_table(
            responses,
            "response_id bigint, site string, fetched_at timestamp_ntz, body string",
        ),
        "daily_weather": make_arrow_table(
            weather, "trip_date date, precipitation double"
        ),
    }
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        if not Path(folder, f"{name}.parquet").is_dir():
            pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


# Year boundaries, a leap day, both DST transitions, and years outside the audit period.
_EDGE_CASE_TIMES = [
    "2022-12-31 23:30",
    "2023-03-12 01:50",
    "2023-12-31 23:30",
    "2024-02-29 12:00",
    "2024-03-10 01:50",
    "2024-03-31 23:30",
    "2024-11-03 01:10",
    "2024-12-31 23:30",
    "2025-03-09 01:50",
    "2025-06-15 12:00",
    "2025-11-02 01:10",
    "2025-12-31 23:30",
    "2098-07-01 08:00",
    "1969-12-31 23:30",
]


def make_edge_case_trips(rng, min_count):
    """Generate trips from a few edge-case values, with duplicates, refunds, late rows and irregular file names."""

    def choice_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    trips = []
    while len(trips) < min_count:
        offset = choice_or_null(0, 600, 1799.999999, 1800, 2400.5, 3600, 5400.000001)
        row = trip(
            (
                None
                if offset is None
                else at(rng.choice(_EDGE_CASE_TIMES)) + timedelta(seconds=offset)
            ),
            choice_or_null(
                -60,
                0,
                0.5,
                30,
                59.999,
                60,
                120,
                600,
                600,
                1200,
                1800,
                3600,
                4800,
                200_000,
                rng.randrange(3000),
            ),
            taxi_type=rng.choice(["Yellow", "Yellow", "Green"]),
            pickup_loc=choice_or_null(*range(13), 1, 8, 8, 999, 2**40),
            dropoff_loc=choice_or_null(*range(13), 1, 1, 2, -5),
            trip_distance=choice_or_null(
                0.0, -0.0, -1.0, 0.25, 1.0, 2.0, 2.01, 5.0, 55.0, 65.0, 75.5
            ),
            fare=choice_or_null(
                0.0, 0.1, 3.3, 9.9, 10.0, 10.0, 20.0, 20.01, 30.0, 30.01, 95.0
            ),
            tip_amount=choice_or_null(0.0, 1.0, 2.5, -1.0, rng.randrange(900) / 100),
            total_amount=choice_or_null(0.0, 13.5, 27.25, 110.0),
            congestion_surcharge=choice_or_null(0.0, 0.01, 2.5, 2.75, -2.5),
            vendor_id=choice_or_null(1, 2),
            rate_code=choice_or_null(1, 2, 3),
            payment_type=choice_or_null(1, 1, 2),
            tolls_amount=choice_or_null(0.0, 0.0, 6.94),
            airport_fee=choice_or_null(0.0, 0.0, 1.75),
        )
        if rng.random() < 0.2:
            period = rng.choice(
                [
                    "2023-12",
                    "2024-12",
                    "2025-06",
                    "2024-13",
                    "2025-03 (a+b 100%)",
                    "extra",
                ]
            )
            row["source_file"] = (
                f"{rng.choice(['yellow', 'green'])}_tripdata_{period}.parquet"
            )
        trips += [row] * rng.choice([1] * 12 + [2, 3, 40])
        if rng.random() < 0.1:
            trips.append(row | {"source_file": "yellow_tripdata_2025-06.parquet"})
        if row["fare"] and rng.random() < 0.15:
            trips += [row | {"fare": -row["fare"]}] * rng.choice([1, 2])
    return trips


def make_edge_case_tables(seed):
    """Generate edge-case input data as keyword arguments for ``write_tables``."""
    rng = random.Random(seed)
    reissues = [
        row
        | {
            "source_file": f"yellow_tripdata_{period}.parquet",
            "issued_at": at(issue_date),
        }
        for period, issue_date in [
            ("2025-03", "2026-01-02"),
            ("2025-03", "2026-01-01"),
            ("2021-01", "2026-01-01"),
        ]
        for row in make_edge_case_trips(rng, 60)
    ]
    reissues.append(trip("2024-03-01", trip_distance=0.0, issued_at=at("2026-01-01")))
    listing_html = """<a href="/d/yellow_tripdata_2025-03.parquet"></a> <A HREF='green_tripdata_2025&#45;06.parquet'></A>
        <a href=/a/yellow_tripdata_2025-03.parquet></a> <a href="/2025/yellow/parquet/"></a>
        <a href="/2025/green_tripdata_2024-12.parquet"></a> <a href="green_2025.parquet?a=1&amp;b=2 "></a>
        <a href="yellow_tripdata_2025-03 (a+b 100%).parquet"></a> <!-- <a href="yellow_2025-12.parquet"> -->"""
    readings = [
        ("2024-02-29", 1.5),
        ("2024-02-29", 0),
        ("2025-03-09", None),
        ("2025-06-15", 2),
        ("2025-11-02", 0.0),
    ]
    return {
        "trips": make_edge_case_trips(rng, 4000),
        "reissues": reissues,
        "landed": [
            *DEFAULTS.donor_files,
            *(
                f"yellow_tripdata_{period}.parquet"
                for period in ("2024-03", "2025-03", "2024-11", "2025-11")
            ),
            "green_tripdata_2024-03.parquet",
            "Green_tripdata_2025-03.parquet",
            "2023-01 to 2023-02, 2023-01 again.txt",
            "2025_12",
        ],
        "pages": [
            (1, at("2025-05-02"), listing_html),
            (2, at("2025-05-01"), listing_html[:130]),
            (3, at("2025-05-03"), None),
            (4, at("2025-05-03"), ""),
        ],
        "responses": [
            (
                1,
                "central",
                at("2026-01-02"),
                make_weather_body([("2025-03-09", 4.0), ("2025-11-02", 9.0)]),
            ),
            (2, "central", at("2026-01-02"), make_weather_body(readings)),
            (3, "central", at("2026-01-03"), make_weather_body([("2025-02-30", 1.0)])),
            (4, "central", at("2026-01-04"), make_weather_body(readings)[:-3]),
            (5, "Central", at("2026-01-05"), make_weather_body(readings)),
            (6, "central", at("2026-01-06"), None),
            (7, "north", at("2026-01-01"), make_weather_body([])),
        ],
        "weather": [
            (at(time).date(), rng.choice([None, 0.0, 0.0, 0.1, 3.5, 12.0]))
            for time in _EDGE_CASE_TIMES[1:12]
        ],
    }
