"""Small edge-case input tables with nulls, NaNs, duplicates, ties and boundary values.

All data, including the malformed messages, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from functools import cache
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FEED_START = datetime(2021, 3, 14, 1, 30)

EDGE_CASE_PICKUPS = [
    None,
    datetime(1970, 1, 1),
    datetime(2046, 8, 17, 5),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30),
    datetime(2020, 2, 29, 23, 59, 59, 999999),
    datetime(2020, 3, 15),
    datetime(2021, 6, 15, 23),
    *(datetime(year, 1, 1) for year in range(2012, 2027)),
    *(datetime(year, 12, 31, 23, 59, 59, 999999) for year in range(2011, 2026)),
]

# Zone 1 has a hole that zone 2 fills, 3 is concave, 4 has two rows, 5 two parts and 6 no polygon.
SHAPES = [
    (
        1,
        "Manhattan",
        [[[(0, 0), (4, 0), (4, 4), (0, 4)], [(1, 1), (2, 1), (2, 2), (1, 2)]]],
    ),
    (2, "Manhattan", [[[(1, 1), (1, 2), (2, 2), (2, 1)]]]),
    (3, "Queens", [[[(4, 0), (4, 4), (6, 2), (8, 4), (8, 0)]]]),
    (4, "Bronx", [[[(0, 5), (2, 5), (2, 7), (0, 7)]]]),
    (4, "Manhattan", [[[(1, 6), (3, 6), (3, 8), (1, 8)]]]),
    (5, None, [[[(4, 5), (5, 5), (5, 6)]], [[(6, 5), (8, 5), (8, 8), (6, 8)]]]),
    (6, "manhattan", []),
]

UNREADABLE_PAYLOADS = [
    *(None, "", " ", "42", "null", "[]", '"text"', "heartbeat", '[{"fare_amount": 1}]'),
    *(
        '{"fare_amount": 1',
        '{"fare_amount": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
    ),
    "{'fare_amount': 1}",
]


def degrees(x: float, y: float) -> str:
    """Convert a test grid point to a "longitude latitude" string."""
    return f"{-74 + x / 100:.6f} {40.7 + y / 100:.6f}"


def to_wkt(polygons: list) -> str:
    """Convert polygons on the test grid to WKT, closing each ring."""

    def parenthesize(items) -> str:
        return "(" + ", ".join(items) + ")"

    parts = [
        parenthesize(parenthesize(degrees(*v) for v in [*r, r[0]]) for r in rings)
        for rings in polygons
    ]
    if not parts:
        return "POLYGON EMPTY"
    return (
        f"POLYGON {parts[0]}"
        if len(parts) == 1
        else f"MULTIPOLYGON {parenthesize(parts)}"
    )


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to a Parquet file in `data_dir` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return str(data_dir)


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _trips(rng: random.Random, service: str, count: int) -> pa.Table:
    prefix = {"yellow": "tpep_", "green": "lpep_"}.get(service, "")
    zone_type = float if service == "fhv" else int
    edge_case_zones = [
        None,
        0,
        6,
        7,
        99,
        *([nan, 1.5, -0.0, 1e30] if service == "fhv" else []),
    ]

    def random_amount(*edge_cases: float) -> float | None:
        return _maybe_edge_case(
            rng, rng.randrange(1, 200) / 10, [None, nan, 0.0, -0.0, -2.5, *edge_cases]
        )

    def make_trip() -> dict:
        year = rng.choice([2017, 2018, 2020, 2021, 2022, 2024, 2024])
        default_pickup = datetime(year, 7, rng.randint(1, 12), rng.randrange(24))
        pickup = _maybe_edge_case(rng, default_pickup, EDGE_CASE_PICKUPS)
        duration_s = _maybe_edge_case(
            rng, 600, [None, -1, 0, 0.5, 3600, 86400, 86400.000001]
        )
        dropoff = (
            None
            if duration_s is None
            else (pickup or default_pickup) + timedelta(seconds=duration_s)
        )
        filenames = [
            f"{service}_tripdata_{y}-01.parquet" for y in (2011, 2015, 2026, 120190)
        ]
        route = [
            _maybe_edge_case(
                rng, zone_type(rng.choice([1, 1, 2, 3, 4, 5])), edge_case_zones
            )
            for _ in "pd"
        ]
        if rng.random() < 0.01:
            route = [50, 51]
        row = {
            "source_file": _maybe_edge_case(
                rng, f"{service}_tripdata_{year}-07.parquet", ["", *filenames]
            ),
            f"{prefix}pickup_datetime": pickup,
            f"{prefix}dropoff_datetime": dropoff,
            "pulocationid": route[0],
            "dolocationid": route[1],
        }
        if service == "fhvhv":
            licence = _maybe_edge_case(
                rng, rng.choice(["HV0003", "HV0005"]), [None, "", "hv0003", "HV0002"]
            )
            return row | {
                "hvfhs_license_num": licence,
                "base_passenger_fare": random_amount(),
            }
        if service == "fhv":
            return row | {"sr_flag": _maybe_edge_case(rng, None, ["1"])}
        return {
            "source_file": None,
            "vendorid": _maybe_edge_case(rng, 1, [None]),
            **dict.fromkeys([f"{prefix}pickup_datetime", f"{prefix}dropoff_datetime"]),
            "passenger_count": _maybe_edge_case(rng, 1.0, [None, nan, 0.0, 6.0, 7.0]),
            "trip_distance": random_amount(190000.7),
            "ratecodeid": _maybe_edge_case(rng, rng.randint(1, 6), [None, 0, 99]),
            "store_and_fwd_flag": _maybe_edge_case(
                rng, "N", [None, "", ' a,"b"\\', "two\nlines", "é"]
            ),
            **row,
            "payment_type": _maybe_edge_case(rng, 1, [None]),
            "fare_amount": random_amount(),
            "tip_amount": random_amount(500.0, 733.5),
            "tolls_amount": random_amount(),
            "improvement_surcharge": random_amount(),
            "total_amount": random_amount(),
            "congestion_surcharge": random_amount() if year > 2018 else None,
            **({"airport_fee": random_amount()} if service == "yellow" else {}),
        }

    rows = [make_trip() for _ in range(count)]
    return pa.Table.from_pylist(rows + rng.choices(rows[:3], k=count // 10))


def _make_messages(
    rng: random.Random, topics: list[str], count: int, make_payload
) -> pa.Table:
    rows, arrived_at, message_id = [], FEED_START, 0
    for _ in range(count):
        arrived_at += timedelta(
            seconds=_maybe_edge_case(rng, rng.choice([0, 1, 20]), [-40, 0.25, 200, 900])
        )
        message_id += rng.randint(1, 9)
        fields = {
            name: value
            for name, value in make_payload(arrived_at).items()
            if rng.random() > 0.02
        }
        rows.append(
            {
                "message_id": message_id,
                "topic": rng.choice(topics),
                "msg_key": _maybe_edge_case(
                    rng, rng.choice("1112"), [None, "Unknown", "", "7"]
                ),
                "arrived_at": arrived_at,
                "payload": _maybe_edge_case(
                    rng, json.dumps(fields), [*UNREADABLE_PAYLOADS, " {} "]
                ),
            }
        )
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows)


def _make_feeds(rng: random.Random) -> dict[str, pa.Table]:
    def fuzz_number(value: float) -> object:
        edge_cases = [
            None,
            nan,
            float("inf"),
            "n/a",
            "12",
            "NaN",
            True,
            [1],
            {"fare_amount": 3},
        ]
        return rng.choice(edge_cases) if rng.random() < 0.05 else value

    def fuzz_timestamp(value: datetime) -> object:
        edge_cases = [
            None,
            "",
            "NaT",
            17,
            "2021-02-30T10:00:00",
            "2021-03-14 01:00:00",
            "2021-03-14",
        ]
        return rng.choice(edge_cases) if rng.random() < 0.05 else value.isoformat()

    def make_trip_payload(arrived_at: datetime) -> dict:
        pickup_field = rng.choice(["pickup_datetime", "tpep_pickup_datetime"])
        return {
            pickup_field: fuzz_timestamp(
                arrived_at - timedelta(minutes=rng.choice([0, 0, 5, 3000]))
            ),
            "request_datetime": fuzz_timestamp(arrived_at - timedelta(minutes=9)),
            "pulocationid": fuzz_number(
                _maybe_edge_case(rng, rng.choice([1, 1, 2.0, 3]), [1.5, 5, 7, 99])
            ),
            "dolocationid": fuzz_number(rng.randint(1, 14)),
            "PULocationID": 4,
            "trip_distance": fuzz_number(
                _maybe_edge_case(rng, rng.randrange(90) / 10, [0, 190000.7])
            ),
            "passenger_count": fuzz_number(1),
            "total_amount": fuzz_number(rng.randrange(-20, 500) / 10),
        }

    def make_meter_payload(arrived_at: datetime) -> dict:
        return {
            "pickup_datetime": fuzz_timestamp(
                arrived_at
                - timedelta(minutes=_maybe_edge_case(rng, 10, [-3, 20, 45.5]))
            ),
            "dropoff_datetime": fuzz_timestamp(arrived_at),
            "trip_distance": fuzz_number(rng.choice([2.0, 2.03125, 2.4375, 3.0, 14.0])),
            "fare_amount": fuzz_number(_maybe_edge_case(rng, 10, [9.5, 30.25, -8, 80])),
            "passenger_count": fuzz_number(1),
            "tip_amount": fuzz_number(0),
        }

    return {
        "trip_messages": _make_messages(
            rng, ["yellow-taxi", "fhvhv-taxi"], 1500, make_trip_payload
        ),
        "meter_messages": _make_messages(
            rng, ["yellow_stream", "fhvhv_stream"], 1200, make_meter_payload
        ),
    }


def _make_sites() -> pa.Table:
    interior_points = {
        "museum": [(3, 3), (1.5, 6.5), (3, 3)],
        "college": [(1.5, 1.5), (5, 2), (7, 6)],
    }
    boundary_or_exterior = [
        (0, 2),
        (4, 4),
        (4, 1),
        (1, 1.5),
        (2, 0),
        (6, 2),
        (6, 3),
        (-1, 2),
    ]
    points = {
        **interior_points,
        "art_gallery": boundary_or_exterior,
        "Museum": [(7, 1)],
    }
    rows = [
        (c, f"POINT ({degrees(*p)})", None, None) for c in points for p in points[c]
    ]
    wkt_cases = [
        "",
        "POINT EMPTY",
        "POINT (-74 40)",
        "point (-73.97 40.73)",
        "POINT (10.0 90.0)",
    ]
    rows += [("art_gallery", wkt, -73.97, 40.73) for wkt in wkt_cases]
    rows += [("art_gallery", "SRID=4326;POINT(  -73.93   40.77 )", None, None)]
    coordinates = [
        (-73.97, 40.73),
        (nan, 40.73),
        (-73.97, None),
        (981708.2, 190854.1),
        (180.0, 0.0),
    ]
    rows += [("high_school", None, *lon_lat) for lon_lat in coordinates]
    columns = dict(zip(["category", "the_geom", "longitude", "latitude"], zip(*rows)))
    return pa.table({"site_id": range(len(rows)), **columns})


@cache
def tables() -> dict[str, pa.Table]:
    """Return all input tables keyed by name, excluding the landing files."""
    rng = random.Random(7)
    days = [date(year, 7, day) for year in range(2016, 2025) for day in range(1, 12)]
    holidays = [day for day in days if day.day < 9]
    trip_counts = {"yellow": 3000, "green": 400, "fhv": 400, "fhvhv": 600}

    def make_readings() -> list:
        return [
            _maybe_edge_case(rng, rng.randrange(300) / 10, [None, nan, 0.0])
            for _ in days
        ]

    return {
        **{
            f"{service}_trips": _trips(rng, service, count)
            for service, count in trip_counts.items()
        },
        **_make_feeds(rng),
        "poi_sites": _make_sites(),
        "zone_shapes": pa.table(
            {
                "objectid": range(1, len(SHAPES) + 1),
                "locationid": [zone for zone, _, _ in SHAPES],
                "zone_name": [
                    "Quay",
                    "Pond",
                    "Notch",
                    "Old name",
                    None,
                    "Isles",
                    "Void",
                ],
                "borough": [borough for _, borough, _ in SHAPES],
                "shape_wkt": [to_wkt(polygons) for _, _, polygons in SHAPES],
            }
        ),
        "zone_lookup": pa.table(
            {
                "locationid": [1, 2, 3, 4, 5, 7],
                "borough": [
                    "Manhattan",
                    "Manhattan",
                    "St. Ann's/East: 100%",
                    "",
                    None,
                    "Unknown",
                ],
            }
        ),
        "daily_weather": pa.table(
            {
                "pickup_date": days,
                "avg_temp_c": make_readings(),
                "precip_mm": [
                    0.1 if d.year == 2020 else mm
                    for d, mm in zip(days, make_readings())
                ],
                "wind_speed_km_h": make_readings(),
            }
        ),
        "holiday_dates": pa.table(
            {
                "holiday_date": holidays,
                "holiday_name": [
                    f"{'AZaÉbcdd'[day.day - 1]}'s Day, local" for day in holidays
                ],
            }
        ),
    }
