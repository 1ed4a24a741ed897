"""Synthetic city datasets: one small enough to verify by hand, and one full of dirty data and edge cases."""

import random
from datetime import date, datetime, timedelta
from functools import cache

from tests.support import INF, NAN, days_from, trip

# Ten rows in three monthly files. The last row of each file is invalid.
PUBLISHED_MONTHS = {
    "2024-12": [
        trip("2024-12-10 08:00"),
        trip("2024-12-10 08:00"),
        trip("2024-12-11 09:00", fare_amount=-10.0),
    ],
    "2025-01": [
        trip("2025-01-04 08:00"),
        trip("2025-01-10 08:00"),
        trip("2024-12-31 23:00", source_month="2025-01"),
    ],
    "2025-02": [
        trip("2025-02-03 08:00"),
        trip("2025-02-03 18:00", origin=200),
        trip("2025-02-03 18:30", origin=200, cbd_congestion_fee=0.0),
        trip("2025-02-04 08:00", origin=264),
    ],
}

# December is reissued with no clean rows, and February with three of its rows removed.
REISSUED_MONTHS = {
    "2024-12": [trip("2024-12-10 08:00", passenger_count=None)],
    "2025-02": [trip("2025-02-03 08:00")],
}

_WEIGHTED_ZONE_IDS = [1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 3, 4, 5, 6, 7, 8, 263]

_FEED_END = datetime(2025, 3, 22)

_DIRTY_VALUES = {
    "VendorID": [None, 2, 3],
    "tpep_pickup_datetime": [
        None,
        datetime(2002, 12, 31, 23, 59),
        datetime(2098, 1, 1),
    ],
    "tpep_dropoff_datetime": [None, datetime(2001, 1, 1)],
    "passenger_count": [None, 0, -1, 6],
    "trip_distance": [None, 0.0, -0.0, -1.2, 0.01, 100000.0],
    "PULocationID": [None, 0, -5, 264, 265, 999],
    "DOLocationID": [None, 0, 264, 2**40],
    "payment_type": [None, 0, 2],
    "fare_amount": [None, 0.0, -7.5, 4000.0],
    "tip_amount": [None, 0.0],
    "total_amount": [None, 0.0, -3.0],
    "cbd_congestion_fee": [None, -0.75, 1.5],
    "store_and_fwd_flag": ["Y", "N", ""],
}

# Deliberately malformed file names: none is a valid month, and some would be unsafe as a path.
_BAD_MONTHS = [
    "2025-13",
    "2025-1",
    "2025-1 ",
    "+2025-1",
    "025-01",
    " 025-01",
    "",
    "../a b+%2F*",
    "202501",
]


@cache
def awkward_tables() -> dict[str, list]:
    rng = random.Random(7)
    trips = [_random_trip(rng) for _ in range(4000)]
    trips += [dict(row) for row in rng.sample(trips, 60)]
    trips += [
        row | {"total_amount": rng.choice([None, 99.0])}
        for row in rng.sample(trips, 60)
    ]
    trips += [
        row | {"fare_amount": -row["fare_amount"]}
        for row in rng.sample(trips, 120)
        if row["fare_amount"]
    ]
    trips += _edge_cases()
    trips += [trip("2025-02-11 17:03", 2, 3)] * (len(trips) // 2)
    trips += [trip("2025-02-11 17:03", 2, 3, fare_amount=-10.0)] * 3
    rng.shuffle(trips)

    trips_2024 = [row for row in trips if row["source_month"].startswith("2024")]
    trips_2025 = [row for row in trips if not row["source_month"].startswith("2024")]
    february_trips = [row for row in trips_2025 if row["source_month"] == "2025-02"]
    weighted_holiday_flags = [None, True, True, *[False] * 20]
    return {
        # December and January each have one row in the table for the other year's schema.
        "trips_2024": [
            *trips_2024,
            trip("2025-01-20 10:00", 1, 2),
            trip("2024-10-09 10:00", 1, 2, passenger_count=NAN),
        ],
        "trips_2025": [*trips_2025, trip("2024-12-20 10:00", 1, 2)],
        "trips_reissued": [
            *february_trips[40:],
            *(row | {"tip_amount": 9.0} for row in february_trips[:10]),
            *february_trips[-5:],
            trip("2024-11-02 10:00", passenger_count=None),
            trip("2025-04-01 00:00"),
        ],
        "zone_lookup": [
            ("1", "Centre", 'Old "Mint", east', "Core"),
            (" 2 ", "Centre", "Crève-Østal", "Core"),
            ("+3", "CENTRE", "two\nlines", None),
            ("004", "Centre ", " padded ", "Outer"),
            ("5", None, "No borough", "Outer"),
            ("6", "N/A", None, "N/A"),
            ("8.0", "Centre", "Not an integer", "Outer"),
            ("9", "Centre", "Opens with the toll", "Outer"),
            ("10", "Centre", "Closes with the toll", "Outer"),
            ("12", "Île", "Unused", "Outer"),
            ("263", "Île", "back\\slash", "Outer"),
            ("264", "Unknown", "N/A", "N/A"),
            ("x", "Centre", "Malformed", "Outer"),
            ("99999999999999999999", "Centre", "Too long", "Outer"),
        ],
        "toll_zones": [(1, "full"), (3, "split"), (10, None), (400, "full")],
        "zone_borders": [
            (1, 2, "street"),
            (2, 1, "bridge"),
            (4, 3, None),
            (4, 3, None),
            (4, 4, "street"),
            (5, 400, "tunnel"),
            (263, 1, "Bridge"),
            (2, 500, "street"),
            *((zone, zone + 1, "street") for zone in range(500, 508)),
            (6, 508, "street"),
            (7, 8, "street"),
        ],
        "day_conditions": [
            (
                day,
                rng.choice(weighted_holiday_flags),
                rng.uniform(-5, 20),
                rng.choice([None, 0, 0, 7.5]),
            )
            for day in days_from(date(2024, 9, 25), 185)
        ],
        "clock_changes": [
            (datetime(2024, 11, 3, 2), datetime(2024, 11, 3, 1)),
            (datetime(2025, 3, 9, 2), datetime(2025, 3, 9, 3)),
        ],
        "trip_feed": [
            row
            | {
                "arrived_at": min(row["tpep_pickup_datetime"] or _FEED_END, _FEED_END)
                + timedelta(hours=delay)
            }
            for row in trips_2025
            for delay in [rng.choice([-400, 0, 1, 1, 24.5, 25, 100])]
        ],
    }


def _random_trip(rng: random.Random) -> dict:
    # Skip the 13th of every month to leave gaps in the pickup dates.
    day = rng.choice(
        [day for day in days_from(date(2024, 10, 1), 182) if day.day != 13]
    )
    pickup_time = datetime(day.year, day.month, day.day) + timedelta(
        seconds=rng.uniform(0, 86399)
    )
    miles = round(rng.lognormvariate(0.7, 0.7), 1) + 0.1
    fare = round(3 + 2.5 * miles + rng.random(), 2)
    row = trip(
        pickup_time,
        rng.choice(_WEIGHTED_ZONE_IDS),
        rng.choice(_WEIGHTED_ZONE_IDS),
        miles * rng.uniform(200, 400),
        trip_distance=miles,
        fare_amount=fare,
        total_amount=fare + 2,
        cbd_congestion_fee=rng.choice([0.0, 0.75]),
    )
    return row | {
        column: rng.choice(values)
        for column, values in _DIRTY_VALUES.items()
        if rng.random() < 0.02
    }


def _edge_cases() -> list[dict]:
    return [
        trip("2024-10-01 00:00", 1, 2, seconds=900),
        trip("2025-01-04 23:59:59.999999", 10, 1),
        trip("2025-01-05 00:00", 9, 11),
        trip("2025-01-31 23:55", 1, 2, seconds=3 * 86400),
        trip("2025-03-31 23:59:59", 1, 2, seconds=40 * 86400),
        trip("2025-03-09 01:30", 1, 1, seconds=7200),
        trip("2025-03-09 02:30", 2, 1),
        trip("2024-11-03 01:50", 2, 1, seconds=1800),
        trip("2025-02-02 10:00:00.1", 1, 1, seconds=0.5),
        trip("2025-02-02 10:00:00.9", 1, 1, seconds=0.2),
        trip("2025-02-02 10:15:00.000001", 1, 1, seconds=900),
        trip("2025-02-02 10:00", 1, 1, seconds=0),
        trip("2024-12-31 23:59:59.999999", 1, 2, source_month="2025-01"),
        trip("2025-02-01 00:00", 1, 2, source_month="2025-01"),
        *(trip("2025-01-15 12:00", 1, 2, source_month=month) for month in _BAD_MONTHS),
        *(
            trip(f"{day} 09:00", 7, destination, **{column: value})
            for day in ("2024-10-15", "2025-03-20")
            for destination, column in enumerate(
                ("fare_amount", "trip_distance", "total_amount", "cbd_congestion_fee"),
                start=1,
            )
            for value in (NAN, INF)
        ),
        trip(
            "2025-02-20 09:00",
            20,
            20,
            fare_amount=NAN,
            trip_distance=NAN,
            total_amount=None,
        ),
    ]
