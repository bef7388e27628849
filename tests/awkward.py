"""A small edge-case dataset: boundary values, nulls, duplicates, DST transitions and malformed text.

All data, including the corrupted lines and messages, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripyard.schemas import INTEGER, NUMBER, TIME
from tripyard.sources.dataset import TABLES, table_path

EDGE_CASE_TIMESTAMPS = [
    None,
    *map(
        datetime.fromisoformat,
        [
            "1969-12-31 23:59:59.5",
            "2019-01-01 00:00:00",
            "2019-01-31 23:59:59.999999",
            "2019-02-01 00:00:00",
            "2019-03-10 02:30:00",
            "2019-03-31 23:59:59",
            "2019-06-30 23:59:59",
            "2019-10-05 09:30:59",
            "2019-11-03 01:30:00.25",
            "2020-12-31 12:00:00",
            "2024-03-15 00:00:00",
            "2024-03-15 00:00:01",
            "2025-11-15 08:00:00",
            "2025-11-18 23:59:59",
            "2025-12-01 00:00:00",
        ],
    ),
]
EXTRACT_TIMESTAMPS = [
    None,
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2022, 3, 13, 2, 30),
] + [datetime(2022, month, 1) for month in (1, 2, 4)]
VALUES_BY_TYPE = {
    TIME: EDGE_CASE_TIMESTAMPS,
    INTEGER: [None, 0, 1, 1, 2, 4, 9, -3, 2**40],
    NUMBER: [
        None,
        0.0,
        -0.0,
        0.5,
        1.0,
        5.0,
        7.0,
        10.55,
        -12.25,
        0.0005,
        2.675,
        100.0,
        25000000.5,
    ],
}
LOCATION_IDS = [None, 1, 2, 3, 12, 23, 999]
CODES = [None, "", "1", "1.0", " 2 ", "1.5", "x", "1234567890", "１", "3\t"]
VALUES_BY_COLUMN = {
    "pulocationid": LOCATION_IDS,
    "dolocationid": LOCATION_IDS,
    "store_and_fwd_flag": [None, "", "N", "Y", "n", "N ", "N\n", 'a,"b"', "Ñ", "\\"],
    "sr_flag": CODES,
    "dispatching_base_num": [
        None,
        "",
        "X00987",
        "x00987",
        " X00987",
        "X02279",
        "#1",
        '"',
    ],
    "affiliated_base_number": [None, "", "X00987", 'lent, "see note"\nsecond line'],
    "file_month": [
        date(2019, 1, 1),
        date(2019, 3, 1),
        date(2020, 12, 1),
        date(2021, 3, 1),
    ],
}
ZONES = [
    (1, "North", "Quillmere North", "Core"),
    (2, "North", "Quillmere North", ""),
    (3, None, None, None),
    (12, "Isle", "Unknown Zone", "NA"),
    (23, " padded ", 'Élvan, "The Yards"', "Outer"),
    (50, "Isle", "quillmere north", "Outer"),
]

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"a": 1',
    "{'a': 1}",
]
INVALID_VALUES = [None, "7", "n/a", True, [1], {"a": 1}, 7.0, 7.5, 7, 10**12]
INVALID_TIMESTAMPS = [
    "NaT",
    "2025-02-30 10:00:00",
    "2025-10-01T10:00:00",
    "2025-10-01 10:00:00.5",
    "2025-10-01 24:00:00",
    "2025-10-1 10:00:00",
    "2025-10-01 10:00:00\n",
    "0000-00-00 00:00:00",
    "1969-12-31 23:58:00",
    "2025-03-09 02:30:00",
    -1,
]
VALID_CSV_LINE = (
    "1,2021-04-01 10:00:00,2021-03-14 02:30:00,1.0,.50,1,N,1,2,1,7.,-0.5,0,0,0,0.3,7.8,"
)
EDGE_CASE_CSV_LINES = [
    "",
    " ",
    "VendorID,x",
    "vendorid,x",
    "," * 17,
    VALID_CSV_LINE + ",",
    VALID_CSV_LINE + "\r",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    "1",
    "-1.0",
    "1.00",
    "+1",
    " 1",
    "1e3",
    ".",
    "-",
    "NaN",
    "１",
    "9" * 19,
    '"1"',
]


def write_dataset(folder: Path, rows: int = 400, seed: int = 7) -> str:
    """Write all dataset tables to `folder`. With `rows=0`, only the lookup tables are populated."""
    draw = random.Random(seed)
    rows_by_table = {
        "yellow_trips": _generate_trips(draw, "yellow_trips", rows),
        "green_trips": _generate_trips(draw, "green_trips", rows, ratecodeid=CODES),
        "fhv_trips": _generate_trips(draw, "fhv_trips", rows),
        "trip_extracts": _generate_extracts(draw, rows),
        "yellow_csv_lines": _generate_csv_lines(draw, rows),
        "green_ride_messages": _generate_messages(draw, rows, _generate_green_ride),
        "yellow_ride_messages": _generate_messages(draw, rows, _generate_yellow_ride),
        "api_pages": _generate_api_pages(draw) if rows else [],
        "tip_requests": [
            (request_id, _generate_request(draw)) for request_id in range(rows // 4)
        ],
        "taxi_zones": ZONES,
        "payment_types": [(0, "Not stated"), (1, "Card"), (2, "Cash")],
    }
    for name, table_rows in rows_by_table.items():
        schema = to_arrow_schema(TABLES[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, name))
    return str(folder)


def _generate_trips(
    draw: random.Random, table: str, count: int, **overrides: list
) -> list[list]:
    pools = [
        (VALUES_BY_COLUMN | overrides).get(field.name) or VALUES_BY_TYPE[field.dataType]
        for field in TABLES[table]
    ]
    rows = [[draw.choice(pool) for pool in pools] for _ in range(count)]
    for original in rows[: count // 2]:
        position = draw.randrange(len(pools))
        rows.append(
            [
                *original[:position],
                draw.choice(pools[position]),
                *original[position + 1 :],
            ]
        )
    return rows


def _generate_extracts(draw: random.Random, count: int) -> list[list]:
    run_times = [
        "2022-02-04 06:00",
        "2022-02-04 23:59",
        "2022-03-31 23:59:59.9",
        "2022-04-01 00:00",
    ]
    return _generate_trips(
        draw,
        "trip_extracts",
        count,
        pickup_datetime=EXTRACT_TIMESTAMPS,
        dropoff_datetime=EXTRACT_TIMESTAMPS[:3],
        pickup_location_id=[None, 1, 1, 1, 2],
        dropoff_location_id=[None, 3, 3, 3],
        fare_amount=[None, -1.0, 0.0, 7.005, 7.005],
        taxi_type=["yellow", "yellow", "green", "Green", "", "a/b=c%"],
        extracted_at=list(map(datetime.fromisoformat, run_times)),
    )


def _generate_csv_lines(draw: random.Random, count: int) -> list[tuple]:
    lines = EDGE_CASE_CSV_LINES[:count]
    for _ in range(count):
        fields = VALID_CSV_LINE.split(",")
        fields[draw.randrange(18)] = draw.choice(
            [*EDGE_CASE_CSV_FIELDS, *INVALID_TIMESTAMPS[:6]]
        )
        lines.append(",".join(fields))
    rows = [
        (3 * i, date(2021, draw.choice([4, 9]), 1), line)
        for i, line in enumerate(lines)
    ]
    return rows + [(-1, date(2021, 10, 1), "VendorID,x")][:count]


def _corrupt_fields(draw: random.Random, fields: dict) -> dict:
    name = draw.choice(list(fields))
    fault_type = draw.randrange(10)
    if fault_type == 0:
        del fields[name]
    elif fault_type == 1:
        fields[name.swapcase()] = fields.pop(name)
    elif fault_type == 2:
        fields["note"] = 'extra "field"'
    elif fault_type in (3, 4, 5):
        fields[name] = draw.choice(
            INVALID_TIMESTAMPS if "time" in name.lower() else INVALID_VALUES
        )
    return fields


def _generate_green_ride(draw: random.Random, time: datetime) -> dict:
    return {
        "lpep_pickup_datetime": str(time),
        "lpep_dropoff_datetime": str(time + timedelta(minutes=9)),
        "PULocationID": draw.choice([1, 1, 2, None]),
        "DOLocationID": 3,
        "passenger_count": 1,
        "trip_distance": draw.choice([5, 5.01, 1e-7]),
        "tip_amount": draw.choice([None, 0.005, 1.1, -2]),
        "total_amount": 9.5,
    }


def _generate_yellow_ride(draw: random.Random, time: datetime) -> dict:
    epoch_ms = (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    return {
        "PULocationID": draw.choice([1, 1, 2, None]),
        "DOLocationID": 3,
        "trip_distance": 1.25,
        "total_amount": draw.choice([None, 0.005, 11.1, -2]),
        "tpep_pickup_datetime": epoch_ms + draw.choice([0, 0, -1]),
    }


def _generate_messages(draw: random.Random, count: int, generate_ride) -> list[tuple]:
    rows = []
    for i in range(count):
        midnight = datetime(2025, 10, 11 if i < count / 2 else 21)
        received_at = midnight + timedelta(
            seconds=100 * (i % (count // 2) - count // 4)
        )
        lag = draw.choice([0, 0, 0, 1, 5, 6, 100, 300, 301, 305, 900, 86_400 * 12])
        payload = json.dumps(
            _corrupt_fields(
                draw, generate_ride(draw, received_at - timedelta(seconds=lag))
            )
        )
        if draw.random() < 0.15:
            suffixed_payloads = [
                payload + suffix for suffix in (" x", "}", "]", ",1", payload, " \n")
            ]
            payload = draw.choice(
                [
                    *INVALID_JSON_OBJECTS,
                    *suffixed_payloads,
                    *(row[2] for row in rows[-8:]),
                ]
            )
        rows.append((i**2 - 50, received_at, payload))
    return rows


def _generate_api_pages(draw: random.Random) -> list[tuple]:
    def make_page() -> str:
        ride = {
            "vendor_name": " Orx ",
            "Trip_Pickup_DateTime": "2009-03-08 02:30:00",
            "Trip_Dropoff_DateTime": "2009-06-01 10:00:00",
            "Passenger_Count": 2,
            "Payment_Type": draw.choice(["Credit", "CREDIT", "Credit "]),
            **dict.fromkeys(["Trip_Distance", "Fare_Amt", "Tip_Amt", "Tolls_Amt"], 1.5),
            "Total_Amt": 6,
        }
        rides = [_corrupt_fields(draw, dict(ride)) for _ in range(6)]
        return json.dumps([draw.choice([None, 7, "{}", []]), *rides])

    feeds = {
        1: {1: make_page(), 2: make_page(), 3: " [ ] ", 4: make_page()},
        2: {0: make_page(), -1: "[]", 1: make_page(), 3: make_page()},
        3: {2: make_page()},
        4: {1: make_page(), 2: "<html>timed out</html>", 3: make_page()},
        5: {1: make_page(), 2: make_page() + "]"},
        6: {1: '{"rides": [1]}'},
        7: {page_number: make_page() for page_number in range(1, 26)},
        8: {1: ""},
    }
    return [
        (feed_id, *page) for feed_id, pages in feeds.items() for page in pages.items()
    ]


def _generate_request(draw: random.Random) -> str | None:
    trip = {
        **dict.fromkeys(
            ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"], 2
        ),
        **dict.fromkeys(
            ["PULocationID", "DOLocationID", "payment_type"], draw.choice(["1", "77"])
        ),
    }
    instances = [
        *(_corrupt_fields(draw, dict(trip)) for _ in range(draw.randrange(4))),
        None,
    ]
    body = json.dumps({"instances": instances[: draw.randrange(5)]})
    return (
        draw.choice([*INVALID_JSON_OBJECTS, '{"instances": {}}'])
        if draw.random() < 0.2
        else body
    )
