"""A small edge-case dataset for the tests. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.support import write_table

FLIGHT_HEADER = (
    "Origin_airport,Destination_airport,Origin_city,Destination_city,Distance,Fly_date"
)
COORDINATE_HEADER = "airport_code;region;country;latitude;longitude"

CITIES = {
    "QVAL": "Quellmarra, QV",
    "QVEN": "Quellmarra, QV",
    "qval": "Quellmarra, QV",
    "QVAL ": "QUELLMARRA, QV",
    "XDOR": "Xandovere, XD",
    "XDUN": "Xandovere, XD",
    "JISL": "Jorumaku, JI",
    "0530": 'Café "Old Town", ZZ',
    "7E59": "Café, ZZ",
    "ÅRE": " Padded, ZZ ",
    "": "Nameless, ZZ",
    **{f"F{i:02}": f"Field {i % 9}, ZZ" for i in range(22)},
}

DISTANCES = [
    10.0,
    20.0,
    20.0,
    30.0,
    30.0,
    40.0,
    12.5,
    17.5,
    400.0,
    0.0,
    -1.0,
    nan,
    inf,
    None,
]

MALFORMED_FLIGHT_LINES = [
    "",
    " ",
    FLIGHT_HEADER,
    "Origin_airport,B,c,d,5,2024-07-04",
    "#A,B,c,d,5,2024-07-04",
    'QVAL,XDOR,"Quellmarra, QV","Xando',
    'QVAL,XDOR,c,d,5,"2024-07-04, unclosed',
    "QVAL,XDOR,Quellmarra, QV,d,5,2024-07-05",
    "QVAL,XDOR,c,d,5,2024-07-05,",
    ",XDOR,c,d,5,2024-07-05",
    'QVAL,"",c,d,5,2024-07-05',
    "QVAL,XDOR,c,d,5,",
    "QVAL,XDOR,c,d,5,2024-02-30",
    "QVAL,XDOR,c,d,5,0000-01-01",
    "QVAL,XDOR,c,d,5,2024-7-5",
    "QVAL,XDOR,c,d,5, 2024-07-05",
    'BACK,SLASH,"ends in \\","",5,2024-07-09T23:59:59',
    'LONE,LONE,"Quellmarra, QV","Xandovere, XD",0,2024-07-05',
    "," * 30_000,
    f'LONG,CITY,"{"," * 30_000}",d,5,2024-07-03',
]

COORDINATE_LINES = [
    "QVAL;North;Arvenia;40.5;-100.25",
    "QVAL;North;Arvenia;41;-101",
    "QVAL;North;Arvenia;-101;41",
    "NEW1;;;90;-180",
    "NEW2;South;Arvenia;0;12",
    " NEW2;South;Arvenia;1.5;2.5",
    "",
    "XDOR;East;Arvenia;45,5;-91,2",
    "XDOR;;USA;0;-0.0",
    "XDOR;East;Arvenia;45",
    "XDOR;East;Arvenia;45;-91;moved",
    "XDOR;East;Arvenia;4e1;.5",
    ";East;Arvenia;45;-91",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "flights": _generate_flights(rng),
        "flight_feed": _generate_feed(rng),
        "flight_lines": _generate_flight_lines(rng),
        "coordinate_lines": _build_line_table(COORDINATE_HEADER, COORDINATE_LINES),
        "airport_list_lines": _generate_airport_list_lines(rng),
        "airport_coordinates": _generate_register(rng),
        "gazetteer": _build_gazetteer(),
        "route_requests": _generate_requests(rng),
        "airport_pairs": _pairs(),
        "date_windows": _build_windows(),
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def _generate_leg(rng: random.Random, days: list[date | None]) -> tuple:
    """Generate a flight's airports, cities, distance and date; one hub gets a third of endpoints."""
    airports = [
        rng.choice(["QVAL", *rng.choices([*CITIES, "XDOR", None], k=2)])
        for _ in range(2)
    ]
    cities = [
        rng.choice([CITIES.get(code)] * 8 + [None, "Xandovere, XD"])
        for code in airports
    ]
    return (*airports, *cities, rng.choice(DISTANCES), rng.choice(days))


def _generate_flights(rng: random.Random) -> list[tuple]:
    # April has no flights.
    days = [
        date(2024, month, day) for month in (1, 2, 3, 5, 6) for day in (1, 8, 9, 29)
    ]
    days += [date(2024, 3, 15)] * 8 + [date(2024, 3, 31), None]
    legs = [
        (*_generate_leg(rng, days), rng.choice([50, 120, 7, 0, -5, None]))
        for _ in range(330)
    ]
    chain = ["JISL", *rng.sample([f"C{i:02}" for i in range(11)], 11)]
    extra_edges = [
        ("LOOP", "LOOP"),
        ("P1", "P2"),
        ("P2", "P1"),
        ("R2", "R1"),
        ("IN", "QVAL"),
    ]
    for src, dst in [*zip(chain, chain[1:]), *extra_edges]:
        legs.append((src, dst, f"{src}, ZZ", None, 10.0, date(2024, 3, 15), 9))
    legs += rng.choices(legs, k=30)
    return [
        (flight_id, *leg)
        for flight_id, leg in zip(rng.sample(range(9999), len(legs)), legs)
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    days = [date(2024, 7, day) for day in (1, 2, 5, 9, 25)] + [None]
    legs = [_generate_leg(rng, days) for _ in range(70)]
    for src, dst in [("P2", "R2"), ("R1", "!NEW"), ("N1", "N2"), ("SELF", "SELF")]:
        legs.append((src, dst, None, None, None, date(2024, 8, 20)))
    messages = [(7 * i, datetime(2024, 8, 1), *leg) for i, leg in enumerate(legs)]
    messages += [messages[3]] * 30 + rng.choices(messages, k=10)
    return rng.sample(messages, len(messages))


def _generate_flight_lines(rng: random.Random) -> list[tuple]:
    days = [date(2024, 7, day) for day in (2, 3, 5, 5, 5, 9, 10)]
    lines = list(MALFORMED_FLIGHT_LINES)
    for _ in range(120):
        *fields, _, day = _generate_leg(rng, days)
        quoted = [
            '"{}"'.format(field.replace('"', '""')) if field else "" for field in fields
        ]
        distance = rng.choice(
            ["10", "20", "20.0", "30", "-1", "", "NaN", '"42,5"', "9 mi", "1e2"]
        )
        lines.append(
            ",".join([*quoted, distance, f"{day}{rng.choice(['', ' 12:30:00'])}"])
        )
    return _build_line_table(FLIGHT_HEADER, rng.sample(lines, len(lines)))


def _generate_airport_list_lines(rng: random.Random) -> list[tuple]:
    lines = [f"{code};{city}" for code, city in CITIES.items()]
    lines += [f"{rng.choice(list(CITIES))};Field {i % 9}, ZZ" for i in range(20)]
    lines += [
        "",
        "ALONE",
        "EMPTY;",
        "THIRD;Field 1, ZZ;seasonal",
        'Q"1, X;Field 0, ZZ',
        lines[0],
    ]
    return _build_line_table("Airport Code;City", rng.sample(lines, len(lines)))


def _build_line_table(header: str, lines: list[str]) -> list[tuple]:
    """Build a raw-line table with the lines split across two CSV files, each with a header."""
    half = len(lines) // 2
    files = {"a.csv": [header, *lines[:half]], "b.csv": [header, *lines[half:]]}
    rows = [
        (name, i, text) for name in files for i, text in enumerate(files[name], start=1)
    ]
    return [(10 * i, *row) for i, row in enumerate(rows)]


def _generate_register(rng: random.Random) -> list[tuple]:
    codes = [
        "QVAL",
        "QVEN",
        "XDOR",
        "XDUN",
        "JISL",
        "IDLE",
        *[f"F{n}" for n in range(10, 22)],
    ]
    rows = [
        (code, "West", "Arvenia", 30 + rng.random(), -91 + rng.random())
        for code in codes
    ]
    return rows + [
        ("0530", None, "Arvenia", 0.0, -80.0),
        ("7E59", "West", "Arvenia", *rows[0][3:]),
        ("F00", "", "USA", 0.0, 0.0),
        ("F01", "West", "Arvenia", None, -80.0),
        ("F02", "West", None, None, None),
        ("VOID", "", "USA", 0.0, 0.0),
    ]


def _build_gazetteer() -> list[tuple]:
    address = {"city": ' Say "hi", \\ there\n', "state": "Ünder ", "country": "Arvenia"}
    null_address = {"city": None, "state": None, "country": None}
    coordinates = {"lat": 30.123456789, "lng": -1e-7}
    matches = [
        ("Field 0, ZZ", 1, address, coordinates),
        ("Field 0, ZZ", 1, address, coordinates),
        ("Field 0, ZZ", 2, None, None),
        ("Field 1, ZZ", 3, null_address, coordinates),
        ("Field 2, ZZ", 1, None, coordinates),
        ("Field 2, ZZ", 2, address, coordinates),
        ("Field 3, ZZ", 1, address, None),
        ("Field 4, ZZ", 1, address, {"lat": 1.0, "lng": None}),
        ("Field 5, ZZ", 1, address, {"lat": 0.0, "lng": 0.0}),
        ("field 6, zz", 1, address, coordinates),
        ("Field 7, ZZ", 1, None, None),
        ("Quellmarra, QV", 1, address, coordinates),
        ("", 1, address, coordinates),
    ]
    return [(f"{city}, USA", *fields) for city, *fields in matches]


def _generate_requests(rng: random.Random) -> list[tuple]:
    days = [date(2024, 3, 15)] * 4 + [date(2024, 1, 8), date(2024, 4, 4), None]
    cities = [*list(CITIES.values())[:14], "P1, ZZ", "Nowhere", None]
    requests = [
        (rng.choice(days), rng.choice(cities), rng.choice(cities)) for _ in range(80)
    ]
    requests += [(date(2024, 3, 15), "Quellmarra, QV", "Xandovere, XD")] * 40
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _pairs() -> list[tuple]:
    pairs = [
        ("QVAL", "JISL"),
        ("QVAL", "JISL"),
        ("XDOR", "QVAL"),
        ("F03", "C05"),
        ("P1", "QVAL"),
        ("XDOR", "XDOR"),
        ("GONE", "GONE"),
        ("GONE", "QVAL"),
        ("QVAL", "GONE"),
        ("QVAL", None),
        (None, None),
    ]
    return [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]


def _build_windows() -> list[tuple]:
    day = date(2024, 3, 15)
    windows = [
        (date(1900, 1, 1), date(2100, 1, 1)),
        (date(2024, 1, 8), date(2024, 2, 1)),
        (date(2024, 1, 8), date(2024, 2, 1)),
        (day, day),
        (day, day - timedelta(days=1)),
        (date(2024, 4, 1), date(2024, 4, 30)),
        (day, None),
        (None, None),
    ]
    return [(window_id, *window) for window_id, window in enumerate(windows)]
