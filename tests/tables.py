"""Helpers for building small input tables and comparing results. All people, places and readings are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchform.definitions import build_sql_query
from matchform.sources.match_log import AGE_COLUMNS, MATCH_COLUMNS

TEXT = pa.string()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
PLAYER_FIELD_TYPES = {
    "name": TEXT,
    "rank": pa.int32(),
    "age": DOUBLE,
    "hand": TEXT,
    "ioc": TEXT,
}
SCHEMAS = {
    "match_log": {
        "match_id": pa.int64(),
        **{name: DOUBLE if name in AGE_COLUMNS else TEXT for name in MATCH_COLUMNS},
        "notes": TEXT,
        "received_at": TIME,
    },
    "match_files": {"file_name": TEXT, "received_at": TIME, "content": TEXT},
    "station_daily": {
        "station_id": TEXT,
        "time": pa.date32(),
        "temp": DOUBLE,
        "tmax": DOUBLE,
        "wspd": DOUBLE,
        "fetched_at": TIME,
    },
    "station_hourly": {
        "station_id": TEXT,
        "time": TIME,
        "temp": DOUBLE,
        "wspd": DOUBLE,
        "fetched_at": TIME,
    },
    "city_stations": {"target_city": TEXT, "station_id": TEXT, "resolution": TEXT},
    "host_countries": {"target_city": TEXT, "tourney_ioc": TEXT},
    "city_rules": {
        "priority": pa.int64(),
        "kind": TEXT,
        "pattern": TEXT,
        "target_city": TEXT,
    },
    "scheduled_matches": {
        "fixture_id": pa.int64(),
        "tourney_id": TEXT,
        "tourney_name": TEXT,
        "match_date": pa.date32(),
        "surface": TEXT,
        "indoor": TEXT,
        "round": TEXT,
        **{
            f"{side}_{name}": data_type
            for side in ["p1", "p2"]
            for name, data_type in PLAYER_FIELD_TYPES.items()
        },
    },
}

# Matches in this year are recorded with their exact date, so tests can control when they are played.
BASE_DATE = date(2026, 1, 1)
RECEIVED_AT = datetime(2026, 7, 1)


def write_tables(data_dir, part=0, **tables):
    """Write a Parquet part file for each given table from dicts or tuples, and create any missing tables empty."""
    for name, columns in SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            rows = [
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in tables.get(name, [])
            ]
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


def make_match_record(day=0, winner="Ana", loser="Bo", **overrides):
    """Build a default match record without an ID, dated ``day`` days after ``BASE_DATE``."""
    return {
        "tourney_id": "T1",
        "tourney_name": "Alba",
        "tourney_date": f"{BASE_DATE + timedelta(days=day):%Y%m%d}",
        "surface": "Clay",
        "indoor": "O",
        "draw_size": "32",
        "match_num": "1",
        "round": "R32",
        "best_of": "3",
        "score": "6-4 6-3",
        "minutes": "90",
        "winner_name": winner,
        "loser_name": loser,
        "winner_rank": "10",
        "loser_rank": "20",
        "winner_age": 24.0,
        "loser_age": 27.5,
        "winner_hand": "R",
        "loser_hand": "L",
        "winner_ioc": "XAA",
        "loser_ioc": "XBB",
        "received_at": RECEIVED_AT,
        **overrides,
    }


def assign_match_ids(records):
    """Return the records with sequential match IDs, starting at 1."""
    return [
        {"match_id": match_id, **record}
        for match_id, record in enumerate(records, start=1)
    ]


def to_csv_text(records, header=tuple(MATCH_COLUMNS), line_terminator="\n"):
    """Serialise the records as the CSV content of a match file."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def make_edge_case_tables(seed=7, num_matches=420):
    """Generate random tables with frequent edge-case values and one placeholder for about a third of player names."""
    rng = random.Random(seed)
    pick = rng.choice
    names = ["Unknown"] * 6 + [
        "Ana",
        "ANA",
        " Ana",
        "Bo",
        "Zoë",
        "Zoe\u0308",
        "O'Cy, Jr.",
        'Di "Ace"\r\nEx',
        "",
        None,
    ]
    venues = [
        "Alba",
        "Alba",
        "Alba Open",
        "alba ",
        "Brù",
        "Bru",
        "Cel",
        "100% Cup",
        "Dunmore",
        "DAVIS cup",
        "",
        None,
    ]
    start_dates = [
        "20231225",
        "20240101",
        "20240108.0",
        "20240115",
        " 20240205",
        "20250106",
        "20260105",
        "20260112",
    ] * 3
    start_dates += ["20240231", "2024-01-08", "TBD", None]
    ranks = [
        "1",
        "5",
        "5",
        "17",
        "40.0",
        "120",
        "700",
        "2000",
        "2500",
        "0",
        "NR",
        "",
        "2147483647",
        "-3",
        None,
    ]
    scores = ["6-4 6-3"] * 4 + [
        "6-4 3-6 [10-8]",
        "6-3 2-1 RET",
        "W/O",
        "6–4 ret.",
        "",
        None,
    ]
    rounds = [
        "Q1",
        "Q2",
        "Q3",
        "R128",
        "R32",
        "R32",
        "R16",
        "QF",
        "SF",
        "F",
        "F",
        "RR",
        "f",
        None,
    ]
    ages = [19.5, 31.0, math.nan, math.inf, None]
    hands = ["R", "R", "L", "r", None]
    countries = ["XAA", "XBB", "xaa", None]
    surfaces = ["Clay", "Clay", "Hard", "hard", None]
    tourney_ids = ["T1", "T2", "T3", "T4", "T5", None]
    indoor_flags = ["O", "O", "O", "I", "o", None]

    def random_record():
        player_fields = {"rank": ranks, "age": ages, "hand": hands, "ioc": countries}
        return make_match_record(
            winner=pick(names),
            loser=pick(names),
            tourney_id=pick(tourney_ids),
            tourney_name=pick(venues),
            tourney_date=pick(start_dates),
            surface=pick(surfaces),
            indoor=pick(indoor_flags),
            draw_size=pick(["32", "32.0", "96", "128", "1", "32S", None]),
            match_num=pick(
                ["1", "7", "31", "95", "300", "?", None] * 3 + ["-2147483648"]
            ),
            round=pick(rounds),
            best_of=pick(["3", "5", "three", "2147483647", "-4", None]),
            score=pick(scores),
            minutes=pick(["45", "95.7", "2e2", "0", "n/a", "2147483647", None]),
            notes=pick([None, 'a "note",\nover two lines']),
            received_at=RECEIVED_AT - timedelta(days=pick([0, 90, 91, 300, 600, 905])),
            **{
                f"{side}_{name}": pick(values)
                for side in ["winner", "loser"]
                for name, values in player_fields.items()
            },
        )

    def random_correction(original):
        swapped_names = {
            "winner_name": original["loser_name"],
            "loser_name": original["winner_name"],
        }
        return original | pick(
            [{}, {"minutes": "61"}, swapped_names, {"received_at": RECEIVED_AT}]
        )

    records = [random_record() for _ in range(num_matches)]
    records += [random_correction(pick(records)) for _ in range(num_matches // 6)]
    ids = rng.sample(range(-(10**12), 10**12), len(records))

    files = [
        ("empty.csv", RECEIVED_AT, "\ufeff\r\n"),
        ("header only.csv", RECEIVED_AT, to_csv_text([])),
    ]
    for name in [
        "a.csv",
        "b b.csv",
        "c.csv",
        "é.csv",
        "e.csv",
        "Finals.csv",
        "my_COMBINED.csv",
        "f.CSV",
        "g.csv.bak",
    ]:
        header = rng.sample([*MATCH_COLUMNS, "notes"], pick([20, 22, 22]))
        file_records = [
            pick([random_record(), random_correction(pick(records[:30]))])
            for _ in range(25)
        ]
        text = pick(["", "\ufeff", "\n"]) + to_csv_text(file_records, header, "\r\n")
        trailer = pick(["", "\n\nshort,line", "," * 30 + "\n", to_csv_text([], header)])
        files.append(
            (name, RECEIVED_AT - timedelta(days=pick([0, 300])), text + trailer)
        )

    def random_value(low, high):
        return pick(
            [round(rng.uniform(low, high), 1)] * 8 + [None, math.nan, -math.inf]
        )

    daily, hourly = [], []
    for station in ["01", "1", "H1", "unlisted"]:
        for offset in rng.sample(
            [*range(-12, 45), *range(365, 380), *range(735, 750)], 60
        ):
            day = datetime(2024, 1, 1) + timedelta(days=offset)
            for delay in rng.sample([1, 30, 400], pick([1, 1, 2])):
                fetched_at = day + timedelta(days=delay)
                reading = (
                    station,
                    day.date(),
                    random_value(18, 30),
                    random_value(24, 36),
                    random_value(5, 30),
                    fetched_at,
                )
                daily += [reading] * pick([1, 2])
                for hour in rng.sample([0, 12, 23], 2):
                    reading = (
                        station,
                        day + timedelta(hours=hour),
                        random_value(20, 34),
                        random_value(5, 30),
                        fetched_at,
                    )
                    hourly += [reading] * pick([1, 2])

    daily.append(("01", date(2024, 1, 9), 24.0, 29.0, 214.0, datetime(2026, 6, 1)))

    def random_player():
        return (
            pick([*names, "New"]),
            pick([3, 50, 2000, None]),
            pick(ages),
            pick(hands),
            pick(countries),
        )

    fixtures = []
    for _ in range(30):
        day = pick(
            [
                date(2024, 1, 8),
                date(2024, 1, 21),
                date(2026, 1, 12),
                date(2026, 2, 4),
                None,
            ]
        )
        players = [*random_player(), *random_player()]
        fixtures.append(
            (
                pick(tourney_ids),
                pick(venues),
                day,
                pick(surfaces),
                pick(indoor_flags),
                "QF",
                *players,
            )
        )

    return {
        "match_log": [
            {"match_id": match_id, **record} for match_id, record in zip(ids, records)
        ],
        "match_files": files,
        "station_daily": rng.sample(daily, len(daily)),
        "station_hourly": rng.sample(hourly, len(hourly)),
        "city_stations": [
            ("Alba", "01", "daily"),
            ("Brù", "H1", "hourly"),
            ("Cel", "01", "weekly"),
            ("", "1", "daily"),
            ("Silent", "99", "daily"),
        ],
        "host_countries": [
            ("Alba", "XAA"),
            ("Brù", "XBB"),
            ("Dunmore", "XAA"),
            ("Unused", "XCC"),
        ],
        "city_rules": [
            (9, "contains", "Open", "Cel"),
            (2, "contains", "Alba ", "Alba"),
            (5, "contains", "0% ", "Brù"),
            (1, "like", "Alba", "Nowhere"),
            (7, "equals", "Dun", "Cel"),
        ],
        # Some fixtures are duplicated, and every fixture ID collides with a match ID.
        "scheduled_matches": [
            (fixture_id, *values)
            for fixture_id, values in zip(ids, fixtures + fixtures[:5])
        ],
    }


def run_reference_sql(name, data_dir):
    """Run the named SQL definition in DuckDB on the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(build_sql_query(name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and rounding error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    def sort_key(row):
        return repr(
            [
                round(value, 5) + 0.0 if isinstance(value, float) else value
                for value in row.values()
            ]
        )

    sort_columns = sorted(
        actual.column_names, key=lambda name: actual.schema.field(name).type == DOUBLE
    )
    actual_rows, expected_rows = (
        sorted(t.select(sort_columns).to_pylist(), key=sort_key)
        for t in [actual, expected]
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            float_values = {
                name: value
                for name, value in expected_row.items()
                if isinstance(value, float)
            }
            assert actual_row == expected_row | {
                name: pytest.approx(value, rel=1e-9, abs=1e-9)
                for name, value in float_values.items()
            }
