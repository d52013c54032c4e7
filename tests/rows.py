"""Builders for test source tables and input files. All rows, valid or corrupt, are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareweather import schemas

NAN, INF = math.nan, math.inf
JUNE = date(2018, 6, 1)
JULY = date(2018, 7, 1)
AUGUST = date(2018, 8, 1)
# The hour key of 1 July 2018, 00:00.
JULY_START_HOUR_KEY = 425112

TABLE_SCHEMAS = {
    "taxi_trips": schemas.DELIVERED_TRIPS,
    "sensor_readings": schemas.DELIVERED_READINGS,
    "taxi_zones": schemas.ZONE_FILE,
    "nta_files": schemas.ARCHIVED_DOCUMENTS,
    "trip_file_lines": schemas.ARCHIVED_LINES,
    "reading_file_lines": schemas.ARCHIVED_LINES,
    "zone_file_lines": schemas.ARCHIVED_LINES,
}


def july(hours: float = 0) -> datetime:
    """Return the timestamp the given number of hours after 2018-07-01 00:00."""
    return datetime(2018, 7, 1) + timedelta(hours=hours)


def format_timestamp(value: datetime | str | None) -> str | None:
    if not isinstance(value, datetime):
        return value
    return f"{value.month}/{value.day}/{value.year} {value.hour}:{value.minute:02d}"


def trip(
    pickup=july(0.1), dropoff=july(0.5), origin=1, destination=2, **others
) -> dict:
    values = (
        1,
        format_timestamp(pickup),
        format_timestamp(dropoff),
        1,
        2.0,
        1,
        "N",
        origin,
        destination,
        1,
    )
    amounts = (8.0, 0.5, 0.5, 1.0, 0.0, 0.0, 10.0)
    return dict(zip(schemas.DELIVERED_TRIPS.names, (*values, *amounts, JULY))) | others


def make_reading(
    timestamp=july(), air_temp=70.0, sensor="S1", code="N1", **others
) -> dict:
    values = (
        sensor,
        air_temp,
        format_timestamp(timestamp).split()[0],
        timestamp.hour,
        38.5,
        -41.5,
        timestamp.year,
    )
    metadata = ("pole", "North", code, timestamp + timedelta(days=1))
    return dict(zip(schemas.DELIVERED_READINGS.names, (*values, *metadata))) | others


def zone(location_id, name, borough="North", service="Core") -> dict:
    return dict(zip(schemas.ZONE_FILE.names, (location_id, borough, name, service)))


def make_nta(code, name, borough="North") -> list:
    return [
        0,
        1.5,
        None,
        "{ }",
        [],
        {},
        True,
        "",
        "POLYGON",
        "1",
        "2",
        borough,
        code,
        name,
    ]


def export(*ntas: object, file_name: str = "areas.json") -> dict:
    return {
        "file_name": file_name,
        "body": json.dumps({"meta": {}, "data": ntas}, indent=1),
    }


def to_csv_line(row: dict, schema: StructType) -> str:
    fields = ("" if row[name] is None else str(row[name]) for name in schema.names)
    return ",".join("NaN" if field == "nan" else field for field in fields)


def make_archived_lines(file_name: str, lines: Iterable[str]) -> list[dict]:
    numbered_lines = enumerate(["any,header", *lines], start=1)
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    ]


def append_parquet_file(data_dir: Path, table_name: str, rows: Sequence[dict]) -> Path:
    """Atomically add one Parquet file to a source table and return the file's path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = part_path.with_name(f".{part_path.name}")
    pq.write_table(arrow_table, temp_path)
    return temp_path.rename(part_path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables, using an empty table for any that is not provided."""
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_files(data_dir: Path, trips=(), readings=(), zones=(), ntas=()) -> str:
    """Write CSV and JSON input files in the standard delivery layout."""
    csv_inputs = {
        "trips": (trips, schemas.TRIP_FILE),
        "readings": (readings, schemas.READING_FILE),
        "zones": (zones, schemas.ZONE_FILE),
    }
    csv_contents = {
        f"{name}/{name}.csv": "\n".join(
            ["any,header", *(to_csv_line(row, schema) for row in rows)]
        )
        for name, (rows, schema) in csv_inputs.items()
    }
    for relative_path, content in (
        csv_contents | {"ntas/areas.json": export(*ntas)["body"]}
    ).items():
        (data_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / relative_path).write_text(content)
    return str(data_dir)


BAD_TIMES = (
    None,
    "",
    "7/1/2018",
    "2018-07-01 00:10:00",
    " 7/1/2018 0:10",
    "7/1/2018 0:10 ",
    "7/1/2018  0:10",
    "7/1/2018 0:1",
    "7/1/2018 24:00",
    "7/1/2018 0:60",
    "7/1/2018 0:10:60",
    "7/1/2018 0:10:5",
    "7/1/2018 0:10:05:07",
    "6/31/2018 1:00",
    "2/29/2018 1:00",
    "13/1/2018 1:00",
    "0/1/2018 1:00",
    "007/1/2018 1:00",
    "7/1/18 1:00",
    "7/1/0000 1:00",
    "7/1/2018 001:00",
    "7/1/2018 1:0x",
    "٧/1/2018 1:00",
    "7/1/2018 1:00 PM",
    ":10",
    "no clock; " * 200,
)
BAD_DATES = (
    None,
    "",
    "2018-07-01",
    " 7/1/2018",
    "7/1/2018 0:00",
    "7/32/2018",
    "7/1/18",
    "7/1/0000",
)
BAD_NUMBERS = (
    "two",
    "1.2.3",
    " 1",
    "1 ",
    "1d",
    "2f",
    "0x1p3",
    "inf",
    "-Infinity",
    "nan",
    "-NaN",
    "1e999",
    '"1,204.5"',
    "+",
    ".",
    "1e",
    "٧",
)


def _generate_edge_case_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp, mostly from a few days, covering month boundaries, other years and DST."""
    outliers = (
        datetime(2017, 7, 1),
        datetime(2019, 7, 1),
        datetime(2018, 3, 11),
        datetime(2018, 11, 4),
    )
    start = rng.choice(
        [july(-3), july(9), july(21), july(168), july(738)] * 4 + list(outliers)
    )
    return start + timedelta(minutes=rng.randrange(12 * 60))


def _corrupt_row(rng: random.Random, row: dict, protected_column: str) -> dict:
    for name, value in row.items():
        if name != protected_column and rng.random() < 0.03:
            row[name] = (
                rng.choice([None, NAN, INF, -INF, -0.0])
                if type(value) is float
                else None
            )
    return row


def generate_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    def format_or_corrupt(timestamp: datetime) -> str | None:
        valid_strings = (
            format_timestamp(timestamp),
            f"{timestamp:%m/%d/%Y %H:%M}",
            f"{format_timestamp(timestamp)}:59",
        )
        return rng.choice(BAD_TIMES if rng.random() < 0.08 else valid_strings)

    trips = [dict.fromkeys(schemas.TRIP_FILE.names) | {"file_month": JUNE}]
    while len(trips) < count:
        pickup = _generate_edge_case_timestamp(rng)
        dropoff = pickup + timedelta(
            minutes=rng.choice([-5, 0, 1, 7, 7, 20, 61, 200, 50_000])
        )
        origin, destination = rng.choices(
            [1, 1, 1, 1, 2, 3, 4, 5, 7, 9, -1, 2**40], k=2
        )
        row = trip(
            format_or_corrupt(pickup),
            format_or_corrupt(dropoff),
            origin,
            destination,
            vendor_id=rng.choice([1, 2]),
            passenger_count=rng.choice([0, 1, 2**31 - 1]),
            trip_distance=rng.choice([-1.0, 0.0, 0.5, 1.0, 7.25, 500.0]),
            store_and_fwd_flag=rng.choice(["N", "n", "N ", ""]),
            payment_type=rng.randrange(6),
            fare_amount=rng.choice([8.0, 8.0, 0.0, -8.0]),
            total_amount=rng.choice([10.0, 10.004, 10.006, -10.0]),
            file_month=rng.choice([JUNE, JULY, AUGUST]),
        )
        trips.append(_corrupt_row(rng, row, "file_month"))
        if rng.random() < 0.1:
            trips.append(
                row | {"pu_date": format_or_corrupt(pickup), "file_month": AUGUST}
            )
    return trips


def generate_edge_case_readings(rng: random.Random, count: int) -> list[dict]:
    readings = [
        make_reading(july(hour), 88.0, "stuck", "N4")
        for hour in range(40, 52)
        if hour != 49
    ]
    while len(readings) < count:
        timestamp = _generate_edge_case_timestamp(rng).replace(minute=0)
        row = make_reading(
            timestamp,
            rng.choice([-2.5, 70.0, 70.0, 72.5, 84.9375, 85.0, 91.0, 120.0]),
            rng.choice(["S1", "S1", "S1", "S2", "S3", "S4", "s1", ""]),
            rng.choice(["N1", "N1", "N1", "N2", "N4", "N7", "n1", "", "é", "N9"]),
            install_type=rng.choice(["pole", "Pole", "tree", "NaN"]),
            boro_name=rng.choice(["North", "South", "north"]),
            delivered_at=timestamp + timedelta(hours=rng.choice([5, 48, 48, 49, 500])),
        )
        if rng.random() < 0.25:
            row["date"] = rng.choice([f"{timestamp:%m/%d/%Y}"] * 20 + list(BAD_DATES))
        if rng.random() < 0.03:
            row["hour"] = rng.choice([-1, 24, 2**31 - 1])
        readings += [_corrupt_row(rng, row, "delivered_at")] * rng.choice([1, 1, 1, 2])
    return readings + [make_reading(july(300), NAN)]


def _generate_edge_case_lines(
    rng: random.Random, rows: list[dict], schema: StructType
) -> list[str]:
    def mutate_fields(fields: list[str]) -> list[str]:
        edge_value = rng.choice(
            [*BAD_NUMBERS, "+7", "7.", ".5e1", "2147483648", "9" * 22, '""', "a\\b"]
        )
        index = rng.randrange(len(fields))
        replaced = [*fields[:index], edge_value, *fields[index + 1 :]]
        quoted = [f'"{field}"' for field in fields]
        ragged = [fields[:index], [*fields, ""], [*fields, "x" * 5000]]
        return rng.choice([replaced] * 6 + [quoted, *ragged])

    split_lines = [to_csv_line(row, schema).split(",") for row in rows]
    lines = [
        ",".join(mutate_fields(fields) if rng.random() < 0.4 else fields)
        for fields in split_lines
    ]
    return ["", "   ", "," * (len(schema) - 1), ",,", "#" + lines[-1], *lines]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    zones = [
        zone(1, "Alder/Birch"),
        zone(2, "Cedar", service="Other/None"),
        zone(3, "Cedar/Birch", borough=None, service=None),
        zone(4, "Elm-Fir", "South", "01"),
        zone(5, "Oak/", "South", ""),
        zone(6, None),
        zone(7, " OAK / Rué", "East"),
        zone(8, "NULL", service="NULL"),
        zone(10, "Yew", service=" Coré=%2F "),
    ]
    ntas = [
        make_nta("N1", "Alder-Birch"),
        make_nta("N2", "Cedar"),
        make_nta("N3", "Elm-Fir", "South"),
        make_nta("N4", "Oak"),
        make_nta("N5", None),
        make_nta("N6", "RUÉ-NULL", None),
        make_nta("N7", "Pine-"),
        make_nta(None, "Yew"),
        make_nta("N8", "Ash")[:12],
    ]
    documents = [
        export(*ntas, [], 5, None, {"13": "Oak"}, json.dumps(make_nta("N0", "Oak"))),
        export(ntas[1], file_name="again.json"),
        export(file_name="empty.json"),
        {"file_name": "cut.json", "body": export(make_nta("N0", "Oak"))["body"][:-1]},
        {"file_name": "twice.json", "body": export(make_nta("N0", "Oak"))["body"] * 2},
        {"file_name": "error.json", "body": '{"error": true}'},
        {"file_name": "text.json", "body": '{"data": "none"}'},
        {"file_name": "blank.json", "body": ""},
    ]
    zone_lines = [to_csv_line(row, schemas.ZONE_FILE) for row in zones[:7]]
    zone_updates = [
        "2,North,Cedar,Outer",
        "tbd,North,Oak",
        '11,West,"Oak/Ash, Lower",Core,x',
        "",
    ]
    trip_lines = _generate_edge_case_lines(
        rng, generate_edge_case_trips(rng, 600), schemas.TRIP_FILE
    )
    reading_lines = _generate_edge_case_lines(
        rng, generate_edge_case_readings(rng, 600), schemas.READING_FILE
    )
    return write_tables(
        data_dir,
        taxi_trips=generate_edge_case_trips(rng, 1500),
        sensor_readings=generate_edge_case_readings(rng, 900),
        taxi_zones=zones,
        nta_files=documents,
        trip_file_lines=make_archived_lines("a.csv", trip_lines[:300])
        + make_archived_lines("b.csv", trip_lines[300:]),
        reading_file_lines=make_archived_lines("a.csv", reading_lines),
        zone_file_lines=make_archived_lines("b.csv", zone_updates)
        + make_archived_lines("a.csv", zone_lines + zone_lines[:1]),
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
