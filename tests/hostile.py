"""Generate a snapshot of mostly edge cases. All data, including the malformed JSON, is synthetic.

Covers cities on the date line, near a pole and at identical coordinates; name collisions; skew (one city has a
third of the rows); timestamps one microsecond from a boundary; nulls in any nullable column; and duplicate rows.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import FORECAST_SCHEMA, PAYLOAD_SCHEMA, RECORD_SCHEMA
from tests.builders import CITY_SCHEMA, RESPONSE_SCHEMA

NAMES = [
    "São Brás",
    "São Brás",
    "SAO BRAS ",
    "Ébano",
    "ebano",
    "Zé",
    "\U0001f326 Vale",
    "Ｖale",
    "",
]
CONDITIONS = ["Rain", "RAIN", " rain ", "Clear", "Clouds", "Snow", "Névoa", ""]
CITY_IDS = [-3, 0, *range(1, 13), 2**20, 2**20 + 1, 2**21, 2**40]
HOT_CITY, STUCK_CITY = 1, 2


def write_snapshot(output_dir: Path, seed: int, empty: bool = False) -> str:
    """Write the six tables to the output directory as Parquet and return its path."""
    generator = _FeedGenerator(Random(seed))
    tables = {
        "cities": (generator.cities(), CITY_SCHEMA),
        "api_responses": (generator.responses(), RESPONSE_SCHEMA),
        "forecast_payloads": (generator.payloads(), PAYLOAD_SCHEMA),
        "forecast_records": (generator.records(), RECORD_SCHEMA),
        "forecasts": (
            generator.forecasts(range(10, 30), loads=[(25, 21), (26, 6), (26, 9)]),
            FORECAST_SCHEMA,
        ),
        "forecasts_staging": (
            generator.forecasts([22, 26, 27, 30], loads=[(25, 0), (26, 9), (26, 15)]),
            FORECAST_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        rows = [] if empty else generator.with_copies(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        if name == "forecasts_staging":
            table = table.select([*range(17), 18, 17])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_timestamp(day: int, hour: float = 0, micros: int = 0) -> datetime:
    return datetime(2024, 1, day, tzinfo=UTC) + timedelta(
        hours=hour, microseconds=micros
    )


class _FeedGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.pick = rng.choice

    def maybe(self, value, *alternatives):
        """Return the value, or with 6% probability either None or one of the alternatives."""
        return (
            self.pick([None, *alternatives]) if self.random.random() < 0.06 else value
        )

    def number(self, low: float, high: float) -> float:
        return round(self.random.uniform(low, high), 2)

    def name(self, city_id: int) -> str:
        return NAMES[city_id % len(NAMES)] if city_id != STUCK_CITY else "Parada"

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def cities(self) -> list[dict]:
        def make_coordinates(index: int) -> tuple[float, float]:
            return [
                (self.number(-0.4, 0.4), self.pick([-1, 1]) * self.number(179.3, 180)),
                (self.number(89.5, 90), self.number(-180, 180)),
                (10.0, self.pick([20.0, 20.0, 20.25, 19.75])),
            ][index % 3]

        return [
            {
                "city_id": city_id,
                "city_name": self.maybe(self.name(city_id)),
                "country": self.pick(["XA", "XA", "xa", "unknown", None]),
                "utc_offset_s": self.maybe(
                    self.pick([-43200, -12600, 0, 20700, 50400])
                ),
                **dict(zip(("lat", "lon"), map(self.maybe, make_coordinates(index)))),
            }
            for index, city_id in enumerate([*CITY_IDS[1:], *range(100, 112)])
        ]

    def forecasts(self, days, loads: list[tuple[int, int]]) -> list[dict]:
        rows = []
        for city_id in CITY_IDS + [HOT_CITY] * 7:
            for day in (day for day in days if self.random.random() < 0.95):
                for hour in (
                    hour for hour in range(0, 24, 3) if self.random.random() < 0.8
                ):
                    offset_micros = self.pick(
                        [0] * 12 + [-1, 1, 1_800_000_000, 3_600_000_000]
                    )
                    celsius = (
                        20
                        + 6 * math.sin(day / 3 + city_id)
                        + self.random.randrange(-4, 5) / 2
                    )
                    row = {
                        field.name: self.pick([0.0, 1.0, 2.5])
                        for field in FORECAST_SCHEMA
                    } | {
                        "city_id": city_id,
                        "city_name": self.maybe(self.name(city_id), *NAMES),
                        "forecast_timestamp": _make_timestamp(day, hour, offset_micros),
                        "temperature_celsius": (
                            13.89 if city_id == STUCK_CITY else celsius
                        ),
                        "humidity": self.pick(
                            [40.0, 55.0, 70.0, 80.0, 90.0, 90.5, 130.0]
                        ),
                        "wind_speed": self.pick([-1.0, 0.0, 3.5, 999.0]),
                        "wind_deg": self.pick(
                            [-1.0, 0.0, 22.4, 22.5, 180.0, 337.5, 360.0, 999.0]
                        ),
                        "weather_main": self.pick(CONDITIONS),
                        "weather_description": self.pick(NAMES),
                        "weather_icon": "10d",
                    }
                    row = {name: self.maybe(value) for name, value in row.items()}
                    rows.append(
                        row
                        | {
                            "load_timestamp": _make_timestamp(
                                *self.pick(loads[: 1 + city_id % 4])
                            )
                        }
                    )
        return rows

    def entries(self, city_id: int, fetched_at: datetime) -> list[dict]:
        start_epoch = int(fetched_at.timestamp()) // 10800 * 10800

        def maybe_corrupt(value: float, *outliers: float) -> float | None:
            return self.maybe(value, math.nan, *outliers)

        def make_entry(slot: int) -> dict:
            kelvin = (
                maybe_corrupt(287.04)
                if city_id == STUCK_CITY
                else maybe_corrupt(self.number(288, 293), 0.0, 310.0, 1e3)
            )
            main = {
                name: maybe_corrupt(self.number(280, 300))
                for name in ("feels_like", "temp_min", "temp_max")
            }
            weather = {
                "main": self.maybe(self.pick(CONDITIONS)),
                "description": self.pick(NAMES),
                "icon": None,
            }
            return {
                "dt": self.maybe(
                    start_epoch + slot * 10800,
                    start_epoch,
                    start_epoch + slot * 10800 + 1800,
                ),
                "main": self.maybe(
                    main
                    | {
                        "temp": kelvin,
                        "humidity": maybe_corrupt(self.pick([50, 90, 90.5, 101])),
                    }
                ),
                "weather": self.maybe(
                    [weather, {"main": "Second"}], [], [None, weather]
                ),
                "wind": self.maybe(
                    {
                        "speed": maybe_corrupt(self.number(0, 9), -1),
                        "deg": maybe_corrupt(180, 999),
                    }
                ),
                "pop": maybe_corrupt(self.pick([0, 0.1, 0.3, 0.7, 0.99, 1]), 55),
            }

        return [
            make_entry(slot) for slot in range(self.pick([0, 1, 2, 16, 16, 16, 16, 16]))
        ]

    def records(self) -> list[dict]:
        fetch_times = [
            _make_timestamp(26, 6),
            _make_timestamp(26, 21, 7),
            _make_timestamp(27),
            _make_timestamp(27, 3, 5),
            _make_timestamp(27, 21, 1),
        ]
        rows, cached_entries = [], {}
        for fetched_at in [
            *fetch_times,
            _make_timestamp(28, 0, 3),
            _make_timestamp(28, 1),
            _make_timestamp(28, 12),
        ]:
            for city_index, city_id in enumerate(CITY_IDS + [HOT_CITY] * 7):
                if city_index not in cached_entries or self.random.random() < 0.7:
                    cached_entries[city_index] = self.entries(city_id, fetched_at)
                delay = timedelta(
                    hours=self.pick([0, 0, 0, 1, 3, 4, 30]),
                    microseconds=self.pick([0, 0, 1]),
                )
                metadata = {
                    "fetched_at": fetched_at,
                    "landed_at": fetched_at + delay,
                    "city_id": self.maybe(city_id),
                }
                for entry in cached_entries[city_index][self.pick([0, 0, 0, 1]) :]:
                    rows.append(
                        metadata
                        | entry
                        | {"city_name": self.maybe(self.name(city_id), *NAMES)}
                    )
        self.random.shuffle(rows)
        return [row | {"record_id": index} for index, row in enumerate(rows)]

    def body(self, city_id: int, fetched_at: datetime) -> str | None:
        response_city_id = self.pick([city_id, city_id, HOT_CITY])
        entries = self.entries(response_city_id, fetched_at)
        city = {"id": response_city_id, "name": self.name(response_city_id)}
        mistyped_entries = [
            {
                "dt": "soon",
                "main": {"temp": "290", "humidity": True},
                "weather": {"main": "Rain"},
                "pop": [1],
            },
            {
                "dt": 1706400000,
                "main": {"temp": 291},
                "weather": [{"main": 5, "icon": "x"}, 7],
                "wind": "calm",
            },
            self.pick(
                [
                    None,
                    3,
                    "text",
                    [],
                    {"main": [], "extra": [[{"deep": [None, False]}]]},
                ]
            ),
        ]
        payload = self.pick(
            [{"list": entries, "city": city}] * 12
            + [{"city": city, "list": entries + mistyped_entries}] * 4
            + [
                {"city": city, "List": entries},
                {"city": city, "list": {}},
                {"list": entries, "city": "here"},
                [city],
            ]
            + [
                {"list": entries, "city": city | invalid_field}
                for invalid_field in (
                    {"id": "1"},
                    {"id": 1.5},
                    {"name": 7},
                    {"id": None},
                )
            ]
        )
        text = json.dumps(
            payload, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        return self.pick(
            [text] * 25
            + [None, "", "null", "<html>", text[:-1], text + "x", text + text]
        )

    def payloads(self) -> list[dict]:
        rows = [
            {
                "fetched_at": fetched_at,
                "landed_at": fetched_at + timedelta(hours=self.pick([0, 1, 50])),
                "requested_id": city_id,
                "body": self.body(city_id, fetched_at),
            }
            for fetched_at in (
                _make_timestamp(26, 6, 123456),
                _make_timestamp(28, 21, 1),
                _make_timestamp(29),
            )
            for city_id in self.random.sample(CITY_IDS, 16)
        ]
        rows.append(
            rows[0]
            | {"fetched_at": _make_timestamp(27), "body": "a fetch with nothing usable"}
        )
        return [row | {"payload_id": index} for index, row in enumerate(rows)]

    def responses(self) -> list[dict]:
        return [
            {
                "requested_id": city_id,
                "fetched_at": fetched_at,
                "attempt": attempt,
                "received_at": fetched_at
                + timedelta(seconds=30 * self.random.randrange(30)),
                "elapsed_ms": self.maybe(self.random.randrange(15000)),
                "status": self.pick([200] * 8 + [304, 399, 400, 499, 500, 503, None]),
                "error_text": "timeout: https://provider.invalid/?appid=made-up-credential",
                "body": self.body(city_id, fetched_at),
            }
            for fetched_at in (_make_timestamp(28, 23.9), _make_timestamp(29, 3, 17))
            for city_id in CITY_IDS
            for attempt in range(1, 5)
            if self.random.random() < 0.8
        ]
