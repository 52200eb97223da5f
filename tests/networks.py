"""Synthetic monitoring data for tests, including the data quality issues found in real feeds."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from typing import Any
from hazecast.schemas import HOUR_COUNT_COLUMNS, MODEL_POLLUTANTS, POLLUTANTS
from tests.helpers import SCALE, category_of, day, hour


def _generate_reading(rng: random.Random, typical_value: float) -> float | None:
    """Return a random multiple of 0.25 (so sums are exact), or occasionally None, NaN or infinity."""
    return (
        rng.choice([None, math.nan, math.inf])
        if rng.random() < 0.1
        else rng.randint(-4, int(8 * typical_value)) / 4
    )


def generate_hourly_feed(rng: random.Random, n_rows: int) -> list[dict[str, Any]]:
    """Generate bursts of hourly readings with long gaps, duplicates and nulls, half from one station."""
    rows = []
    for reading_id in range(n_rows):
        start_hour = (
            rng.choice([0, 20, 735, 740, 750, 3000])
            if rng.random() < 0.95
            else rng.randrange(0, 4000, 500)
        )
        row = {
            "reading_id": reading_id,
            "received_at": hour(reading_id),
            "datetime": (
                None
                if rng.random() < 0.02
                else hour(start_hour + rng.randrange(24) / 2)
            ),
            "station": rng.choice(["A1", "A1", "A1", "a1", "B2", "C3"]),
            "city": rng.choice(["Newtown"] * 12 + ["NEWTOWN", None]),
            "state": rng.choice(["North"] * 20 + [None]),
            **{
                name: _generate_reading(rng, 3 if name == "co" else 60)
                for name in POLLUTANTS
            },
        }
        rows += [row] * rng.choice([1] * 9 + [2])
    rng.shuffle(rows)
    return rows


def station_day(station: str, date: dt.date, **values: Any) -> dict[str, Any]:
    """Build a station-day archive row whose defaults yield an AQI; ``values`` overrides the defaults."""
    defaults = {
        "city": "Newtown",
        "state": "North",
        "pm25": 45,
        "no2": 20,
        "so2": 20,
        **dict.fromkeys(HOUR_COUNT_COLUMNS, 24),
    }
    return {"station": station, "date": date, **defaults, **values}


def city_day(
    city: str, date: dt.date, aqi: float | None, **values: Any
) -> dict[str, Any]:
    label_fields = {"aqi": aqi, "aqi_bucket": None if aqi is None else category_of(aqi)}
    return {
        "city_id": f"{city}, North",
        "city": city,
        "state": "North",
        "date": date,
        **label_fields,
        **values,
    }


def generate_city_days(n_more: int = 0) -> list[dict[str, Any]]:
    """Generate autoregressive AQI series around the hold-out date for five cities plus ``n_more`` others.

    ``nh3`` is missing before the hold-out, ``so2`` is constant, and the training period has no monsoon.
    Some days are missing, unlabelled or have a misspelt label, and one city starts after the hold-out date.
    """
    rng, rows = random.Random(7), []
    cities = [
        ("Ash", 45, 0),
        ("Élan", 90, 0),
        ("Fen, Old", 170, 20),
        ("Zed", 300, 0),
        ("New", 120, 200),
    ]
    for city, base_aqi, start_offset in cities + [
        (f"Town {i}", rng.uniform(45, 300), 0) for i in range(n_more)
    ]:
        deviation = 0.0
        for day_offset in range(start_offset, 290):
            date = day(day_offset, dt.date(2021, 10, 1))
            deviation = 0.85 * deviation + rng.gauss(0, 0.15)
            aqi = base_aqi * math.exp(deviation)
            values = {
                name: None if rng.random() < 0.1 else aqi * rng.uniform(0.4, 0.6)
                for name in MODEL_POLLUTANTS
            }
            values |= {
                "so2": 0.1,
                "nh3": rng.random() if date >= dt.date(2022, 4, 1) else math.nan,
            }
            fault = rng.choice(
                [{}] * 200 + [{"aqi": math.nan}, {"aqi_bucket": "severe"}, None]
            )
            if fault is not None:
                rows.append(city_day(city, date, aqi, **values) | fault)
    rng.shuffle(rows)
    return rows


def generate_requests() -> list[dict[str, Any]]:
    """Generate requests for :func:`generate_city_days`, including a hot key, retries and unmatched keys."""
    request_keys = [
        ("Ash, North", day(day_offset, dt.date(2022, 5, 1)))
        for day_offset in [0] * 10 + list(range(30))
    ]
    request_keys += [
        ("ash, North", dt.date(2022, 5, 1)),
        ("Ash, North", dt.date(1999, 1, 1)),
    ]
    request_keys += [("Zed, North", None), (None, None)]
    requests = [
        {
            "request_id": request_id,
            "requested_at": hour(request_id),
            "city_id": city_id,
            "base_date": base_date,
        }
        for request_id, (city_id, base_date) in enumerate(request_keys)
    ]
    return requests + requests[::7]


def _generate_archive(rng: random.Random) -> list[dict[str, Any]]:
    locations = [("Newtown", "North")] * 2 + [
        ("Newtown", "South"),
        ("A, B", "C"),
        ("A", "B, C"),
        ("", ""),
        ("É", "North"),
    ]
    rows = []
    for station_index, (city, state) in enumerate(locations):
        for date in (
            day(i, dt.date(2017, 11, 1))
            for i in range(1050 if station_index < 6 else 1)
            if i % 300 < 280
        ):
            values = {
                name: _generate_reading(rng, 3 if name == "co" else 70)
                for name in POLLUTANTS
            }
            location = {
                "city": "Moved" if rng.random() < 0.01 else city,
                "state": state,
            }
            rows.append(
                station_day(
                    f"S{station_index}",
                    date,
                    **values | location | {"benzene": 0.1, "xylene": None},
                )
            )
    return rows


def _generate_prediction_log(rng: random.Random, n_runs: int) -> list[dict[str, Any]]:
    labels = [*SCALE.names, "Good", "Good", "severe", "", None]
    return [
        {
            "run_id": rng.randrange(1, n_runs + 1),
            "fold": rng.randrange(-1, 7),
            "city_id": "Ash",
            "date": day(0),
        }
        | {
            "actual_aqi": rng.choice([0.1, _generate_reading(rng, 100)]),
            "predicted_aqi": _generate_reading(rng, 300),
        }
        | {"actual_bucket": rng.choice(labels), "predicted_bucket": rng.choice(labels)}
        for _ in range(25 * n_runs)
    ]
