"""Immutable definitions of air quality index (AQI) standards, including India's CPCB standard."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

MAX_AQI = 500.0

# A mean on a band boundary can exceed it by a floating-point error, depending on the order
# in which partitions were summed. This tolerance keeps results independent of partitioning.
EDGE_TOLERANCE = 1e-9

# Severity is a category's position on the scale: 0 is Good and 5 is Severe.
SEVERITIES = range(6)
POOR = 3
SEVERE = 5


class BreakpointBand(NamedTuple):
    """A concentration range and the index range it maps to."""

    conc_low: float
    conc_high: float
    index_low: float
    index_high: float


class Category(NamedTuple):
    """An AQI category with its inclusive upper bound, ``aqi_high``, and health advisory."""

    name: str
    aqi_high: float
    advisory: str


@dataclass(frozen=True)
class CategoryScale:
    """The six AQI categories in ascending order of severity."""

    categories: tuple[Category, ...]

    def __post_init__(self) -> None:
        if not len(self.categories) == len(set(self.names)) == len(SEVERITIES):
            raise ValueError(
                f"A scale needs {len(SEVERITIES)} different categories, got {self.names}."
            )
        missing_advisory = [
            category.name for category in self.categories if not category.advisory
        ]
        if missing_advisory:
            raise ValueError(
                f"Every category needs an advisory; there is none for {missing_advisory}."
            )

    @property
    def names(self) -> list[str]:
        return [category.name for category in self.categories]

    @property
    def advisories(self) -> list[str]:
        return [category.advisory for category in self.categories]

    @property
    def edges(self) -> list[float]:
        """The seven index values that bound the six categories."""
        return [0.0, *(float(category.aqi_high) for category in self.categories)]


@dataclass(frozen=True)
class AqiStandard:
    """Rules for converting pollutant concentrations to an AQI.

    The daily AQI is the maximum sub-index. It requires at least ``min_sub_indices`` sub-indices,
    including one for a pollutant in ``required_any``.
    """

    bands: Mapping[str, tuple[BreakpointBand, ...]]
    scale: CategoryScale
    min_sub_indices: int = 3
    required_any: tuple[str, ...] = ("pm25", "pm10")


# The National Air Quality Index of India's Central Pollution Control Board (CPCB): index ranges and
# their concentration ranges in ug/m3 (mg/m3 for co). The CPCB leaves the last range open-ended, so
# the conventional upper bounds are used here.
_CPCB_INDEX = ((0, 50), (51, 100), (101, 200), (201, 300), (301, 400), (401, 500))
_CPCB_CONCENTRATIONS = {
    "pm25": ((0, 30), (31, 60), (61, 90), (91, 120), (121, 250), (251, 380)),
    "pm10": ((0, 50), (51, 100), (101, 250), (251, 350), (351, 430), (431, 510)),
    "so2": ((0, 40), (41, 80), (81, 380), (381, 800), (801, 1600), (1601, 2620)),
    "no2": ((0, 40), (41, 80), (81, 180), (181, 280), (281, 400), (401, 520)),
    "nh3": ((0, 200), (201, 400), (401, 800), (801, 1200), (1201, 1800), (1801, 2400)),
    "co": ((0, 1.0), (1.1, 2.0), (2.1, 10), (10.1, 17), (17.1, 34), (34.1, 50)),
    "o3": ((0, 50), (51, 100), (101, 168), (169, 208), (209, 748), (749, 940)),
}

CPCB = AqiStandard(
    bands={
        pollutant: tuple(
            BreakpointBand(*conc, *index)
            for conc, index in zip(ranges, _CPCB_INDEX, strict=True)
        )
        for pollutant, ranges in _CPCB_CONCENTRATIONS.items()
    },
    scale=CategoryScale(
        (
            Category("Good", 50, "A good day to be outside."),
            Category(
                "Satisfactory",
                100,
                "Fine for most people; those with asthma should pace themselves.",
            ),
            Category(
                "Moderate",
                200,
                "People with heart or lung trouble should shorten their time outside.",
            ),
            Category(
                "Poor",
                300,
                "Everyone should cut down on hard work and sport in the open.",
            ),
            Category("Very Poor", 400, "Go out only when you must, and wear a mask."),
            Category(
                "Severe",
                500,
                "Dangerous even to the healthy: stay in and filter the air.",
            ),
        )
    ),
)
