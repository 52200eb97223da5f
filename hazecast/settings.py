"""Study configuration shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hazecast.operators.cleaning import DEFAULT_RULES, CleaningRules
from hazecast.operators.splits import HOLDOUT_START, N_FOLDS
from hazecast.sources import files


class SettingsError(ValueError):
    """Raised when settings are invalid or conflict with those used to build existing tables."""


@dataclass(frozen=True)
class Settings:
    """Settings for selecting and splitting the modelling data. Jobs ignore the settings they don't use.

    City series start in ``start_year`` and require ``min_days`` days with an AQI. Missing pollutant values are
    forward-filled for up to ``fill_days`` days. The holdout starts on ``cutoff``, and earlier rows are split into
    ``n_folds`` folds. If ``features_path`` is set, features are read from it instead of derived from ``city_days``.
    """

    start_year: int = DEFAULT_RULES.first_date.year
    min_days: int = DEFAULT_RULES.min_days
    fill_days: int = DEFAULT_RULES.fill_days
    cutoff: dt.date = HOLDOUT_START
    n_folds: int = N_FOLDS
    features_path: str | None = None

    def __post_init__(self) -> None:
        if self.n_folds < 1 or min(self.min_days, self.fill_days) < 0:
            raise SettingsError(
                "There must be a fold, and numbers of days can't be negative."
            )

    @property
    def cleaning(self) -> CleaningRules:
        return CleaningRules(
            dt.date(self.start_year, 1, 1), self.min_days, self.fill_days
        )

    def pin_cleaning(self, spark: SparkSession, folder: str) -> CleaningRules:
        """Return the cleaning rules for the tables in ``folder``, saving them there on the first run.

        Later runs recompute only some cities or days, so different rules are rejected to keep the tables consistent.
        """
        requested = {
            name: getattr(self, name)
            for name in ("start_year", "min_days", "fill_days")
        }
        if (pinned := files.read_json(spark, f"{folder}/cleaning.json")) is None:
            files.write_json(spark, f"{folder}/cleaning.json", requested)
        elif pinned != requested:
            raise SettingsError(
                f"The tables in {folder} were built with {pinned}. Other settings need a new folder."
            )
        return self.cleaning


DEFAULTS = Settings()
