"""Run a job on a folder of tables: JOB DATA_DIR [options]."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.serving import NoFeaturesError
from hazecast.operators.quality import DataQualityError
from hazecast.plans import (
    backtests,
    cities,
    exploration,
    features,
    forecasts,
    holdout,
    monitoring,
    rebuild,
    revisions,
    stations,
    streams,
    study,
    tuning,
)
from hazecast.schemas import SchemaError
from hazecast.session import build_session
from hazecast.settings import DEFAULTS, Settings, SettingsError
from hazecast.sources.sinks import write_table

Job = Callable[..., DataFrame]

_DATA_JOB_MODULES = (
    stations,
    cities,
    features,
    revisions,
    streams,
    monitoring,
    exploration,
)
_MODEL_JOB_MODULES = (holdout, tuning, backtests, forecasts, rebuild, study)
_INPUT_ERRORS = (
    DataQualityError,
    SchemaError,
    SettingsError,
    NoFeaturesError,
    FileNotFoundError,
    FileExistsError,
)

# argparse keyword arguments for each job parameter.
_OPTIONS: dict[str, dict[str, Any]] = {
    "output": {
        "help": "where the job stores its tables or models; by default a fresh folder in shared storage"
    },
    "stations_dir": {"help": "folder with one CSV file per station"},
    "registry_csv": {"help": "CSV file that lists the stations"},
    "cities": {"nargs": "*", "help": "load only the stations of these cities"},
    "scored_path": {"help": "a stored table of scored station-days"},
    "split_dir": {"help": "folder with the stored tables train and test"},
    "compact": {
        "action": "store_true",
        "help": "also fold all changes so far into the stored tables",
    },
    "strict": {"action": "store_true", "help": "fail if any check is violated"},
    "models": {"help": "the output of an earlier fit_champions"},
    "city_id": {"help": "'<city>, <state>'"},
    "base_date": {
        "type": dt.date.fromisoformat,
        "help": "the day to forecast from, as YYYY-MM-DD",
    },
    "interval": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "n_settings": {"type": int, "help": "how many random settings to try"},
}
# Jobs that accept ``settings`` get one CLI option per setting.
_SETTINGS: dict[str, dict[str, Any]] = {
    "start_year": {"type": int, "help": "the first year of the city series"},
    "min_days": {"type": int, "help": "the days with an AQI that a city needs"},
    "fill_days": {
        "type": int,
        "help": "for how many days a missing pollutant is carried forward",
    },
    "cutoff": {"type": dt.date.fromisoformat, "help": "the first day of the hold-out"},
    "n_folds": {"type": int, "help": "the number of cross-validation folds"},
    "features_path": {"help": "a stored feature table to use in place of city_days"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = (*_DATA_JOB_MODULES, *_MODEL_JOB_MODULES)
) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    for name, default in asdict(DEFAULTS).items():
        option = _SETTINGS[name] | {
            "help": f"{_SETTINGS[name]['help']} (default: {default})"
        }
        group.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **option
        )


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hazecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables, each as <name>.parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "settings":
                _add_settings_arguments(subparser)
                continue
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS.get(parameter.name, {}),
            )
        subparser.add_argument(
            "--result", help="also store the returned rows here, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many of the returned rows to print",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Mapping[str, Job] | None = None,
) -> int:
    """Run one of the ``offered`` jobs. On invalid input, print a message instead of a stack trace and return 1."""
    offered = offered or discover_jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job = offered[options.pop("job")]
    result_path = options.pop("result")
    n_rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    try:
        if overrides := {
            name: options.pop(name) for name in _SETTINGS if name in options
        }:
            options["settings"] = Settings(**overrides)
        result_df = job(spark or build_session(), **options)
        if result_path:
            result_df = write_table(result_df, result_path)
    except _INPUT_ERRORS as error:
        print(f"hazecast: {error}", file=sys.stderr)
        return 1
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=40)
    return 0
