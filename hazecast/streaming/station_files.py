"""Build station-days from station files in a landing directory. Each file must arrive complete and only once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazecast import schemas
from hazecast.operators import quality
from hazecast.operators.ingest import listed_stations, load_readings
from hazecast.operators.rollup import roll_up_days
from hazecast.operators.scoring import with_aqi
from hazecast.session import cached, materialize
from hazecast.sources.station_files import number_lines
from hazecast.standard import AqiStandard
from hazecast.streaming.batches import AppendOnlyTable


class LandedStationDays:
    """Maintains ``<folder>/station_days``: each file's daily rollups with AQI. Files that fail to load are skipped."""

    changing = ()

    def __init__(
        self, folder: str, registry_df: DataFrame, standard: AqiStandard
    ) -> None:
        self.stations = materialize(listed_stations(registry_df).dropna(subset="state"))
        self.standard = standard
        self.table = AppendOnlyTable(
            registry_df.sparkSession,
            f"{folder}/station_days",
            schemas.SCORED_STATION_DAYS,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(load_readings(number_lines(batch_df), self.stations)) as readings_df,
            cached(with_aqi(roll_up_days(readings_df), self.standard)) as days_df,
        ):
            quality.raise_on_violations(
                quality.check_scored_days(days_df),
                f"station-days of batch {batch_id}",
                allow_empty=True,
            )
            self.table.append(days_df, batch_id)
