"""Serve forecasts for a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazecast import schemas
from hazecast.models.champions import Champions
from hazecast.models.serving import serve_requests
from hazecast.session import materialize
from hazecast.standard import CategoryScale
from hazecast.streaming.batches import AppendOnlyTable


class LiveForecastAnswers:
    """Maintains ``<folder>/answers``: one response per request, even if the request is late or duplicated."""

    changing = ()

    def __init__(
        self,
        folder: str,
        features: DataFrame,
        champions: Champions,
        scale: CategoryScale,
    ) -> None:
        self.features = features
        self.champions = champions
        self.scale = scale
        self.table = AppendOnlyTable(
            features.sparkSession, f"{folder}/answers", schemas.FORECAST_ANSWERS
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Retries reuse the request id, so an id range filter can use Parquet statistics to skip most earlier responses.
        min_id, max_id = batch_df.agg(F.min("request_id"), F.max("request_id")).first()
        answered_df = self.table.read(before_batch=batch_id).where(
            col("request_id").between(min_id, max_id)
        )
        pending_df = materialize(
            batch_df.distinct().join(answered_df, "request_id", "anti")
        )
        self.table.append(
            serve_requests(pending_df, self.features, self.champions, self.scale),
            batch_id,
        )
