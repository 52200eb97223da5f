"""Document quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of those
vectors. The total interaction equals half the difference between the squared sum and the sum of squares,
so scoring a document is linear in its number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    stddev_pop,
    struct,
    xxhash64,
    zeroifnull,
)

from hazecast.llm import text_features
from hazecast.llm.arrays import flatten_list_array, offsets_to_parent_indices
from hazecast.llm.frames import (
    checkpointed,
    map_text_slices,
    deduplicate_by_id,
    select_texts,
    exclude_doc_ids,
)
from hazecast.llm.text_features import STATISTICS
from hazecast.sources import files

QUALITY_THRESHOLD = 0.7

_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class QualitySettings:
    """Feature configuration and hyperparameters for the quality model.

    ``metadata`` lists SQL expressions over the documents whose values are hashed as categorical features,
    with null as its own category. Training uses up to ``max_rows`` labelled documents, sampled by lowest id
    hash and split into shards of about ``shard_rows``. In each of ``n_passes`` passes, every shard runs
    Adagrad in its own task and the resulting parameters are averaged.
    """

    metadata: tuple[str, ...] = ()
    n_slots: int = 2**14
    rank: int = 8
    max_rows: int = 50_000
    shard_rows: int = 4096
    n_passes: int = 5
    steps_per_pass: int = 64
    learning_rate: float = 0.1
    penalty: float = 3e-3
    seed: int = 42


@dataclass(frozen=True)
class SparseFeatures:
    """Non-zero features of a document batch in coordinate (COO) format: document index, feature index and value."""

    n_docs: int
    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def total(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, weights, self.n_docs)


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine that scores document quality.

    ``parameters`` has one column per feature: the linear weight in row 0, followed by the latent vector.
    Columns are ordered as hashed features, statistics (standardised with ``centres`` and ``scales``), and
    a constant feature whose weight is the bias.
    """

    settings: QualitySettings
    centres: np.ndarray
    scales: np.ndarray
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityModel:
        """Train on ``labels``, which has the columns ``doc_id`` and ``quality`` (1 for good, 0 for bad).

        Other label values and labels without a matching document are ignored. A document with conflicting
        labels counts as good. With no labels, every document scores 0.75 and passes the default threshold.
        The result is independent of input order and partitioning.
        """
        examples = _build_training_examples(docs, labels, settings)
        stat_columns = [col("statistics")[index] for index in range(len(STATISTICS))]
        stat_aggs = (
            array(*(zeroifnull(agg_fn(column)) for column in stat_columns))
            for agg_fn in (avg, stddev_pop)
        )
        n_docs, n_good, means, stddevs = examples.agg(
            count("*"), count_if("good"), *stat_aggs
        ).first()

        parameters = np.zeros(
            (1 + settings.rank, settings.n_slots + len(STATISTICS) + 1)
        )
        parameters[0, -1] = math.log((n_good + 3) / (n_docs - n_good + 1))
        model = cls(settings, np.array(means), np.maximum(stddevs, 0.01), parameters)
        if n_docs == 0:
            return model
        parameters[1:] = np.random.default_rng(settings.seed).normal(
            0, 0.01, parameters[1:].shape
        )

        shard_key = pmod("ticket", lit(math.ceil(n_docs / settings.shard_rows))).alias(
            "shard"
        )
        shards = checkpointed(
            examples.groupBy(shard_key).agg(
                sort_array(collect_list(struct("*"))).alias("rows")
            )
        )
        for pass_index in range(settings.n_passes):
            # The collect is bounded: at most max_rows / shard_rows results, each the size of the model.
            results = sorted(
                shards.mapInArrow(
                    partial(model._improve, pass_index), "shard long, result binary"
                ).collect()
            )
            mean_parameters = np.mean(
                [np.frombuffer(result) for _, result in results], axis=0
            )
            model = replace(model, parameters=mean_parameters.reshape(parameters.shape))
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score``, the predicted probability that it is good.

        The score depends only on the text and metadata. A null or empty text is scored as having no words.
        See :mod:`hazecast.llm.frames` for other edge cases.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            margins, _ = self.margins(
                self.entries(pa.record_batch(_extract_features(batch, self.settings)))
            )
            return {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}

        return map_text_slices(
            select_texts(docs, metadata=_hash_metadata(self.settings)),
            score_batch,
            "doc_id long, score double",
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score at least ``threshold``, preserving all columns."""
        return exclude_doc_ids(docs, self.score(docs).where(col("score") < threshold))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        arrays = {
            name: getattr(self, name).tolist()
            for name in ("centres", "scales", "parameters")
        }
        files.write_json(
            spark, path, {"settings": asdict(self.settings), "arrays": arrays}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        if (payload := files.read_json(spark, path)) is None:
            raise FileNotFoundError(f"There is no quality model at {path}.")
        settings = QualitySettings(
            **payload["settings"] | {"metadata": tuple(payload["settings"]["metadata"])}
        )
        return cls(
            settings,
            **{name: np.array(values) for name, values in payload["arrays"].items()},
        )

    def entries(self, batch: pa.RecordBatch) -> SparseFeatures:
        """Build the sparse feature matrix from a batch of extracted feature columns."""
        (word_slots, word_offsets), (metadata_slots, metadata_offsets) = (
            flatten_list_array(batch["slots"]),
            flatten_list_array(batch["metadata"]),
        )
        z_scores = (
            flatten_list_array(batch["statistics"])[0].reshape(len(batch), -1)
            - self.centres
        ) / self.scales
        dense = np.column_stack(
            [z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) / 2, np.ones(len(batch))]
        )
        dense_doc_indices, dense_feature_indices = np.indices(dense.shape).reshape(
            2, -1
        )
        return SparseFeatures(
            len(batch),
            np.concatenate(
                [
                    offsets_to_parent_indices(word_offsets),
                    offsets_to_parent_indices(metadata_offsets),
                    dense_doc_indices,
                ]
            ),
            np.concatenate(
                [
                    word_slots,
                    metadata_slots,
                    self.settings.n_slots + dense_feature_indices,
                ]
            ),
            np.concatenate(
                [
                    flatten_list_array(batch["values"])[0],
                    np.ones(len(metadata_slots)),
                    dense.ravel(),
                ]
            ),
        )

    def margins(self, entries: SparseFeatures) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each document's log-odds of being good and its weighted sum for each latent factor."""
        linear_terms = entries.total(
            self.parameters[0][entries.features] * entries.values
        )
        factor_sums = []
        for factor in self.parameters[1:]:
            factor_sums.append(entries.total(factor[entries.features] * entries.values))
        sum_of_squares = entries.total(
            np.square(self.parameters[1:]).sum(axis=0)[entries.features]
            * entries.values**2
        )
        return (
            linear_terms + (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2,
            factor_sums,
        )

    def _gradient(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute the gradient of the batch's mean log-loss plus the L2 penalty. The bias is not regularised."""
        entries = self.entries(batch)
        n_features = self.parameters.shape[1]
        margins, factor_sums = self.margins(entries)
        weighted_errors = (
            (_sigmoid(margins) - np.asarray(batch["good"])) / len(batch)
        )[entries.owners] * entries.values
        gradient_terms = [
            weighted_errors,
            *(
                weighted_errors * factor_sum[entries.owners]
                for factor_sum in factor_sums
            ),
        ]
        gradient = np.array(
            [np.bincount(entries.features, term, n_features) for term in gradient_terms]
        )
        gradient[1:] -= self.parameters[1:] * np.bincount(
            entries.features, weighted_errors * entries.values, n_features
        )
        gradient += self.settings.penalty * self.parameters
        gradient[0, -1] -= self.settings.penalty * self.parameters[0, -1]
        return gradient

    def _improve(
        self, number: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run Adagrad pass ``number`` on each shard and yield the updated parameters. Small shards are oversampled."""
        settings = self.settings
        for batch in batches:
            for shard_id, examples in zip(
                batch["shard"].to_pylist(), batch["rows"], strict=True
            ):
                examples = pa.RecordBatch.from_struct_array(examples.values)
                permutation = np.random.default_rng(
                    [settings.seed, number]
                ).permutation(max(len(examples), settings.shard_rows))
                parameters = self.parameters.copy()
                squared_gradient_sum = np.full(self.parameters.shape, 1e-3)
                model = replace(self, parameters=parameters)
                for minibatch_indices in np.array_split(
                    permutation % len(examples), settings.steps_per_pass
                ):
                    gradient = model._gradient(examples.take(minibatch_indices))
                    squared_gradient_sum += gradient**2
                    parameters -= (
                        settings.learning_rate
                        / (1 + number)
                        * gradient
                        / np.sqrt(squared_gradient_sum)
                    )
                yield pa.record_batch(
                    {"shard": [shard_id], "result": [parameters.tobytes()]}
                )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _hash_metadata(settings: QualitySettings) -> Column:
    slots = (
        pmod(xxhash64(lit(expr), F.expr(expr)), lit(settings.n_slots))
        for expr in settings.metadata
    )
    return array(*slots).cast("array<int>")


def _extract_features(batch: pa.RecordBatch, settings: QualitySettings) -> dict:
    return {
        **text_features.describe(batch["text"], settings.n_slots),
        "metadata": batch["metadata"],
    }


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Sample labelled documents and return their features, id hash (``ticket``) and label (``good``)."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        return {
            "ticket": batch["ticket"],
            "good": batch["good"],
            **_extract_features(batch, settings),
        }

    docs = select_texts(docs, metadata=_hash_metadata(settings))
    labels = labels.where("quality IN (0, 1)").selectExpr(
        "bigint(doc_id)", "quality = 1 AS good"
    )
    labels = (
        deduplicate_by_id(labels, content="good")
        .join(docs, "doc_id", "semi")
        .withColumn("ticket", xxhash64("doc_id"))
    )
    # The sample has at most max_rows small rows, so it is safe to broadcast.
    sampled_labels = broadcast(labels.orderBy("ticket").limit(settings.max_rows))
    schema = f"ticket long, good boolean, {text_features.FEATURES_SCHEMA}, metadata array<int>"
    return checkpointed(
        map_text_slices(docs.join(sampled_labels, "doc_id"), featurize_batch, schema)
    )
