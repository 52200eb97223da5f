"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of the uniform distribution and the maximum-likelihood
estimates of every order. The weights depend on the context bucket, defined by the length of the longest
observed context and its count on a log2 scale. They are learned by expectation-maximisation (EM)
on tuning documents, each of which is left out of the counts used to predict it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    pmod,
    xxhash64,
)

from hazecast.functions.hashing import GOLDEN_GAMMA
from hazecast.llm.frames import select_texts
from hazecast.llm.gram_counts import NgramBlock, NgramCounts
from hazecast.llm.words import HashedWords
from hazecast.session import cached

COUNT_LEVELS = 48


@dataclass(frozen=True)
class InterpolationSettings:
    """The n-gram ``order`` and the settings for fitting interpolation weights.

    One in every ``tuning_period`` training documents is sampled for tuning by a hash of its id. EM
    stops once the mean log-likelihood per token improves by less than ``tolerance``.
    """

    order: int = 3
    tuning_period: int = 10
    max_steps: int = 50
    tolerance: float = 1e-4


class LanguageModel:
    """An n-gram model fitted on the documents where ``training`` is true and used to score all ``docs``.

    Tokens are ASCII-lowercased words followed by one end marker, so a null or empty text has one token.
    All out-of-vocabulary words share one extra vocabulary entry; with no training text it is the
    only entry, and every score is 0. See :mod:`hazecast.llm.frames` for other edge cases.

    ``weights`` has one row per bucket, with one column for the uniform distribution and one per order.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        config: InterpolationSettings = InterpolationSettings(),
    ) -> None:
        docs = select_texts(docs, training=coalesce(training, lit(False)))
        is_tuning = col("training") & (
            pmod(xxhash64("doc_id"), lit(config.tuning_period)) == 0
        )
        self.counts = NgramCounts(docs.withColumn("tuning", is_tuning), config.order)
        with cached(self._deleted_estimates(config.order)) as events:
            self.weights = fit_interpolation_weights(
                events, 1 / (self.counts.n_types + 1), config
            )

    def scores(self) -> DataFrame:
        """Return each document's ``score`` (the log10 probability of its text) and per-token ``perplexity``.

        Also includes ``training``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` and
        ``base_score``, the log10 probability under a unigram baseline with add-0.5 smoothing.
        """
        weights = self.weights
        n_tokens = self.counts.n_tokens
        n_texts = self.counts.n_texts
        vocab_size = self.counts.n_types + 1

        def score_block(block: NgramBlock) -> dict:
            buckets, estimates = _estimate_probabilities(
                block.tokens, block.counts, n_tokens, n_texts
            )
            probs = sum(
                weights[:, n][buckets] * estimate
                for n, estimate in enumerate([1 / vocab_size, *estimates])
            )
            doc_starts = block.tokens.bounds[:-1]
            unigrams = block.counts[0]
            return {
                "doc_id": block.docs["doc_id"],
                "training": block.docs["training"],
                "n_tokens": block.tokens.sizes,
                "n_known": np.add.reduceat(np.sign(unigrams), doc_starts),
                "train_tokens": np.full(len(doc_starts), n_tokens),
                "base_score": np.add.reduceat(
                    np.log10((unigrams + 0.5) / (n_tokens + 0.5 * vocab_size)),
                    doc_starts,
                ),
                "score": np.add.reduceat(np.log10(probs), doc_starts),
            }

        counts_ddl = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long"
        scored = self.counts.map_blocks(
            score_block, f"{counts_ddl}, base_score double, score double"
        )
        return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))

    def _deleted_estimates(self, order: int) -> DataFrame:
        """Return each tuning token's ``bucket`` and leave-one-document-out estimates ``p1``, ``p2``, etc."""
        n_tokens = self.counts.n_tokens
        n_texts = self.counts.n_texts

        def estimate_leave_one_out(block: NgramBlock) -> dict:
            tokens, counts = block.tokens, []
            for ngrams, totals in zip(block.grams, block.counts, strict=True):
                doc_ngram_keys = ngrams + tokens.owners.view(np.uint64) * GOLDEN_GAMMA
                _, inverse, in_doc_counts = np.unique(
                    doc_ngram_keys, return_inverse=True, return_counts=True
                )
                counts.append(totals - in_doc_counts[inverse])
            buckets, estimates = _estimate_probabilities(
                tokens, counts, n_tokens - tokens.sizes[tokens.owners], n_texts - 1
            )
            columns = {
                f"p{n}": estimate.astype(np.float32)
                for n, estimate in enumerate(estimates, 1)
            }
            return {"bucket": buckets.astype(np.int32), **columns}

        schema = ", ".join(
            ["bucket int", *(f"p{n} float" for n in range(1, order + 1))]
        )
        return self.counts.map_blocks(estimate_leave_one_out, schema, only_tuning=True)


def fit_interpolation_weights(
    events: DataFrame, uniform_prob: float, config: InterpolationSettings
) -> np.ndarray:
    """Fit the weights by expectation-maximisation, with one aggregation over the held-out ``events`` per iteration.

    Each order observed in a bucket gets a pseudocount of one, so its weight never reaches 0 and a
    bucket with no events weights its orders equally.
    """
    orders = np.arange(config.order + 1)
    prior = (orders <= np.repeat(orders, COUNT_LEVELS)[:, None]).astype(float)
    weights, log_lik = prior / prior.sum(axis=1, keepdims=True), -math.inf
    events = events.withColumn("p0", lit(uniform_prob))
    for _ in range(config.max_steps):
        weight_literals = (
            ", ".join(f"{weight:.17e}D" for weight in column) for column in weights.T
        )
        terms = (
            f"array({literals})[bucket] * p{n} AS p{n}"
            for n, literals in enumerate(weight_literals)
        )
        weighted = events.selectExpr("bucket", *terms).withColumn(
            "chance", expr(" + ".join(f"p{n}" for n in orders))
        )
        responsibilities = array(*(F.sum(col(f"p{n}") / col("chance")) for n in orders))
        stats = (
            weighted.groupBy("bucket")
            .agg(responsibilities, F.sum(log("chance")), count("*"))
            .collect()
        )
        expected_counts = prior.copy()
        for bucket, bucket_counts, _, _ in stats:
            expected_counts[bucket] += bucket_counts
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_lik = log_lik
        log_lik = sum(row[2] for row in stats) / max(1, sum(row[3] for row in stats))
        if log_lik - prev_log_lik < config.tolerance:
            break
    return weights


def _estimate_probabilities(
    tokens: HashedWords,
    counts: list[np.ndarray],
    n_tokens: int | np.ndarray,
    n_texts: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate per order (0 for unseen contexts)."""
    context_counts = np.broadcast_to(n_tokens, counts[0].shape)
    n_orders = np.zeros(len(context_counts), np.int64)
    longest_context_counts = np.zeros(len(context_counts))
    estimates = []
    for ngram_counts in counts:
        n_orders += context_counts > 0
        longest_context_counts = np.where(
            context_counts > 0, context_counts, longest_context_counts
        )
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        # Only the end marker has no successor, so a context's count equals that of the n-gram one token earlier.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[tokens.bounds[:-1]] = n_texts
    return (
        n_orders * COUNT_LEVELS
        + np.minimum(np.frexp(longest_context_counts)[1], COUNT_LEVELS - 1),
        estimates,
    )
