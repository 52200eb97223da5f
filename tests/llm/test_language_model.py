import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hazecast.llm.language_model import (
    COUNT_LEVELS,
    InterpolationSettings,
    LanguageModel,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
    split_words,
)


def extract_trigrams(text):
    tokens = (
        ["<begin> "] * 2
        + [word.encode().lower() for word in split_words(text)]
        + ["<end> "]
    )
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(corpus):
    """Return the n-gram counts and context counts for a corpus."""
    ngrams = [
        ngram[start:]
        for text in corpus
        for ngram in extract_trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def compute_ngram_event(ngram, counts, context_counts, uniform_prob):
    suffixes = [ngram[start:] for start in (2, 1, 0) if context_counts[ngram[start:-1]]]
    estimates = [
        uniform_prob,
        *(counts[suffix] / context_counts[suffix[:-1]] for suffix in suffixes),
        0,
        0,
        0,
    ][:4]
    return len(suffixes) * COUNT_LEVELS + (
        context_counts[suffixes[-1][:-1]].bit_length() if suffixes else 0
    ), np.array(estimates)


def assert_scores_equal_brute_force(model, corpus, train_ids):
    counts, context_counts = count_ngrams(corpus[doc_id] for doc_id in train_ids)
    vocab_size = sum(len(ngram) == 1 for ngram in counts) + 1
    rows = model.scores().collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        ngrams = extract_trigrams(corpus[row.doc_id])
        events = (
            compute_ngram_event(ngram, counts, context_counts, 1 / vocab_size)
            for ngram in ngrams
        )
        unigram_score = sum(
            math.log10(
                (counts[ngram[2:]] + 0.5) / (context_counts[()] + 0.5 * vocab_size)
            )
            for ngram in ngrams
        )
        assert row[1:5] == (
            row.doc_id in train_ids,
            len(ngrams),
            sum(ngram[2:] in counts for ngram in ngrams),
            context_counts[()],
        )
        assert row.base_score == pytest.approx(unigram_score)
        assert row.score == pytest.approx(
            sum(math.log10(model.weights[bucket] @ p) for bucket, p in events)
        )


def phrases(seed):
    """Generate text from a synthetic language of twelve fixed phrases."""
    rng = random.Random(seed)
    return " ".join(
        generate_text(rng.randrange(12), 6, vocabulary=30) for _ in range(8)
    )


def test_weights_and_scores_match_brute_force(spark):
    corpus = {
        doc_id: f"{phrases(doc_id)} {generate_text(doc_id, 3)}" for doc_id in range(30)
    } | {30: "Ha " * 300}
    settings = InterpolationSettings(tuning_period=1, max_steps=4, tolerance=-math.inf)
    train_ids = range(5, 31)
    model = LanguageModel(documents(spark, corpus), col("doc_id") >= 5, settings)
    assert_scores_equal_brute_force(model, corpus, train_ids)

    uniform_prob, events = 1 / (model.counts.n_types + 1), []
    for doc_id in train_ids:
        leave_one_out_counts = count_ngrams(
            corpus[other_id] for other_id in train_ids if other_id != doc_id
        )
        events += [
            compute_ngram_event(ngram, *leave_one_out_counts, uniform_prob)
            for ngram in extract_trigrams(corpus[doc_id])
        ]
    prior = np.array(
        [
            [order <= bucket // COUNT_LEVELS for order in range(4)]
            for bucket in range(4 * COUNT_LEVELS)
        ]
    )
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(4):
        expected_counts = prior.astype(float)
        for bucket, estimates in events:
            expected_counts[bucket] += (
                weights[bucket] * estimates / (weights[bucket] @ estimates)
            )
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    assert model.weights == pytest.approx(weights, abs=1e-6)

    counts, context_counts = count_ngrams(corpus[doc_id] for doc_id in train_ids)
    vocabulary = [ngram for ngram in counts if len(ngram) == 1] + [("unseen",)]
    for context in (
        extract_trigrams(corpus[7])[0][:2],
        extract_trigrams(corpus[7])[4][:2],
        ("unseen", b"ha"),
        ("unseen", "unseen"),
    ):
        events = (
            compute_ngram_event(context + word, counts, context_counts, uniform_prob)
            for word in vocabulary
        )
        assert sum(
            model.weights[bucket] @ estimates for bucket, estimates in events
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_than_unigram_baseline_and_shuffled_text(spark):
    words = phrases("new").split()
    corpus = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        *map(phrases, range(100)),
    ]
    fluent, shuffled = (
        LanguageModel(documents(spark, corpus), col("doc_id") > 1)
        .scores()
        .orderBy("doc_id")
        .take(2)
    )
    assert (
        fluent.score > fluent.base_score / 2
        and fluent.perplexity < shuffled.perplexity / 10
    )


def test_handles_edge_case_rows(spark):
    model = LanguageModel(
        create_edge_case_documents(spark),
        when(col("doc_id") < 6, True),
        InterpolationSettings(max_steps=2),
    )
    assert_scores_equal_brute_force(
        model, EDGE_CASE_TEXTS, [doc_id for doc_id in EDGE_CASE_TEXTS if doc_id < 6]
    )


@pytest.mark.parametrize("corpus", [[], ["never seen"]])
def test_handles_empty_training_set(spark, corpus):
    rows = (
        LanguageModel(
            documents(spark, corpus), lit(False), InterpolationSettings(order=2)
        )
        .scores()
        .collect()
    )
    assert [(row.n_known, row.base_score, row.score) for row in rows] == [
        (0, 0, 0)
    ] * len(corpus)
