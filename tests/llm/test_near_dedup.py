import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from hazecast.llm.near_dedup import (
    WeightedShingles,
    NearDedupRules,
    drop_near_duplicates,
    near_duplicate_classes,
)
from hazecast.llm.words import HashedWords
from tests.helpers import collect_as_dict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    create_edge_case_documents,
    generate_text,
    find_connected_components,
    split_words,
)


def bag(text, n=5):
    words = split_words(text.lower())
    return Counter(
        tuple(words[start : start + n]) for start in range(max(1, len(words) - n + 1))
    )


def probability_jaccard(x, y):
    if max((*x.values(), *y.values())) == 1:
        return len(x.keys() & y.keys()) / len(x.keys() | y.keys())
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def brute_force_duplicate_classes(corpus):
    shingle_counts = list(map(bag, corpus))
    pairs = combinations(range(len(shingle_counts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-12
    ]
    return {
        doc_id: (root, doc_id == root)
        for doc_id, root in find_connected_components(
            range(len(shingle_counts)), edges
        ).items()
    }


@pytest.mark.parametrize("seed", range(4))
def test_signatures_estimate_probability_jaccard_similarity(seed):
    texts = [
        generate_text(f"{seed}{i}", 10 + 50 * seed, vocabulary=12) + " s" * 15 * i
        for i in (0, 1)
    ]
    shingles = WeightedShingles.of(HashedWords.of(pa.array(texts)), 1)
    expected = probability_jaccard(*(bag(text, 1) for text in texts))
    signature_a, signature_b = shingles.signatures(8192)
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.similarity_bounds()[0, 1] >= expected - 1e-12
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_documents_in_batch():
    single_signatures = WeightedShingles.of(
        HashedWords.of(pa.array([generate_text(1, 300)])), 5
    ).signatures(125)
    batch_signatures = WeightedShingles.of(
        HashedWords.of(
            pa.array(["short", generate_text(1, 300), generate_text(2, 900)])
        ),
        5,
    ).signatures(125)
    assert (single_signatures[0] == batch_signatures[1]).all()


def test_applies_exact_threshold_to_weighted_similarity(spark):
    base_text = generate_text("base", 44)
    repeated_text = " ".join([generate_text("chorus", 6)] * 60)
    corpus = [
        base_text,
        f"{base_text} {generate_text('a', 10)}",
        f"{generate_text('b', 11)} {base_text}",
        base_text.upper().replace(" ", "\n "),
        f"{repeated_text} {generate_text('c', 20)}",
        f"{repeated_text} {generate_text('d', 20)}",
    ]
    actual = collect_as_dict(near_duplicate_classes(documents(spark, corpus)))
    assert [actual[doc_id][0] for doc_id in range(6)] == [0, 0, 2, 0, 4, 4]


def test_skewed_buckets_do_not_miss_duplicates(spark, as_if_large):
    rng = random.Random(3)
    base_text = generate_text("crowd", 120)
    boilerplate = generate_text("boilerplate", 70)
    corpus = [
        replace_words(
            base_text, *rng.sample(range(120), rng.randint(1, 6)), mark=f"x{n}"
        )
        for n in range(60)
    ]
    corpus += [
        f"{boilerplate} {generate_text(n // 2, 30)} {'end' * (n % 2)}"
        for n in range(40)
    ]
    corpus += [f"{boilerplate} {generate_text(n, 30)}" for n in range(100, 120)]
    corpus += [
        replace_words(generate_text("chain", 100), *range(0, 10 * n, 10))
        for n in range(10)
    ] + [corpus[0]] * 60
    rng.shuffle(corpus)
    as_if_large(1000, broadcast=False)
    classes_df = near_duplicate_classes(
        documents(spark, corpus), NearDedupRules(block_docs=4, block_words=4096)
    )
    assert collect_as_dict(classes_df) == brute_force_duplicate_classes(corpus)


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(
        spark, {10: replace_words(EDGE_CASE_TEXTS[4], 29_999)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -7,
        1,
        4,
        5,
        6,
        9,
        2**62,
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
