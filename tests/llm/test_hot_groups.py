"""Tests that hot keys holding a third of all rows are salted without changing the results."""

import numpy as np
import pytest

from hazecast.llm.components import connected_components
from hazecast.llm.credentials import find_secrets
from hazecast.llm.embedding_dedup import embedding_components
from hazecast.llm.near_dedup import NearDedupRules, near_duplicate_classes
from hazecast.operators.skew import HotKeys
from tests.helpers import collect_as_dict, create_dataframe
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, replace_words, generate_text


@pytest.fixture
def salted(as_if_large, monkeypatch):
    """Treat keys with more than five rows as hot, and record the columns of every salted DataFrame."""
    as_if_large(group_rows=5)
    column_sets = []
    original_scatter = HotKeys.scatter

    def scatter_spy(self, rows, *args, **kwargs):
        column_sets.append(set(rows.columns))
        return original_scatter(self, rows, *args, **kwargs)

    monkeypatch.setattr(HotKeys, "scatter", scatter_spy)
    return column_sets


def test_salts_hub_node(spark, salted):
    edges = [(0, 1), (1, 2), *((2, leaf) for leaf in range(3, 40)), (50, 51)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]
    assert salted


def test_salts_hub_node_with_max_id(spark, salted):
    edges_df = spark.createDataFrame(
        [(99, leaf) for leaf in range(40)], "a long, b long"
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in (*range(1, 40), 99)
    ]
    assert {"high", "low", "moved", "id"} in salted


def test_salts_digest_bucket_and_leader_keys(spark, salted):
    near_duplicates = [
        replace_words(generate_text("near", 300), position) for position in range(30)
    ]
    corpus = [
        *[generate_text("exact", 50)] * 30,
        *near_duplicates,
        *(generate_text(seed, 50) for seed in range(30)),
    ]
    classes_df = near_duplicate_classes(
        documents(spark, corpus), NearDedupRules(block_docs=3)
    ).drop("kept")
    assert sorted(classes_df.collect()) == list(
        enumerate([*[0] * 30, *[30] * 30, *range(60, 90)])
    )
    assert {"digest", "bucket", "leader"} <= set().union(*salted)


def test_salts_frequent_secret_value(spark, salted):
    # These credentials are fake.
    values = [
        "qw8er7ty6u" if doc_id < 20 else f"zx9cv8bn{doc_id}" for doc_id in range(60)
    ]
    rows = [
        {"doc_id": doc_id, "text": f"token={value}", "source": f"owner{doc_id}/tool"}
        for doc_id, value in enumerate(values)
    ]
    secrets_df = find_secrets(create_dataframe(spark, rows, DOCUMENTS_SCHEMA)).select(
        "doc_id", "verdict", "n_owners"
    )
    assert sorted(secrets_df.collect()) == [
        (doc_id, "example", 20) if doc_id < 20 else (doc_id, "live", 1)
        for doc_id in range(60)
    ]
    assert salted


def test_salts_duplicate_and_null_vectors(spark, salted):
    # 0.0 and -0.0 count as the same value.
    duplicates = [[1.0, (-1) ** vec_id * 0.0, *[0.0] * 19] for vec_id in range(20)]
    vectors = [*duplicates, *[None] * 20, *np.eye(21)[1:].tolist()]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    components_df = embedding_components(embeddings_df).drop("kept")
    assert components_df.count() == 60 and collect_as_dict(components_df) == {
        vec_id: (19, 0) if vec_id < 20 else (0, vec_id) for vec_id in range(60)
    }
    assert {"vec_id", "embedding"} in salted
