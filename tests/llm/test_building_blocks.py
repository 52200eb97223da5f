"""Tests for word hashing, input cleaning, connected components and tiling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.components import connected_components
from hazecast.llm.frames import (
    checkpointed,
    deduplicate_by_id,
    slice_batches,
    select_texts,
)
from hazecast.llm.tiles import assign_tiles
from hazecast.llm.words import HashedWords, normalize_text
from tests.helpers import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    find_connected_components,
    split_words,
)

TEXT_FRAGMENTS = st.sampled_from(["a", "b", "é", "\x00", "abcdefgh", " ", "\n", " "])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(batch):
    words = HashedWords.of(pa.array(["cut off", *batch], pa.string())[1:])
    expected = [word for text in batch for word in split_words(text)]
    assert words.sizes.tolist() == [len(split_words(text)) for text in batch]
    assert (
        len(set(zip(expected, words.hashes.tolist(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_ngrams_are_order_sensitive_and_do_not_span_documents():
    words = HashedWords.of(pa.array(["a b a", "b", "a b"]))
    first, second, third = words.grams(2)[words.starts_gram(2)]
    assert first == third != second


def test_normalize_text_lowercases_and_strips_punctuation():
    assert normalize_text(pa.array(["ÉTÉ—It’s 4,5!"]))[0].as_py().split() == [
        "été",
        "it",
        "s",
        "4",
        "5",
    ]


def test_slice_batches_preserves_all_rows_and_keeps_oversized_rows_intact():
    batch = pa.record_batch({"text": ["", "", "x" * 50, "abc", "defg", "h", ""]})
    chunks = [chunk["text"].to_pylist() for chunk in slice_batches(iter([batch]), 6)]
    assert chunks == [["", "", "x" * 50], ["abc", "defg"], ["h", ""]]


def test_input_cleaning_handles_duplicates_and_nulls(spark):
    docs_df = create_edge_case_documents(spark)
    assert sorted(map(tuple, select_texts(docs_df).collect())) == [
        (doc_id, text or "") for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert deduplicate_by_id(docs_df).columns == docs_df.columns


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is corrupted on purpose.
    assert (
        select_texts(spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"))
        .first()
        .text
        == "a\ufffdb"
    )


def test_checkpointing_restores_session_config_even_on_failure(spark, configure):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 12345)
    original_conf = spark.conf.getAll
    assert checkpointed(spark.range(9).distinct()).count() == 9
    with pytest.raises(Exception, match="on purpose"):
        checkpointed(spark.range(1).selectExpr("raise_error('on purpose')"))
    assert spark.conf.getAll == original_conf


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        (7, 7),
        (3, 2),
    ]
    edges += [(299, leaf) for leaf in range(200, 299)]
    edges += [(rng.randrange(-99, 0), rng.randrange(-99, 0)) for _ in range(70)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_cover_each_candidate_pair_once_and_skip_same_label_pairs(spark):
    labels = {
        row_id: 0 if row_id < 200 else None if row_id % 2 else row_id
        for row_id in range(230)
    }
    rows = [
        {"bucket": 1, "id": row_id, "label": label, "weight": 1}
        for row_id, label in labels.items()
    ]
    rows += [{"bucket": 2, "id": row_id, "weight": 1} for row_id in range(300, 305)]
    tiles = defaultdict(list)
    for row in assign_tiles(
        create_dataframe(spark, rows, "bucket long, id long, label long, weight int"),
        10,
    ).collect():
        tiles[row.bucket, row.left, row.right].append(row)
    pair_counts = Counter(
        frozenset((a.id, b.id))
        for (_, left, right), members in tiles.items()
        for a, b in combinations(members, 2)
        if {a.block, b.block} == {left, right}
    )
    expected_pairs = [
        pair for pair in combinations(labels, 2) if pair[1] >= 200
    ] + list(combinations(range(300, 305), 2))
    assert pair_counts == Counter(map(frozenset, expected_pairs))
    assert max(map(len, tiles.values())) < 40
