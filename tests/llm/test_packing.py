import math
from collections import Counter

import numpy as np
import pytest

from hazecast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    pack_by_sum_of_squares,
)
from hazecast.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    create_edge_case_documents,
    generate_text,
)


def test_each_chunk_placement_minimizes_sum_of_squares():
    lengths = np.random.default_rng(0).integers(1, 21, 400)
    free_space = {}
    for length, sequence_id, offset in zip(
        lengths, *pack_by_sum_of_squares(lengths, 20), strict=True
    ):
        costs = {
            candidate: sum(
                n**2
                for gap, n in Counter(
                    (free_space | {candidate: remaining - length}).values()
                ).items()
                if gap
            )
            for candidate, remaining in free_space.items()
            if remaining >= length
        }
        assert (
            costs[sequence_id] == min(costs.values())
            if costs
            else sequence_id not in free_space
        )
        assert offset == 20 - free_space.get(sequence_id, 20)
        free_space[sequence_id] = 20 - offset - length


def test_packing_prefers_common_gap_size_over_best_fit():
    sequence_ids, _ = pack_by_sum_of_squares(np.array([7, 6, 6, 6, 2]), 10)
    assert sequence_ids[-1] in (1, 2, 3)


def test_packing_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_by_sum_of_squares(np.array([11]), 10)


def test_edge_case_documents_round_trip_through_densely_packed_sequences(spark):
    extra_texts = {
        doc_id: generate_text(doc_id, doc_id % 70) for doc_id in range(100, 500)
    } | {600: " a" * 63, 601: " a" * 64, 602: " a" * 127}
    chunks_df = chunk_documents(
        create_edge_case_documents(spark, extra_texts),
        Vocabulary.load(),
        2,
        capacity=64,
    )
    packed_df = pack_chunks(chunks_df, capacity=64, group_pieces=1000)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("doc_id", "piece").collect()
    reconstructed = {}
    for row in rows:
        token_ids = reconstructed.setdefault(row.doc_id, [])
        assert row.start == len(token_ids) and (row.piece == 0 or row.length == 64)
        token_ids += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert reconstructed == {
        doc_id: [*get_reference_token_ids(text), 2]
        for doc_id, text in (EDGE_CASE_TEXTS | extra_texts).items()
    }
    assert [row.length for row in rows if 600 <= row.doc_id <= 602] == [
        64,
        1,
        64,
        64,
        64,
    ]

    n_tokens = sum(map(len, reconstructed.values()))
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.01 * math.ceil(n_tokens / 64)
    assert (
        pack_chunks(chunks_df.repartition(5), 64, 1000)
        .orderBy("doc_id", "piece")
        .collect()
        == rows
    )


def test_packing_handles_empty_input(spark):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), Vocabulary.load(), 2)
        ).collect()
        == []
    )
