import numpy as np
import pytest

from hazecast.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_benchmark_items,
)
from hazecast.llm.wand import BlockMaxIndex
from tests.helpers import collect_as_dict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    create_edge_case_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_block_max_wand_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    impacts = (
        rng.random((40, 150)) ** 3
        * (rng.random((40, 150)) < rng.random((40, 1)) / 2)
        * 0.6
    )
    query_term_mask = rng.random((300, 45)) < rng.random((300, 1))
    terms, items = np.nonzero(impacts)
    index = BlockMaxIndex(
        terms.astype(np.uint64), items, impacts[terms, items], 150, block_size
    )
    queries, terms = np.nonzero(query_term_mask)
    positions, posting_lists = index.lists_of(terms.astype(np.uint64))
    expected = np.argwhere(query_term_mask[:, :40] @ impacts >= 1).tolist()
    assert (
        len(expected) > 100
        and sorted(
            np.column_stack(index.retrieve(queries[positions], posting_lists)).tolist()
        )
        == expected
    )


def test_find_leaks_verifies_question_and_answer_overlap(spark):
    question = generate_text("q", 12)
    answer = generate_text("a", 10)
    story = generate_text("story", 300)
    items_df = spark.createDataFrame(
        [(1, question, answer), (2, story, None), (3, "too short", "to tell")],
        ITEMS_SCHEMA,
    )
    corpus = [
        f"{question}? {answer}",
        question.upper().replace(" ", ",\n"),
        replace_words(f"{question} {answer}", 5),
        answer,
        " ".join(reversed(f"{question} {answer}".split())),
        " ".join(story.split()[100:113]),
        " ".join(story.split()[100:112]),
        "too short to tell",
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(n, 200)} {text} {generate_text(-n - 1, 90)}"
            for n, text in enumerate(corpus)
        ],
    )
    expected = {
        0: (1, 1.0, 1.0),
        1: (1, 1.0, 0.0),
        2: (1, 11 / 12, 1.0),
        5: (2, 13 / 300, None),
    }
    assert collect_as_dict(find_leaks(docs_df, items_df)) == expected


def test_finds_ngram_overlaps_at_any_offset_with_common_words_and_multiple_passes(
    spark,
):
    texts = [generate_text(f"item {n}", 40, vocabulary=12) for n in range(30)]
    items_df = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(texts)], ITEMS_SCHEMA
    )
    corpus = [
        f"{generate_text(offset, offset)} {' '.join(texts[offset % 30].split()[offset % 28 :][:13])}"
        for offset in range(200)
    ]
    corpus += [generate_text(n, 200, vocabulary=12) for n in range(30)]
    leaks_df = find_leaks(
        documents(spark, corpus), items_df, LeakRules(index_words=500)
    )
    assert sorted(row[:2] for row in leaks_df.collect()) == [
        (offset, offset % 30) for offset in range(200)
    ]


def test_split_benchmark_items_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. What is two?\nThree."), (2, "No break."), (3, None)]
    expected = {
        1: ("One. What is two?", "\nThree."),
        2: ("No break.", ""),
        3: (None, None),
    }
    assert (
        collect_as_dict(
            split_benchmark_items(
                spark.createDataFrame(rows, "item_id long, text string")
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[4].split()[-9:])
    rows = [
        (1, suffix, ""),
        (1, suffix, ""),
        (None, None, EDGE_CASE_TEXTS[5]),
        (2, None, None),
    ]
    docs_df = create_edge_case_documents(spark)
    items_df = spark.createDataFrame(rows, ITEMS_SCHEMA)
    expected = dict.fromkeys(EDGE_CASE_TEXTS, (False, [])) | {
        4: (True, [1]),
        5: (True, []),
        8: (True, []),
    }
    assert collect_as_dict(flag_contaminated(docs_df, items_df)) == expected
    clean_df = drop_contaminated(docs_df, items_df)
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.count() == len(EDGE_CASE_TEXTS) - 3
    )


def test_handles_empty_corpus_or_empty_benchmark(spark):
    items_df = spark.createDataFrame([(1, generate_text(1, 20), None)], ITEMS_SCHEMA)
    assert flag_contaminated(documents(spark, []), items_df).collect() == []
    assert collect_as_dict(
        flag_contaminated(documents(spark, [generate_text(1, 20)]), items_df.limit(0))
    ) == {0: (False, [])}
