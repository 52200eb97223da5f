"""Tests for the jobs on the sample corpus and for the pipeline on a synthetic corpus."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from hazecast.llm.frames import read
from tests.helpers import collect_as_dict
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    get_reference_token_ids,
    create_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir):
    return collect_as_dict(
        read(spark, sample_dir, "documents").select("doc_id", "text").orderBy("doc_id")
    )


def compute_crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The low-quality text, benchmark item and credential are all synthetic.
    labelled_texts = {
        doc_id: generate_text(doc_id, 80).replace(" ", " " if doc_id % 4 else "### ")
        for doc_id in range(100, 200)
    }
    benchmark_item = generate_text("item", 20)
    clean_text = generate_text("secretive", 80)
    injected_texts = {
        200: generate_text("junk", 80).replace(" ", "### "),
        201: replace_words(labelled_texts[101], 40),
        202: f"{generate_text('leaky', 60)} {benchmark_item}",
        203: f"{clean_text} token=qw8er7ty6u",
    }
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    tables = {
        "documents": create_edge_case_documents(spark, labelled_texts | injected_texts),
        "labels": spark.createDataFrame(
            [(doc_id, int(doc_id % 4 > 0)) for doc_id in labelled_texts],
            "doc_id long, quality int",
        ),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    output_rows = corpus_pipeline.run(spark, str(data_dir), str(output_dir)).collect()

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.columns
        == ["doc_id", "text", "lang", "source", "n_chars", *CONFLICTING_COLUMNS]
        for stage_df in stage_dfs
    )
    ids_by_stage = [
        {row.doc_id for row in stage_df.collect()} for stage_df in stage_dfs
    ]
    high_quality_ids = {doc_id for doc_id in labelled_texts if doc_id % 4}
    assert [ids - set(EDGE_CASE_TEXTS) - high_quality_ids for ids in ids_by_stage] == [
        {201, 202, 203},
        {202, 203},
        {203},
        {203},
    ]
    assert high_quality_ids < ids_by_stage[-1] == {row.doc_id for row in output_rows}
    redacted_token_ids = next(row.token_ids for row in output_rows if row.doc_id == 203)
    assert np.frombuffer(redacted_token_ids, "<u4").tolist() == [
        *get_reference_token_ids(f"{clean_text} token=<SECRET>"),
        2,
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
