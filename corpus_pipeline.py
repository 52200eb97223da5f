"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage reads the previous stage's output, and all but the last preserve the input columns. Null
text is treated as empty, rows with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm import (
    credentials,
    decontamination,
    jobs,
    near_dedup,
    packing,
    quality,
)
from hazecast.llm.frames import read
from hazecast.llm.tokenizing import Vocabulary
from hazecast.session import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the ``labels`` table and drop the documents it rejects."""
    return quality.QualityModel.fit(
        docs, read(spark, sf_dir, "labels"), jobs.QUALITY_SETTINGS
    ).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, decontamination.split_benchmark_items(read(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live and are not widely shared. No documents are filtered out."""
    return credentials.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1,024-token sequence."""
    return packing.pack_chunks(
        packing.chunk_documents(docs, Vocabulary.load(), jobs.PACKING_END_ID)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under ``output``, a new directory."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
