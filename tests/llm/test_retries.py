"""Test that task failures and retries do not affect results."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from hazecast.llm.language_model import LanguageModel
from hazecast.llm.near_dedup import near_duplicate_classes
from hazecast.llm.packing import chunk_documents, pack_chunks
from hazecast.llm.substring_dedup import remove_repeated_passages
from hazecast.llm.token_counts import count_tokens
from hazecast.llm.token_files import read_token_files, write_token_files
from hazecast.llm.tokenizing import Vocabulary
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    get_reference_token_ids,
    generate_text,
)

CORPUS = [replace_words(generate_text(doc_id % 8, 120), doc_id) for doc_id in range(24)]

OPERATORS = {
    "near copies": near_duplicate_classes,
    "repeated passages": lambda docs_df: remove_repeated_passages(docs_df).drop(
        "removed"
    ),
    "language model": lambda docs_df: LanguageModel(
        docs_df, col("doc_id") > 3
    ).scores(),
    "token counts": lambda docs_df: count_tokens(
        docs_df, Vocabulary.load(), chunk_bytes=128, overlap_bytes=32
    ),
    "packing": lambda docs_df: pack_chunks(
        chunk_documents(docs_df, Vocabulary.load(), 2)
    ).drop("token_ids"),
}


def fail_first_attempt(df):
    """Return the same rows, but make each task that reads them fail at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure made up for the test.")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, operator):
    docs_df = documents(spark, CORPUS)
    assert_same_rows(operator(fail_first_attempt(docs_df)), operator(docs_df))


def test_manifest_excludes_files_from_failed_attempts(spark, tmp_path):
    class FailOnceVocabulary(Vocabulary):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("A failure made up for the test.")
            return Vocabulary.encode(self, texts)

    manifest_df = write_token_files(
        documents(spark, CORPUS), str(tmp_path), FailOnceVocabulary.load(), 0
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 2 * manifest_df.count()
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    written_token_ids = [np.frombuffer(row.token_ids, "<u4").tolist() for row in rows]
    assert written_token_ids == [[*get_reference_token_ids(text), 0] for text in CORPUS]
