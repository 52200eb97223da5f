"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import random
import re

from hazecast.llm import credentials
from hazecast.llm.credentials import find_secrets, redact_secrets
from tests.helpers import collect_as_dict, create_dataframe
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
)

HEX = "9f8e7d6c5b4a" * 2
ACCESS = "AKIA" + "QW7ER8TY" * 2
OPAQUE = "zk_" + "Zq8Lm3Rt" * 3
BASELINE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_baseline_spans(text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASELINE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in matches]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    multi_owner_text = f"see {ACCESS} and {OPAQUE}"
    single_owner_text = f"é token={HEX}, {OPAQUE}9 or password: changeme"
    rows = [
        {"doc_id": n, "text": multi_owner_text, "source": f"owner{n % 3}/tool{n}"}
        for n in range(5)
    ]
    rows += [
        {"doc_id": n, "text": single_owner_text, "source": f"acme/tool{n % 6}"}
        for n in range(10, 40)
    ]
    docs_df = create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    secrets_df = (
        find_secrets(docs_df)
        .where("doc_id IN (0, 10)")
        .orderBy("doc_id", "start", "kind")
    )
    assert [
        (row.kind, row.verdict, row.n_repositories, row.n_owners)
        for row in secrets_df.collect()
    ] == [
        ("access", "example", 5, 3),
        ("assign", "live", 6, 1),
        ("hex", "live", 6, 1),
        ("opaque", "live", 6, 1),
        ("assign", "placeholder", 6, 1),
    ]
    redacted = collect_as_dict(
        redact_secrets(docs_df).select("doc_id", "text", "n_chars")
    )
    expected_text = "é token=<SECRET>, <SECRET> or password: changeme"
    assert (redacted[0], redacted[10]) == (
        (multi_owner_text, None),
        (expected_text, len(expected_text)),
    )


def test_redacts_edge_case_rows_without_python_udfs(spark, monkeypatch):
    captured_dfs = []
    original_checkpointed = credentials.checkpointed
    monkeypatch.setattr(
        credentials,
        "checkpointed",
        lambda df: captured_dfs.append(df) or original_checkpointed(df),
    )
    docs_df = create_edge_case_documents(
        spark, {10: f"{EDGE_CASE_TEXTS[4]} {HEX}", 11: f"{ACCESS}{HEX}"}
    )
    redacted_df = redact_secrets(docs_df)
    assert (
        redacted_df.columns == docs_df.columns
        and redacted_df.count() == len(EDGE_CASE_TEXTS) + 2
    )
    assert collect_as_dict(redacted_df.select("doc_id", "text")) == EDGE_CASE_TEXTS | {
        10: f"{EDGE_CASE_TEXTS[4]} <SECRET>",
        11: "<SECRET>",
    }
    for df in (*captured_dfs, redacted_df):
        assert not re.search(
            "EvalPython|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )


def test_handles_empty_input(spark):
    assert redact_secrets(documents(spark, [])).collect() == []
