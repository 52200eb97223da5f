"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.helpers import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id count row bucket label weight digest start end stop key spans score training block piece length kept owner "
    "n_tokens n_bytes ticket good metadata _place"
).split()


def generate_text(seed: Any, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        number.translate(str.maketrans("0123456789", "stonerilmu"))
        for number in numbers
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return ``text`` with ``mark`` appended to the words at the given positions."""
    return " ".join(
        f"{word}{mark}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# The text that every operator should read for each doc_id in ``create_edge_case_documents``.
EDGE_CASE_TEXTS = {
    -7: "Ünï çödé 😀 wörds apart\tand\r\nso\x0bon\x00 <|endoftext|> it's  here ",
    1: None,
    2: "",
    3: " \n\t ",
    4: generate_text("long", 30_000),
    5: generate_text("twice", 40),
    6: "z greatest of two texts",
    8: generate_text("twice", 40),
    9: "n" * 70_000,
    2**62: "one",
}


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with three partitions. Texts passed as a list get IDs starting at 0."""
    texts = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    rows = [
        {"doc_id": doc_id, "text": text, "source": "web", "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    return create_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def create_edge_case_documents(
    spark: SparkSession, extra_texts: Mapping[int, str] | None = None
) -> DataFrame:
    """Create documents from :data:`EDGE_CASE_TEXTS` plus a duplicate row, a duplicate ID, a null ID, nulls and conflicting columns."""
    pairs = [
        *(EDGE_CASE_TEXTS | (extra_texts or {})).items(),
        (5, EDGE_CASE_TEXTS[5]),
        (6, "a lesser text"),
        (None, "nobody's text"),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, **dict.fromkeys(CONFLICTING_COLUMNS, "clash")}
        for doc_id, text in pairs
    ]
    return create_dataframe(
        spark,
        rows,
        ", ".join(
            [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
        ),
    ).repartition(3)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, found by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def get_reference_token_ids(
    text: str | None, name: str = "byte_bpe_50k.json"
) -> list[int]:
    """Return the token IDs that the ``tokenizers`` library produces for the full text."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def connect_duckdb(data_dir: str) -> Any:
    """Return a DuckDB connection with views of the documents and embeddings in ``data_dir``."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
        )
    return connection
