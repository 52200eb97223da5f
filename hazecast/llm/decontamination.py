"""Detect training documents contaminated with benchmark test items.

Items are indexed with BM25. Each document passage is a query that retrieves all items scoring above
their threshold, and each retrieved item's question and answer are then verified against the passage.
Terms are word bigrams: a passage contains nearly all the common words of a short item by chance,
but very few of its bigrams. Case and punctuation are ignored throughout.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    least,
    length,
    lit,
    log1p,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from hazecast.llm.arrays import (
    ranges_to_mask,
    flatten_list_array,
    to_list_array,
    offsets_to_parent_indices,
)
from hazecast.llm.frames import (
    checkpointed,
    map_text_slices,
    select_texts,
    exclude_doc_ids,
)
from hazecast.llm.wand import BlockMaxIndex
from hazecast.llm.words import HashedWords, normalize_text

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_EPSILON = 1e-9
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Overlap is the fraction of words covered by n-grams (n = ``gram_words``) that also occur in the document.
    An item has leaked if the overlap of its question, or of question and answer combined, is at least
    ``min_overlap``, or if the document contains ``run_words`` consecutive words from it. An answer alone is
    not evidence unless it is that long. Questions and items shorter than ``min_words`` words are not evidence either.

    Passages are sliding windows of ``passage_words`` words with 50% overlap. Each index is broadcast, so it
    is limited to about ``index_words`` words in total; larger benchmarks take multiple passes.
    """

    gram_words: int = 4
    min_overlap: float = 0.7
    run_words: int = 13
    min_words: int = 8
    passage_words: int = 128
    index_words: int = 1_000_000


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` (the last sentence), keeping ``item_id``."""
    question = regexp_extract("text", r"(?s)^.*[.?!:](?=\s+\S)|^.*", 0)
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per leak, with ``doc_id``, ``item_id``, ``question_overlap`` and ``answer_overlap``.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns. A null question or answer is treated as
    empty and has a null overlap. Items are deduplicated, and those with a null or shared id are still searched.
    An item's threshold is a lower bound on the score of any passage it has leaked into, so retrieval
    never misses such a passage. Null and empty texts have no leaks; see :mod:`hazecast.llm.frames` for
    other input edge cases. The corpus is scanned without being shuffled.
    """
    docs, weighted_items = select_texts(docs), _compute_bm25_weights(items, rules)
    n_passes = max(
        1,
        math.ceil(
            (weighted_items.agg(F.sum(size("words"))).first()[0] or 0)
            / rules.index_words
        ),
    )
    shards = (
        weighted_items.where(pmod("key", lit(n_passes)) == shard_id)
        for shard_id in range(n_passes)
    )
    return reduce(
        DataFrame.union,
        [_search(docs, _BenchmarkIndex(shard.toArrow(), rules)) for shard in shards],
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and the sorted ``item_ids`` leaked into it."""
    leaks = (
        find_leaks(docs, items, rules)
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("ids"))
    )
    joined = (
        docs.select(col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .join(leaks, "doc_id", "left")
    )
    return joined.selectExpr(
        "doc_id", "ids IS NOT NULL AS contaminated", "nvl(ids, array()) AS item_ids"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents that contain a leaked item, preserving all columns."""
    return exclude_doc_ids(
        docs, find_leaks(docs, items, rules).select("doc_id").distinct()
    )


def _compute_bm25_weights(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return one row per item with its ``words``, distinct ``terms``, BM25 ``impacts`` and score ``threshold``."""

    def tokenize(batch: pa.RecordBatch) -> dict:
        words = HashedWords.of(normalize_text(batch["text"]))
        return {
            "key": batch["key"],
            "item_id": batch["item_id"],
            "n_question": HashedWords.of(normalize_text(batch["question"])).sizes,
            "words": to_list_array(words.hashes.view(np.int64), words.bounds),
            "pairs": to_list_array(words.grams(2).view(np.int64), words.bounds),
        }

    text_exprs = (
        "nvl(question, '') AS question",
        "concat_ws(' ', question, answer) AS text",
    )
    items = items.selectExpr("bigint(item_id)", *text_exprs).distinct()
    items = items.withColumn("key", xxhash64("item_id", "question", "text"))
    items = map_text_slices(
        items,
        tokenize,
        "key long, item_id long, n_question long, words array<long>, pairs array<long>",
    )
    items = checkpointed(
        items.where(size("words") >= rules.min_words).withColumn(
            "n_terms", size("words") - 1
        )
    )
    n_items, mean_terms = items.agg(count("*"), avg("n_terms")).first()

    terms = items.select(
        "key", "n_terms", explode(F.slice("pairs", 1, col("n_terms"))).alias("term")
    )
    postings = terms.groupBy("key", "n_terms", "term").agg(
        count("*").cast("int").alias("tf")
    )
    postings = postings.join(
        postings.groupBy("term").agg(count("*").alias("df")), "term"
    )
    tf, doc_freq = col("tf"), col("df")
    saturation = (
        tf * (K1 + 1) / (tf + K1 * (1 - B + B * col("n_terms") / (mean_terms or 1)))
    )
    impact = log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
    weights = postings.groupBy("key").agg(
        collect_list(struct("term", impact.alias("impact"))).alias("postings"),
        sort_array(flatten(collect_list(array_repeat(impact / tf, tf)))).alias(
            "lightest"
        ),
    )
    # Every n words covered by n-grams yield at least n - 1 bigrams. Sum the lowest weights for a lower bound.
    min_length = when(
        col("n_question") >= rules.min_words, col("n_question")
    ).otherwise(size("words"))
    n_covered = ceil(min_length * rules.min_overlap - _EPSILON)
    n_bigrams = least(
        ceil(n_covered * (rules.gram_words - 1) / rules.gram_words),
        lit(rules.run_words - 1),
    )
    threshold = aggregate(
        F.slice("lightest", 1, n_bigrams.cast("int")), lit(0.0), lambda acc, x: acc + x
    )
    posting_cols = col("postings.term").alias("terms"), col("postings.impact").alias(
        "impacts"
    )
    joined = items.join(weights, "key")
    return checkpointed(
        joined.select(
            "key",
            "item_id",
            "n_question",
            "words",
            *posting_cols,
            threshold.alias("threshold"),
        )
    )


class _BenchmarkIndex:
    """An inverted index over a shard of benchmark items, with their n-grams for verifying candidates."""

    def __init__(self, table: pa.Table, rules: LeakRules) -> None:
        self._rules = rules
        self._ids = table["item_id"].to_pylist()
        self._n_question = table["n_question"].to_pylist()
        hashes, word_offsets = flatten_list_array(table["words"])
        words = HashedWords(hashes.view(np.uint64), word_offsets)
        self._bounds = word_offsets
        self._grams = {n: words.grams(n) for n in (rules.gram_words, rules.run_words)}
        terms, term_offsets = flatten_list_array(table["terms"])
        item_indices = offsets_to_parent_indices(term_offsets)
        impacts = (
            flatten_list_array(table["impacts"])[0]
            / np.asarray(table["threshold"])[item_indices]
        )
        self._index = BlockMaxIndex(
            terms.view(np.uint64), item_indices, impacts, len(table)
        )

    def leaks(self, batch: pa.RecordBatch) -> dict:
        words = HashedWords.of(normalize_text(batch["text"]))
        stride = self._rules.passage_words // 2
        positions, terms = self._index.lists_of(words.grams(2))
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        doc_positions = positions - words.bounds[doc_indices]
        in_doc = positions + 1 < words.bounds[doc_indices + 1]
        # Passages are identified by start offset. Each term falls in the latest passage and the previous one, if any.
        starts = positions - doc_positions % stride
        in_previous = in_doc & (doc_positions >= stride)
        passages, item_indices = self._index.retrieve(
            np.concatenate([starts[in_doc], starts[in_previous] - stride]),
            np.concatenate([terms[in_doc], terms[in_previous]]),
        )
        row_indices = np.searchsorted(words.bounds, passages, "right") - 1
        candidates = defaultdict(list)
        for row_idx, item_idx, passage in zip(
            row_indices, item_indices, passages, strict=True
        ):
            candidates[row_idx, item_idx].append(
                (passage, min(passage + 2 * stride, words.bounds[row_idx + 1]))
            )

        ngrams = {n: words.grams(n) for n in self._grams}
        records = []
        for (row_idx, item_idx), ranges in candidates.items():
            if overlaps := self._verify(item_idx, ngrams, ranges):
                records.append(
                    {
                        "doc_id": batch["doc_id"][row_idx].as_py(),
                        "item_id": self._ids[item_idx],
                        **overlaps,
                    }
                )
        return dict(
            zip(
                _LEAK_SCHEMA.names,
                pa.RecordBatch.from_pylist(records, _LEAK_SCHEMA).columns,
                strict=True,
            )
        )

    def _verify(
        self,
        item_idx: int,
        ngrams: dict[int, np.ndarray],
        ranges: list[tuple[int, int]],
    ) -> dict | None:
        """Return the item's overlaps with a document's retrieved word ranges, or None if it has not leaked."""
        rules, (item_start, item_end) = (
            self._rules,
            self._bounds[item_idx : item_idx + 2],
        )

        def find_shared_ngrams(n: int) -> np.ndarray:
            doc_ngrams = set().union(
                *(
                    ngrams[n][start : max(start, end - n + 1)].tolist()
                    for start, end in ranges
                )
            )
            return np.flatnonzero(
                [
                    ngram in doc_ngrams
                    for ngram in self._grams[n][
                        item_start : max(item_start, item_end - n + 1)
                    ].tolist()
                ]
            )

        starts = find_shared_ngrams(rules.gram_words)
        item_mask = ranges_to_mask(
            item_end - item_start, starts, starts + rules.gram_words
        )
        question_mask, answer_mask = np.split(item_mask, [self._n_question[item_idx]])
        overlap = max(
            mask.mean()
            for mask in (question_mask, item_mask)
            if len(mask) >= rules.min_words
        )
        if overlap < rules.min_overlap - _EPSILON and not len(
            find_shared_ngrams(rules.run_words)
        ):
            return None
        masks = {"question_overlap": question_mask, "answer_overlap": answer_mask}
        return {
            name: mask.mean() if len(mask) else None for name, mask in masks.items()
        }


def _search(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"
    try:
        return checkpointed(
            map_text_slices(
                docs, lambda batch: broadcast_index.value.leaks(batch), schema
            )
        )
    finally:
        broadcast_index.unpersist()
