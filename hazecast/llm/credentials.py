"""Detect credentials and distinguish leaked secrets from widely copied examples.

An example key from documentation appears across many repositories and owners, while a leaked key is
confined to its owner. Candidates are therefore counted by hash across the whole corpus. All logic uses
native Spark expressions, and only hashes of the candidates are shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from hazecast.llm.frames import checkpointed, deduplicate_by_id, select_texts
from hazecast.operators.skew import HotKeys


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a candidate secret if it has at least ``min_length`` characters.

    The group must end where the match ends. Candidates from ``base`` patterns are always reported. Other
    patterns are low-confidence, so their candidates are reported only when classified as live.
    """

    name: str
    pattern: str
    group: int
    min_length: int
    base: bool


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

KINDS = (
    SecretPattern("assign", _ASSIGNMENT, 2, 6, True),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 20, True),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24, True),
    # Tokens that mix digits, uppercase and lowercase letters, as most API keys do.
    SecretPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        0,
        20,
        False,
    ),
)

# Placeholder values common in documentation and templates.
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|password|your[_-]|x{6}|123456"


@dataclass(frozen=True)
class OwnershipRules:
    """Rules for attributing documents to owners and classifying values as public examples.

    ``repository`` and ``owner`` are SQL expressions over the documents. By default, ``source`` holds the
    repository as ``owner/name`` or just a name. Nulls count as a single repository or owner. A value
    looks live unless it is a placeholder or has too few distinct characters.
    """

    repository: str = "source"
    owner: str = "substring_index(source, '/', 1)"
    example_repositories: int = 5
    example_owners: int = 3
    min_distinct_characters: int = 5


def find_secrets(
    docs: DataFrame, rules: OwnershipRules = OwnershipRules()
) -> DataFrame:
    """Return one row per finding, with ``doc_id``, ``kind``, ``start``, ``end`` and ``verdict``.

    ``start`` and ``end`` (exclusive) are the secret value's code point offsets. ``match_start`` is the start of
    the full match, which for an assignment is the keyword. The verdict is ``example`` if the value appears across
    enough repositories and owners, otherwise ``live`` if it looks live, otherwise ``placeholder``. Rows also
    include the value's byte range (``bytes``), SHA-256 ``digest``, ``n_repositories`` and ``n_owners``.

    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. A low-confidence
    finding contained in a base finding is dropped. Null and empty texts have no findings; see
    :mod:`hazecast.llm.frames` for other input edge cases.
    """
    ownership_cols = {
        name: xxhash64(expr(getattr(rules, name))) for name in ("repository", "owner")
    }
    candidates = checkpointed(
        _find_candidates(select_texts(docs, **ownership_cols), rules)
    )
    counts = checkpointed(_count_occurrences(candidates))

    is_example = (col("n_repositories") >= rules.example_repositories) & (
        col("n_owners") >= rules.example_owners
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified = (
        HotKeys(counts, ["digest"], size="n_uses")
        .join(candidates, counts)
        .withColumn("verdict", verdict)
    )
    columns = (
        "doc_id",
        "kind",
        "start",
        "end",
        "bytes",
        "verdict",
        "digest",
        "n_repositories",
        "n_owners",
    )
    return classified.where("base OR verdict = 'live'").select(*columns, "match_start")


def redact_secrets(
    docs: DataFrame, rules: OwnershipRules = OwnershipRules(), mask: str = "<SECRET>"
) -> DataFrame:
    """Replace every live secret with ``mask``, merging overlapping secrets into a single mask.

    Examples and placeholders are not redacted. Texts without a live secret, including nulls, are unchanged.
    ``n_chars`` is updated if present, and all other columns are passed through.
    """
    live_secrets = find_secrets(docs, rules).where("verdict = 'live'")
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = live_secrets.select("doc_id", "bytes.*").withColumn(
        "reached", F.max("end").over(preceding_window)
    )
    gap = expr(
        "if(reached >= start, NULL, struct(nvl(reached, 0) AS first, start AS stop))"
    )
    keep_ranges = spans.groupBy("doc_id").agg(
        sort_array(collect_list(gap)).alias("kept"), F.max("end").alias("rest")
    )

    def apply_mask(text_bytes: Column) -> Column:
        parts = transform(
            "kept",
            lambda span: substring(
                text_bytes, span["first"] + 1, span["stop"] - span["first"]
            ),
        )
        return array_join(
            array_append(parts, substr(text_bytes, col("rest") + 1)).cast(
                "array<string>"
            ),
            mask,
        )

    joined = (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(checkpointed(keep_ranges), "doc_id", "left")
    )
    # Indexing by character scans from the start of the string, so cast to binary once and slice by byte offset.
    masked_text = transform(
        array(make_valid_utf8("row.text").cast("binary")), apply_mask
    )[0]
    redacted_row = col("row").withField("text", masked_text)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length(masked_text).cast(docs.schema["n_chars"].dataType)
        )
    return joined.select(
        when(isnull("rest"), col("row")).otherwise(redacted_row).alias("row")
    ).select("row.*")


def _count_occurrences(candidates: DataFrame) -> DataFrame:
    """Count occurrences, repositories and owners for each candidate digest."""
    by_owner = candidates.groupBy("digest", "owner").agg(
        count("*").alias("n_uses"), count_distinct("repository").alias("n_repositories")
    )
    totals = (F.sum(name).alias(name) for name in ("n_uses", "n_repositories"))
    return by_owner.groupBy("digest").agg(*totals, count("*").alias("n_owners"))


def _extract_matches(kind: SecretPattern) -> Column:
    """Extract a pattern's matches in order, each with its value and end offset relative to the previous match."""
    zipped = arrays_zip(
        col(kind.name).alias("whole"),
        regexp_extract_all("text", lit(kind.pattern), kind.group).alias("value"),
        F.slice(split("text", kind.pattern), 1, size(kind.name)).alias("before"),
    )
    matches = transform(
        zipped,
        lambda match, index: struct(
            lit(kind.name).alias("kind"),
            lit(kind.base).alias("base"),
            index.alias("number"),
            (length(match["before"]) + length(match["whole"])).alias("advance"),
            (octet_length(match["before"]) + octet_length(match["whole"])).alias(
                "advance_bytes"
            ),
            length(match["whole"]).alias("match_length"),
            match["value"].alias("value"),
            (length(match["value"]) >= kind.min_length).alias("long_enough"),
        ),
    )
    # Rerun the regex only on the few texts that have a match.
    return when(size(kind.name) > 0, matches).otherwise(array())


def _find_candidates(docs: DataFrame, rules: OwnershipRules) -> DataFrame:
    """Find candidate secrets. Spark's regex extraction returns no offsets, so they are computed with a running sum."""
    id_cols = ("doc_id", "repository", "owner")
    extracted = docs.withColumns(
        {kind.name: regexp_extract_all("text", lit(kind.pattern), 0) for kind in KINDS}
    )
    matches = extracted.select(*id_cols, inline(concat(*map(_extract_matches, KINDS))))
    has_enough_distinct_chars = (
        size(array_distinct(split("value", ""))) >= rules.min_distinct_characters
    )
    annotated = matches.withColumns(
        {
            "length": length("value"),
            "length_bytes": octet_length("value"),
            "digest": sha2("value", 256),
            "looks_live": has_enough_distinct_chars & ~col("value").rlike(PLACEHOLDER),
        }
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end, byte_end = (
        F.sum(name).over(match_window).cast("int")
        for name in ("advance", "advance_bytes")
    )
    byte_range = struct(
        (byte_end - col("length_bytes")).alias("start"), byte_end.alias("end")
    )
    offset_cols = {
        "start": end - col("length"),
        "end": end,
        "bytes": byte_range,
        "match_start": end - col("match_length"),
    }
    with_offsets = (
        annotated.drop("value")
        .repartition("doc_id")
        .withColumns(offset_cols)
        .where("long_enough")
    )
    base_end = F.max(expr("if(base, end, 0)")).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    candidates = with_offsets.withColumn("base_end", base_end).where(
        "base OR end > base_end"
    )
    return candidates.select(
        *id_cols,
        "kind",
        "base",
        "match_start",
        "start",
        "end",
        "bytes",
        "digest",
        "looks_live",
    )
