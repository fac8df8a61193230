"""Detect license texts and notices by the Dice coefficient of their word bigrams.

A license is usually a small part of a document, so matching works on passages: spans of closely
spaced template bigrams, extracted from the full text and from each sentence. A passage of a bigrams
and a template of b bigrams cannot score above 2 min(a, b) / (a + b), so each template is indexed by
the passage sizes that could match it, and size is used as the join key.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_prepend,
    array_remove,
    broadcast,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    isnotnull,
    lit,
    lower,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallywell.llm.frames import select_id_and_text, write_intermediate
from tallywell.llm.license_texts import TEMPLATES

MIN_DICE = 0.8
# Templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 5_000_000
# Maximum run of unknown bigrams within a passage, to allow for e.g. a copyright holder's name.
MAX_GAP = 6
# The first four words of a template with at least this many bigrams start a new passage, so that
# consecutive license texts are not merged.
LONG_TEMPLATE = 30

_SENTENCE_END_PATTERN = r"[.!?]\s|\n"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``(doc_id, license, dice, shared_bigrams)`` for each distinct matching passage.

    ``templates`` holds (license name, text) pairs. Matching ignores case, punctuation and line
    breaks, and treats "licence" as "license". Each passage gets the template with the highest
    coefficient, with ties broken alphabetically by license name.
    """
    if not 0.5 <= min_dice <= 1:
        raise ValueError("min_dice must lie between 0.5 and 1")
    template_table = _build_template_table(docs.sparkSession, templates)
    template_hashes = template_table.select(
        explode("wording").alias("bigram"), "opening"
    )
    passages = _extract_candidate_passages(
        select_id_and_text(docs),
        *template_hashes.agg(*map(collect_set, template_hashes.columns)).first(),
    )

    template_size = size("wording")
    min_size_ratio = min_dice / (2 - min_dice) * (1 - 1e-9)
    candidate_sizes = sequence(
        ceil(template_size * min_size_ratio), floor(template_size / min_size_ratio)
    )
    templates_by_size = template_table.select(
        "template", explode(candidate_sizes).alias("size")
    )
    candidates = passages.withColumn("size", size("passage")).join(
        broadcast(templates_by_size), "size"
    )
    scored = (
        candidates.join(broadcast(template_table), "template")
        .withColumn("shared_bigrams", size(array_intersect("passage", "wording")))
        .withColumn("dice", expr("2 * shared_bigrams / (size + size(wording))"))
        .filter(col("dice") >= min_dice)
    )
    best_match = F.min(struct(-col("dice"), "license", "dice", "shared_bigrams")).alias(
        "best"
    )
    matches = scored.groupBy("doc_id", xxhash64("passage")).agg(best_match)
    return matches.select("doc_id", "best.license", "best.dice", "best.shared_bigrams")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``(doc_id, license, dice, licenses)`` for every document, without shuffling any text.

    ``licenses`` lists all detected licenses, and ``license`` is the one with the longest match.
    If nothing matches, as for null and empty texts, they are empty and null respectively. Long
    texts are scanned in full. Rows with the same id, including null, are aggregated into one row.
    Extra columns are ignored, and empty input gives an empty result.
    """
    doc_ids = select_id_and_text(docs).select("doc_id")
    matches_and_ids = find_license_matches(docs, templates, min_dice).unionByName(
        doc_ids, allowMissingColumns=True
    )
    sort_key = struct(-col("shared_bigrams"), -col("dice"), "license", "dice")
    doc_licenses = matches_and_ids.groupBy("doc_id").agg(
        F.min(when(isnotnull("license"), sort_key)).alias("best"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    return doc_licenses.select("doc_id", "best.license", "best.dice", "licenses")


def _bigram_hashes(text_column: str) -> Column:
    """Normalize the text and return the hashes of its word bigrams, in order."""
    normalized = replace(lower(text_column), lit("licenc"), lit("licens"))
    words = array_remove(split(normalized, _WORD_SEPARATOR_PATTERN), "")

    def hash_bigrams(words: Column) -> Column:
        n_bigrams = greatest(size(words) - 1, lit(0))
        first_words = F.slice(words, 1, n_bigrams)
        second_words = F.slice(words, 2, n_bigrams)
        return zip_with(
            first_words, second_words, lambda first, second: xxhash64(first, second)
        )

    # Bind the words to a lambda variable so the text is split once, not on every reference.
    return transform(array(words), hash_bigrams)[0]


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``(template, license, wording, opening)``, where ``wording`` is a set of bigrams."""
    if sum(len(name) + len(text) for name, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    df = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "pair")
    )
    df = df.selectExpr("template", "pair[0] AS license", "pair[1] AS text")
    df = df.withColumn("bigrams", _bigram_hashes("text")).selectExpr(
        "template",
        "license",
        "array_distinct(bigrams) AS wording",
        f"IF(size(bigrams) >= {LONG_TEMPLATE}, {_prefix_hash_sql('0')}, NULL) AS opening",
    )
    return write_intermediate(df).filter("size(wording) > 0")


def _prefix_hash_sql(offset_sql: str) -> str:
    return f"xxhash64(slice(bigrams, {offset_sql} + 1, 3))"


def _extract_candidate_passages(
    docs: DataFrame, known_bigrams: Sequence[int], prefix_hashes: Sequence[int]
) -> DataFrame:
    """Return ``(doc_id, passage)`` with the distinct bigrams of each span of ``known_bigrams``."""

    def isin_sql(value_sql: str, hashes: Sequence[int]) -> str:
        literals = ", ".join(f"{hash_value}L" for hash_value in hashes)
        return f"{value_sql} IN ({literals})" if hashes else "false"

    def is_boundary_sql(prev_hit: str, next_hit: str) -> str:
        exceeds_max_gap = f"coalesce({next_hit} - {prev_hit} > {MAX_GAP + 1}, true)"
        return f"{exceeds_max_gap} OR {isin_sql(_prefix_hash_sql(next_hit), prefix_hashes)}"

    text_and_sentences = array_prepend(
        split("text", _SENTENCE_END_PATTERN), col("text")
    )
    segments = docs.select("doc_id", explode(text_and_sentences).alias("unit"))
    segments = segments.select("doc_id", _bigram_hashes("unit").alias("bigrams"))
    hits_sql = f"array_compact(transform(bigrams, (pair, i) -> IF({isin_sql('pair', known_bigrams)}, i, NULL)))"
    passages_sql = f"""zip_with(
        filter(hits, (hit, i) -> {is_boundary_sql("get(hits, i - 1)", "hit")}),
        filter(hits, (hit, i) -> {is_boundary_sql("hit", "get(hits, i + 1)")}),
        (first, last) -> array_distinct(slice(bigrams, first + 1, last - first + 1))
    )"""
    segments_with_hits = segments.withColumn("hits", expr(hits_sql))
    return segments_with_hits.select(
        "doc_id", explode(expr(passages_sql)).alias("passage")
    )
