"""License scanning as an exact containment join of text blocks with templates. Pure Spark SQL.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.license_templates import TEMPLATES, Template
from stallbook.llm.staging import stage

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATES_SCHEMA = """array<struct<template: int, label: string, phrase: array<string>,
    template_tokens: array<string>, prefix: array<string>, required: int>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_percent: int = 85
) -> DataFrame:
    """Find license matches, returning each row's ``doc_id``, ``n_words`` and sorted ``matches``.

    Each match is a struct of (``word``, ``template``, ``label``, ``containment``). Texts are split into blocks twice
    as long as the longest template, with 50% overlap, so every occurrence fits in one block. A block matches if it
    contains ``min_percent`` of a template's distinct words, and ``word`` is the zero-based position of the first of
    them. A verbatim template matches wherever all its words appear consecutively. ``template`` is an index into
    ``templates``. Matching is case-insensitive for A-Z only.

    The first pass sorts the templates' words by corpus frequency. The second keeps only blocks that contain one of
    a template's rarest words. Every row gets a result, and a null text has no words and no matches.
    """
    template_words = [
        re.findall(WORD, template.text.translate(_LOWER_CASE)) for template in templates
    ]
    if not (template_words and all(template_words) and 0 < min_percent <= 100):
        raise ValueError(
            "Give templates that have words, and a percentage from 1 to 100."
        )
    stride = max(map(len, template_words))
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    texts = docs.select(
        "doc_id", F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("words")
    )

    order = _sort_tokens_by_frequency(
        texts, {word for words in template_words for word in words}
    )
    entries = _entries(templates, template_words, order, min_percent)
    rare_words = sorted({word for entry in entries for word in entry["prefix"]})
    blocks = stage(_blocks(texts, rare_words, stride)).rows

    matches = _locate_matches(
        _join_templates(blocks, order, _build_prefix_index(docs.sparkSession, entries)),
        stride,
    )
    all_rows = blocks.select("row", "doc_id", "n_words").unionByName(
        matches, allowMissingColumns=True
    )
    results = all_rows.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )
    return results.drop("row")


def _sort_tokens_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary rarest first. Other words can't add to an overlap, so they are ignored."""
    words = texts.select(F.explode_outer("words").alias("word")).filter(
        _is_in(F.col("word"), vocabulary)
    )
    frequency = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _entries(
    templates: Sequence[Template],
    template_words: list[list[str]],
    order: list[str],
    min_percent: int,
) -> list[dict]:
    """Build an index entry per template, with tokens in global order. A match needs at least one ``prefix`` token."""
    rank = {word: position for position, word in enumerate(order)}
    entries = []
    for template_idx, (template, words) in enumerate(zip(templates, template_words)):
        tokens = sorted(set(words), key=rank.get)
        min_overlap = (
            len(tokens) if template.verbatim else -(-len(tokens) * min_percent // 100)
        )
        entries.append(
            {
                "template": template_idx,
                "label": template.label,
                "phrase": words if template.verbatim else None,
                "template_tokens": tokens,
                "prefix": tokens[: len(tokens) - min_overlap + 1],
                "required": min_overlap,
            }
        )
    return entries


def _build_prefix_index(spark: SparkSession, entries: list[dict]) -> DataFrame:
    templates = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), _TEMPLATES_SCHEMA))
    )
    return stage(
        templates.select(
            "*", F.posexplode("prefix").alias("template_place", "token")
        ).drop("prefix")
    ).for_join


def _blocks(texts: DataFrame, rare_words: list[str], stride: int) -> DataFrame:
    """Return the blocks that contain a rare word. A text without any yields one row with a null block."""
    stride_ids = F.transform(
        "words",
        lambda word, pos: F.when(_is_in(word, rare_words), (pos / stride).cast("int")),
    )
    block_ids = F.transform(
        F.array_compact(F.array_distinct(stride_ids)),
        lambda idx: F.array(F.greatest(idx - 1, F.lit(0)), idx),
    )
    blocks = F.transform(
        F.array_distinct(F.flatten(block_ids)),
        lambda block_id: F.struct(
            (block_id * stride).alias("start"),
            F.slice("words", block_id * stride + 1, 2 * stride).alias("block"),
        ),
    )
    numbered = texts.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "n_words": F.size("words").cast("long"),
        }
    )
    return numbered.select("row", "doc_id", "n_words", F.inline_outer(blocks))


def _join_templates(blocks: DataFrame, order: list[str], index: DataFrame) -> DataFrame:
    """Return one row for each (block, template) pair whose ``shared`` words reach the required overlap."""
    sorted_tokens = F.array_intersect(
        F.from_json(F.lit(json.dumps(order)), "array<string>"), "block"
    )
    probes = blocks.filter("block IS NOT NULL").withColumn("tokens", sorted_tokens)
    candidates = probes.select(
        "*", F.posexplode_outer("tokens").alias("place", "token")
    ).join(index, "token")
    length_filter = "size(tokens) >= required"
    positional_filter = "least(size(tokens) - place, size(template_tokens) - template_place) >= required"
    filtered = candidates.filter(length_filter).filter(positional_filter)
    filtered = filtered.withColumn(
        "shared", F.array_intersect("template_tokens", "tokens")
    )
    return filtered.filter("size(shared) >= required AND token = get(shared, 0)")


def _locate_matches(pairs: DataFrame, stride: int) -> DataFrame:
    """Find the word position of each match. A block reports only the phrases that start in its first half."""
    phrase_starts = f"filter(sequence(0, {stride - 1}), at -> slice(block, at + 1, size(phrase)) = phrase)"
    first_shared = "array(array_position(block, array_intersect(block, shared)[0]) - 1)"
    positions = pairs.selectExpr(
        "*", f"explode(IF(phrase IS NULL, {first_shared}, {phrase_starts})) AS at"
    )
    match = "struct(start + at AS word, template, label, size(shared) / size(template_tokens) AS containment) AS match"
    return positions.selectExpr("row", "doc_id", "n_words", match)


def _is_in(word: Column, words) -> Column:
    return word.isin(sorted(words))
