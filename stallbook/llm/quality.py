"""Quality filtering based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).

Two bags of hashed n-grams model the target text and the whole raw corpus. A document's importance weight is its
likelihood ratio under the two models, and the Gumbel top-k trick samples documents by weight, without replacement.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import concat_ranges, segment_sums
from stallbook.llm.staging import (
    DOC_KEY,
    doc_key_columns,
    stage,
    uniform,
    filter_by_annotations,
)
from stallbook.llm.words import (
    PUNCTUATION_TABLE,
    HashedTexts,
    distinct,
    hash_spans,
    hash_words,
    concat_texts,
    mix64,
    to_utf8,
)
from stallbook.llm.workers import map_texts, ship_package, slice_batches

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_GRAMS_PER_TOKEN = 3
_BAGS = ("raw", "target", "toxic", "harmless")

# Smoothing: pseudo-counts shrink a rare bucket's ratio towards 1, and pseudo-tokens a short text's score towards 0.
_PSEUDO_COUNT = 5
_PSEUDO_TOKENS = 20
_PSEUDO_WORDS = 100
# Only the part of a word's log ratio above this margin counts towards the toxicity score.
_TOXIC_MARGIN = 1.5

_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = 0
_BYTE_CLASSES[list(string.punctuation.encode())] = 2
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_SHAPES[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios: target vs. raw for ``quality``, toxic vs. non-toxic for ``toxicity``."""

    quality: np.ndarray
    toxicity: np.ndarray

    def weigh(self, texts: Sequence[bytes]) -> dict[str, np.ndarray]:
        ngrams = _hash_ngram_features(texts)
        words = _vocabulary(texts)
        n_tokens = np.diff(ngrams.bounds) // _GRAMS_PER_TOKEN
        log_weight = segment_sums(self.quality[ngrams.values], ngrams.bounds)
        return {
            "n_tokens": n_tokens,
            "log_weight": log_weight,
            "score": log_weight / (n_tokens + _PSEUDO_TOKENS),
            "toxicity": 100
            * segment_sums(self.toxicity[words.values], words.bounds)
            / (np.diff(words.bounds) + _PSEUDO_WORDS),
        }


def classify(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    temperature: float = 0.02,
    max_labels: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Score and resample documents, targeting the good examples in ``labels`` (``doc_id``, ``quality``, ``toxic``).

    Returns per document: ``doc_id``, ``text_hash``, ``n_tokens``, ``log_weight``, ``score`` (log weight per token),
    ``selected`` (among the ``k`` sampled by score), ``toxicity``, ``toxic`` and ``keep`` (selected and not toxic).
    Toxicity uses a separate toxic vs. non-toxic ratio, because a few insults barely affect a long text's weight.

    The raw model is fitted on the whole corpus. Of at most ``max_labels`` labelled documents, two thirds train the
    other models and one third is held out to tune the thresholds. ``k`` defaults to the number of documents above the
    threshold that best separates high from low quality, so ``temperature`` only affects borderline cases.

    Null or blank text is never selected. Null labels are ignored, and conflicting labels resolve to low quality or
    toxic. A filter rejects nothing unless it has examples of both classes. Rows are deduplicated by id and text,
    identical texts with different ids are sampled independently, and empty input produces empty output.
    """
    labelled_df = docs.select(*doc_key_columns(), "text").join(
        _sample_examples(labels, max_labels, seed), "doc_id", "left"
    )
    model_bc = docs.sparkSession.sparkContext.broadcast(_fit(labelled_df))

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        return pa.record_batch(
            passthrough_columns | model_bc.value.weigh(to_utf8(batch["text"]))
        )

    input_df = labelled_df.selectExpr(
        *DOC_KEY,
        "IF(aside, good, NULL) AS good",
        "IF(aside, toxic, NULL) AS toxic",
        "text",
    )
    schema = """doc_id long, text_hash long, good boolean, toxic boolean,
        n_tokens long, log_weight double, score double, toxicity double"""
    scored_df = stage(
        map_texts(input_df, score_batch, schema).dropDuplicates(list(DOC_KEY))
    ).rows
    eligible_df = scored_df.filter("n_tokens > 0")
    if k is None:
        k = eligible_df.filter(
            F.col("score")
            > _find_best_threshold(eligible_df, "score", "good", default=-np.inf)
        ).count()
    sampling_key = gumbel_key(F.col("score") / temperature, *DOC_KEY, F.lit(seed))
    is_selected = (F.col("n_tokens") > 0) & (
        sampling_key >= kth_largest(eligible_df, sampling_key, k)
    )
    is_toxic = F.col("toxicity") > max(
        _find_best_threshold(eligible_df, "toxicity", "toxic", default=np.inf), 0.0
    )
    flag_columns = {
        "selected": is_selected,
        "toxic": is_toxic,
        "keep": is_selected & ~is_toxic,
    }
    return scored_df.drop("good", "toxic").withColumns(flag_columns)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``classify`` rejects, leaving the remaining rows unchanged."""
    rejected_df = classify(docs, labels, **options).filter("NOT keep").select(*DOC_KEY)
    return filter_by_annotations(
        docs, stage(rejected_df), lambda annotation: annotation.isNull()
    )


def gumbel_key(log_weight: Column, *hash_columns: Column | str) -> Column:
    """Add Gumbel noise to ``log_weight``. The k largest keys form a weighted sample without replacement."""
    return log_weight - F.log(-F.log(uniform(*hash_columns)))


def kth_largest(df: DataFrame, key: Column, k: int, bins: int = 4096) -> float:
    """Return the exact k-th largest key, using iterative histogram refinement to avoid a single-partition sort.

    Keys must be finite. Returns ``inf`` if ``k`` is 0, and ``-inf`` if there are at most ``k`` rows.
    """
    keys_df = df.select(key.alias("key"))
    count, low, high = keys_df.agg(F.count("*"), F.min("key"), F.max("key")).first()
    if not 0 < k < count:
        return np.inf if k <= 0 else -np.inf
    while low < high:
        in_range_df = keys_df.filter(F.col("key").between(low, high))
        histogram = in_range_df.groupBy(
            F.floor((F.col("key") - low) / (high - low) * bins)
        ).agg(F.count("*"), F.min("key"), F.max("key"))
        for _, count, low, high in sorted(histogram.collect(), reverse=True):
            if k <= count:
                break
            k -= count
    return low


def _sample_examples(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` labelled ids. ``aside`` flags the holdout set used for threshold tuning."""
    sampling_key = uniform("doc_id", F.lit(seed))
    sampled_df = labels.select("doc_id", "quality", "toxic").filter(
        sampling_key < limit / max(labels.count(), 1)
    )
    deduped_df = sampled_df.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("boolean")).alias("good"),
        F.max(F.col("toxic").cast("boolean")).alias("toxic"),
    )
    is_holdout = uniform(F.lit("aside"), "doc_id") < 1 / 3
    return stage(
        deduped_df.orderBy(sampling_key).limit(limit).withColumn("aside", is_holdout)
    ).for_join


def _fit(labelled_df: DataFrame) -> ImportanceModel:
    def count_features(batches):
        counts = {bag: np.zeros(_BUCKETS, np.int64) for bag in _BAGS}
        for batch in slice_batches(batches):
            ngrams = _hash_ngram_features(to_utf8(batch["text"]))
            is_target = np.repeat(
                batch["target"].to_numpy(zero_copy_only=False), np.diff(ngrams.bounds)
            )
            features = {"raw": ngrams.values, "target": ngrams.values[is_target]}
            features |= {
                bag: _vocabulary(to_utf8(batch["text"].filter(batch[bag]))).values
                for bag in ("toxic", "harmless")
            }
            for bag, buckets in features.items():
                counts[bag] += np.bincount(buckets, minlength=_BUCKETS)
        nonzero_buckets = np.flatnonzero(sum(counts.values()))
        yield pa.record_batch(
            {"bucket": nonzero_buckets}
            | {bag: counts[bag][nonzero_buckets] for bag in _BAGS}
        )

    ship_package(labelled_df.sparkSession)
    training_df = labelled_df.selectExpr(
        "text",
        "(good AND NOT aside) IS TRUE AS target",
        "(toxic AND NOT aside) IS TRUE AS toxic",
        "(NOT toxic AND NOT aside) IS TRUE AS harmless",
    )
    partial_counts = training_df.mapInArrow(
        count_features, ", ".join(f"{name} long" for name in ("bucket", *_BAGS))
    )
    total_counts = (
        partial_counts.groupBy("bucket")
        .agg(*(F.sum(bag).alias(bag) for bag in _BAGS))
        .toArrow()
    )
    raw, target, toxic, harmless = (
        np.bincount(
            total_counts["bucket"].to_numpy(), total_counts[bag].to_numpy(), _BUCKETS
        )
        for bag in _BAGS
    )
    toxicity = np.maximum(_log_ratio(toxic, harmless, 1) - _TOXIC_MARGIN, 0)
    return ImportanceModel(_log_ratio(target, raw, _PSEUDO_COUNT), toxicity)


def _log_ratio(
    counts: np.ndarray, background: np.ndarray, pseudo_count: float
) -> np.ndarray:
    """Return smoothed log ratios. ``background`` is first scaled to the same total, so unseen buckets score 0."""
    expected = background * (counts.sum() / max(background.sum(), 1))
    return np.log((counts + pseudo_count) / (expected + pseudo_count))


def _find_best_threshold(
    scored_df: DataFrame, score_col: str, label_col: str, default: float
) -> float:
    """Return the threshold that minimizes classification errors when higher scores are predicted positive."""
    by_score = scored_df.filter(F.col(label_col).isNotNull()).groupBy(
        F.round(score_col, 3).alias("step")
    )
    histogram = (
        by_score.agg(F.count_if(F.col(label_col)), F.count_if(~F.col(label_col)))
        .toArrow()
        .sort_by("step")
    )
    scores, positives, negatives = (column.to_numpy() for column in histogram.columns)
    if not (positives.any() and negatives.any()):
        return default
    errors = (np.cumsum(positives) + negatives.sum() - np.cumsum(negatives))[:-1]
    if not len(errors) or errors.min() >= (
        positives.sum() if default > 0 else negatives.sum()
    ):
        return default
    best_idx = np.lexsort((-np.diff(scores), errors))[0]
    return float(scores[best_idx] + scores[best_idx + 1]) / 2


def _hash_ngram_features(texts: Sequence[bytes]) -> HashedTexts:
    """Hash three features per token (a word or run of punctuation): its unigram, bigram and shape trigram.

    A shape encodes the classes of a token's first and last characters, and whether it repeats one of the prior two.
    """
    data, text_offsets = concat_texts(texts, None)
    byte_classes = _BYTE_CLASSES[data]
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    token_offsets = np.searchsorted(starts, text_offsets)
    positions = concat_ranges(0, np.diff(token_offsets))

    def lag(values: np.ndarray, steps: int) -> np.ndarray:
        return np.where(positions >= steps, np.roll(values, steps), 0)

    tokens = hash_spans(data, starts, ends)
    prev_tokens = lag(tokens, 1)
    is_repeat = (tokens == prev_tokens) | (tokens == lag(tokens, 2))
    shapes = (
        _BYTE_SHAPES[data[starts]] << 9 | _BYTE_SHAPES[data[ends - 1]] << 1 | is_repeat
    )
    shape_trigrams = lag(shapes, 2) << 40 | lag(shapes, 1) << 20 | shapes
    ngrams = np.column_stack(
        [tokens, mix64(prev_tokens + 1) + tokens, mix64(shape_trigrams)]
    )
    return HashedTexts(_bucket(ngrams.ravel()), _GRAMS_PER_TOKEN * token_offsets)


def _vocabulary(texts: Sequence[bytes]) -> HashedTexts:
    """Hash each text's distinct words to buckets, so that repetition within one text doesn't skew the counts."""
    words = distinct(hash_words(texts, PUNCTUATION_TABLE))
    return HashedTexts(_bucket(words.values), words.bounds)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
