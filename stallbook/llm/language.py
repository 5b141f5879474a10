"""Language identification based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).

Each text is represented by the mean embedding of its hashed subwords and classified with a linear softmax layer.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import segment_sums
from stallbook.llm.staging import stage, uniform
from stallbook.llm.words import (
    SPACE,
    HashedTexts,
    make_translation_table,
    concat_texts,
    normalize_text,
    to_utf8,
)
from stallbook.llm.workers import make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_NON_LETTER_TABLE = make_translation_table(
    "".join(chr(code) for code in range(128) if chr(code) not in string.ascii_letters)
)
_BUCKET_BITS = 17
_DIMENSIONS = 16
_EXCERPT_CHARS = 600
_CALIBRATION_DIVISOR = 5
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``embeddings`` has a row per subword bucket, whose last value is 1 if seen in training."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    half_evidence: float = 0.0
    min_score: float = 0.0
    min_familiar: float = 0.0

    def evidence(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count, and fraction of subwords seen in training."""
        normalized = pa.array(
            [_normalize_letters(text) for text in texts], pa.large_string()
        )
        tokenized = pc.ascii_split_whitespace(normalized)
        words = tokenized.flatten().dictionary_encode()
        subwords = _hash_subwords(
            words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        occurrences = HashedTexts(
            words.indices.to_numpy(), tokenized.offsets.to_numpy()
        )
        counts = segment_sums(
            np.diff(subwords.bounds)[occurrences.values], occurrences.bounds
        )
        means = (
            _sum_rows(_sum_rows(self.embeddings, subwords), occurrences)
            / np.maximum(counts, 1)[:, None]
        )
        return means[:, :-1] @ self.weights, counts, means[:, -1]

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Convert logits to calibrated probabilities.

        Mean pooling discards text length, so short texts' logits are scaled down: by half at ``half_evidence``
        subwords.
        """
        scale = counts / np.maximum(counts + self.half_evidence, 1) / self.temperature
        return _softmax(logits * scale[:, None])

    def predict(self, texts: pa.Array) -> pa.Array:
        logits, counts, coverage = self.evidence(to_utf8(texts))
        probabilities = self.probabilities(logits, counts)
        scores = probabilities.max(axis=1)
        languages = pa.array(self.languages).take(probabilities.argmax(axis=1))
        rejected = (scores < self.min_score) | (coverage < self.min_familiar)
        return pa.StructArray.from_arrays(
            [languages, scores, rejected], ["lang_pred", "score", "rejected"]
        )


def train(
    labelled: DataFrame,
    sample_size: int = 4000,
    epochs: int = 4,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model by stochastic gradient descent on rows with a ``text`` and a ``lang``.

    Samples at most ``sample_size`` rows, balanced across languages, and takes a random 600-character excerpt of
    each. Rows with no language or no letters are ignored. A fifth of the sample is held out to calibrate the
    probabilities and to find the lowest score threshold at which accepted predictions reach ``precision``.
    """
    languages, texts, labels = _sample(labelled, sample_size, seed)
    rng = np.random.default_rng(seed)
    # The sample is sorted by language, and each language's first row always goes to the training set.
    is_holdout = (
        np.arange(len(labels)) - np.searchsorted(labels, labels)
    ) % _CALIBRATION_DIVISOR == 1
    training, holdout = (
        _augment_with_fragments(texts[mask], labels[mask], rng)
        for mask in (~is_holdout, is_holdout)
    )
    model = LanguageModel(languages, *_fit_sgd(*training, len(languages), epochs, rng))
    return _calibrate(model, *holdout, precision) if is_holdout.any() else model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full ``text``, adding the language ``lang_pred``, its probability ``score`` and ``rejected``.

    A prediction is rejected if its score is below the calibrated threshold, or if the text has too many subwords
    not seen in training. Ties are broken alphabetically. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and is rejected. Rows are classified independently.
    """
    defaults = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "rejected": F.lit(True),
    }
    if not model.languages:
        return docs.withColumns(defaults)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double, rejected boolean",
    )
    pred = predict_udf("text")
    return docs.withColumns(
        {
            name: F.when(_has_letter(), pred[name]).otherwise(defaults[name])
            for name in defaults
        }
    )


def _has_letter():
    return F.col("text").rlike(r"\p{L}")


def _normalize_letters(text: bytes) -> bytes:
    return normalize_text(text).translate(_NON_LETTER_TABLE)


def _hash_subwords(texts: Sequence[bytes]) -> HashedTexts:
    """Hash the 2-, 3- and 4-byte n-grams of each word, including its surrounding spaces, into buckets."""
    data, offsets = concat_texts(texts, None)
    size = len(data) - 1
    data = np.append(data, np.full(3, SPACE, np.uint8))
    four_grams = np.ndarray(size, "<u4", data, strides=(1,))
    first, second, third = (data[shift : shift + size] != SPACE for shift in range(3))
    ngrams = np.column_stack([four_grams & 0xFFFF, four_grams & 0xFFFFFF, four_grams])
    valid_indices = np.flatnonzero(
        np.column_stack([first | second, second, second & third])
    )
    buckets = (ngrams.ravel()[valid_indices] * np.uint32(0x9E3779B1)) >> (
        32 - _BUCKET_BITS
    )
    return HashedTexts(buckets, np.searchsorted(valid_indices, 3 * offsets))


def _sum_rows(
    table: np.ndarray, indices: HashedTexts, chunk_size: int = 1 << 13
) -> np.ndarray:
    """Sum the rows of ``table`` for each sequence of indices, gathering at most ``chunk_size`` rows at a time."""
    totals = np.zeros((len(indices.bounds) - 1, table.shape[1]), table.dtype)
    for start in range(0, len(indices.values), chunk_size):
        chunk = table.take(indices.values[start : start + chunk_size], axis=0)
        end = start + len(chunk)
        first = np.searchsorted(indices.bounds, start, "right") - 1
        last = np.searchsorted(indices.bounds, end)
        totals[first:last] += segment_sums(
            chunk, np.clip(indices.bounds[first : last + 1], start, end) - start
        )
    return totals


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample(
    labelled: DataFrame, size: int, seed: int
) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
    valid = labelled.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    valid = valid.withColumn("draw", uniform("text", F.lit(seed)))
    stats = stage(
        valid.groupBy("lang").agg(
            F.approx_count_distinct("draw").alias("n"), F.min("draw").alias("least")
        )
    )
    if stats.count > min(MAX_LANGUAGES, size):
        raise ValueError(
            f"Can't learn {stats.count} languages from a sample of {size} rows."
        )
    priority = (F.col("draw") - F.col("least")) * F.col("n")
    max_start = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0))
    excerpt = F.col("text").substr(
        (F.pmod(F.xxhash64("draw"), max_start + 1) + 1).cast("int"),
        F.lit(_EXCERPT_CHARS),
    )
    candidates = (
        valid.join(stats.for_join, "lang")
        .filter(priority < size / max(stats.count, 1))
        .select(priority.alias("priority"), "lang", excerpt.alias("text"))
        .distinct()
    )
    sample = (
        candidates.orderBy("priority", "lang").limit(size).toArrow().sort_by("lang")
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return (
        tuple(languages),
        np.array(
            [_normalize_letters(text) for text in to_utf8(sample["text"])], object
        ),
        labels,
    )


def _augment_with_fragments(
    texts: np.ndarray, labels: np.ndarray, rng: np.random.Generator
):
    """Add a random span of a few words from each text, so that the model also sees short texts."""
    fragments = []
    for words in map(bytes.split, texts):
        start = rng.integers(max(len(words), 1))
        fragments.append(b" ".join(words[start : start + rng.integers(1, 12)]))
    return [*texts, *fragments], np.tile(labels, 2)


def _fit_sgd(
    texts: list[bytes],
    labels: np.ndarray,
    num_classes: int,
    epochs: int,
    rng: np.random.Generator,
):
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, num_classes)).astype(
        np.float32
    )
    subwords = _hash_subwords(texts)
    examples = []
    for text_idx in np.flatnonzero(np.diff(subwords.bounds)):
        buckets, counts = np.unique(subwords.of(text_idx), return_counts=True)
        examples.append(
            (
                buckets.astype(np.intp),
                (counts / counts.sum()).astype(np.float32),
                labels[text_idx],
            )
        )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for example_idx, learning_rate in zip(
        order.tolist(), np.linspace(_LEARNING_RATE, 0, len(order)).tolist()
    ):
        buckets, term_freqs, label = examples[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = term_freqs @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        # Scale the update so that the mean embedding moves equally far regardless of the number of subwords.
        embeddings[buckets] = vectors - np.outer(
            term_freqs * (learning_rate / (term_freqs @ term_freqs)), weights @ error
        )
        weights -= np.outer(mean * (learning_rate / _DIMENSIONS), error)
    is_seen = np.bincount(subwords.values, minlength=len(embeddings)) > 0
    return np.column_stack([embeddings, is_seen]), weights


def _calibrate(
    model: LanguageModel, texts: list[bytes], labels: np.ndarray, precision: float
) -> LanguageModel:
    logits, counts, coverage = model.evidence(texts)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, counts)[np.arange(len(labels)), labels]
            + 1e-12
        ).mean()

    param_grid = product(
        np.geomspace(0.25, 8, 21).tolist(), (0, 4, 8, 16, 32, 64, 128, 256)
    )
    model = min(
        (
            replace(model, temperature=temp, half_evidence=half)
            for temp, half in param_grid
        ),
        key=log_loss,
    )
    probabilities = model.probabilities(logits, counts)
    by_confidence = np.argsort(-probabilities.max(axis=1))
    is_correct = (probabilities.argmax(axis=1) == labels)[by_confidence]
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct) >= precision * np.arange(1, len(labels) + 1)
    )
    min_score = (
        probabilities[by_confidence[valid_cutoffs[-1]]].max()
        if len(valid_cutoffs)
        else np.inf
    )
    return replace(
        model,
        min_score=min_score,
        min_familiar=np.quantile(coverage, (1 - precision) / 2),
    )
