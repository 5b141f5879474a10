"""Detect benchmark contamination: query a BM25 index of test items with each training passage, then verify the hits."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.llm.arrays import lengths_to_offsets
from stallbook.llm.bm25 import Bm25Index
from stallbook.llm.staging import (
    DOC_KEY,
    doc_key_columns,
    stage,
    filter_by_annotations,
    with_annotations,
)
from stallbook.llm.words import (
    PUNCTUATION_TABLE,
    HashedTexts,
    hash_words,
    hash_ngrams,
    normalize_text,
    hash_sliding_windows,
    to_utf8,
)
from stallbook.llm.workers import map_texts
from stallbook.operators.keyed import union_all

# Passages are two strides long and index entries at most one, so a quoted entry is fully contained in some passage.
_STRIDE = 64
_TERM_WORDS = 2
_MATCH_NGRAM_SIZE = 4
MIN_ITEM_WORDS = 5
# A question-only or answer-only match needs this many overlapping words to rule out coincidence.
_MIN_STANDALONE_WORDS = 8

_ANSWER_LABEL = re.compile(rb"(?i:\banswer)\s*:|(?<=\n)A:")
_QUESTION_END = re.compile(rb"\?(?=\s+\S)")
_LEAKS_SCHEMA = """doc_id long, text_hash long, item_id long, leaked string,
    score double, question_overlap double, answer_overlap double"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.25,
    min_overlap: float = 0.5,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it leaks.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``leaked`` (``question``, ``answer`` or ``both``),
    ``score``, ``question_overlap`` and ``answer_overlap``. Matching ignores case, whitespace and punctuation.

    Overlapping 128-word passages retrieve every item whose bigram BM25 score is at least ``min_score`` times its
    self-match score. The overlap of a question or answer is the fraction of its words covered by 4-grams found in
    those passages, and must reach ``min_overlap``. The answer is the text after an item's last "Answer:", falling
    back to the text after its last non-trailing question mark, and then to its second half.

    Each index holds about ``index_bytes`` of items; larger benchmarks are sharded, with one document scan per shard.
    Null texts and items shorter than five words never match. Duplicate items are reported under their lowest id, and
    rows with the same id and text are treated as one document.
    """
    texts = docs.select(*doc_key_columns(), "text")
    items = (
        benchmark.where("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )
    items = stage(items)
    num_shards = max(-(-items.bytes // index_bytes), 1)
    shard_results = []
    for shard in range(num_shards):
        table = items.rows.where(
            F.pmod(F.xxhash64("text"), F.lit(num_shards)) == shard
        ).toArrow()
        index = ItemIndex(table["item_id"].to_pylist(), to_utf8(table["text"]))
        shard_results.append(_search(texts, index, min_score, min_overlap))
    return union_all(shard_results)


def flag_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` from ``find_leaks`` and their maximum ``score`` (0 if none)."""
    leaks_by_doc = find_leaks(docs, benchmark, **options).groupBy(*DOC_KEY)
    summary = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("score").alias("score"),
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {
            "contaminated": annotation.isNotNull(),
            "item_ids": F.coalesce(
                annotation["item_ids"], F.array().cast("array<long>")
            ),
            "score": F.coalesce(annotation["score"], F.lit(0.0)),
        }

    return with_annotations(docs, stage(summary), build_columns)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents reported by ``find_leaks`` and return the remaining rows unchanged."""
    contaminated_keys = (
        find_leaks(docs, benchmark, **options).select(*DOC_KEY).distinct()
    )
    return filter_by_annotations(
        docs, stage(contaminated_keys), lambda annotation: annotation.isNull()
    )


class ItemIndex:
    """A word-bigram index of benchmark items, each split into entries of at most one stride."""

    def __init__(self, item_ids: Sequence[int | None], texts: Sequence[bytes]):
        qa_pairs = [_split_question_answer(text) for text in texts]
        self._item_ids = item_ids
        self._words = _words([b" ".join(pair) for pair in qa_pairs])
        lengths = np.diff(self._words.bounds)
        question_lengths = np.diff(
            _words([question for question, _ in qa_pairs]).bounds
        )
        self._question_words = np.where(
            (question_lengths > 0) & (question_lengths < lengths),
            question_lengths,
            lengths // 2,
        )

        self._entry_items, entries = [], []
        for item_idx in np.flatnonzero(lengths >= MIN_ITEM_WORDS).tolist():
            chunks = np.array_split(
                self._words.of(item_idx), -(-lengths[item_idx] // _STRIDE)
            )
            self._entry_items += [item_idx] * len(chunks)
            entries += [hash_sliding_windows(chunk, _TERM_WORDS) for chunk in chunks]
        offsets = lengths_to_offsets([len(entry) for entry in entries])
        self._index = (
            Bm25Index(HashedTexts(np.concatenate(entries), offsets))
            if entries
            else None
        )

    def leaks(
        self, texts: Sequence[bytes], min_score: float, min_overlap: float
    ) -> Iterator[tuple[int, dict]]:
        """Yield (text index, finding) for each benchmark item that a text leaks."""
        if self._index is None:
            return
        words = _words(texts)
        for (text_idx, item_idx), passage_scores in self._retrieve(
            words, min_score
        ).items():
            passages = [
                words.of(text_idx)[start : start + 2 * _STRIDE]
                for start in passage_scores
            ]
            is_matched = _overlap_mask(self._words.of(item_idx), passages)
            question_mask, answer_mask = np.split(
                is_matched, [self._question_words[item_idx]]
            )
            if leak_type := _classify_leak(question_mask, answer_mask, min_overlap):
                finding = {
                    "item_id": self._item_ids[item_idx],
                    "leaked": leak_type,
                    "score": max(passage_scores.values()),
                }
                yield text_idx, finding | {
                    "question_overlap": question_mask.mean(),
                    "answer_overlap": answer_mask.mean(),
                }

    def _retrieve(
        self, words: HashedTexts, min_score: float
    ) -> dict[tuple[int, int], dict[int, float]]:
        """Map each (text index, item index) to the word offset and score of every passage that retrieves the item."""
        bigrams = hash_ngrams(words, _TERM_WORDS)
        positions, term_ids = self._index.lookup(bigrams.values)
        text_indices = np.searchsorted(bigrams.bounds, positions, "right") - 1
        stride_indices = (positions - bigrams.bounds[text_indices]) // _STRIDE
        passage_counts = np.maximum((np.diff(words.bounds) - 1) // _STRIDE, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        passage_ids = passage_offsets[text_indices] + np.clip(
            [stride_indices - 1, stride_indices], 0, passage_counts[text_indices] - 1
        )
        retrieved = defaultdict(dict)
        for passage_id, entry, score in self._index.search(
            passage_ids.ravel(), np.tile(term_ids, 2), min_score
        ):
            text_idx = int(np.searchsorted(passage_offsets, passage_id, "right")) - 1
            scores = retrieved[text_idx, self._entry_items[entry]]
            start = int(passage_id - passage_offsets[text_idx]) * _STRIDE
            scores[start] = max(score, scores.get(start, 0))
        return retrieved


def _search(
    texts: DataFrame, index: ItemIndex, min_score: float, min_overlap: float
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    schema = to_arrow_schema(StructType.fromDDL(_LEAKS_SCHEMA))

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = broadcast_index.value.leaks(
            to_utf8(batch["text"]), min_score, min_overlap
        )
        rows = [
            {name: batch[name][text_idx].as_py() for name in DOC_KEY} | leak
            for text_idx, leak in matches
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    leaks = stage(map_texts(texts, search_batch, _LEAKS_SCHEMA).distinct()).rows
    broadcast_index.unpersist()
    return leaks


def _words(texts: Sequence[bytes]) -> HashedTexts:
    return hash_words([normalize_text(text) for text in texts], PUNCTUATION_TABLE)


def _split_question_answer(item: bytes) -> tuple[bytes, bytes]:
    for separator in (_ANSWER_LABEL, _QUESTION_END):
        if matches := list(separator.finditer(item)):
            return item[: matches[-1].start()], item[matches[-1].end() :]
    return item, b""


def _overlap_mask(item_words: np.ndarray, passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of the item's words covered by an n-gram that also occurs in one of the passages."""
    passage_ngrams = {
        ngram
        for passage in passages
        for ngram in hash_sliding_windows(passage, _MATCH_NGRAM_SIZE).tolist()
    }
    is_matched = [
        ngram in passage_ngrams
        for ngram in hash_sliding_windows(item_words, _MATCH_NGRAM_SIZE).tolist()
    ]
    return np.convolve(is_matched, np.ones(_MATCH_NGRAM_SIZE, int)) > 0


def _classify_leak(
    question_mask: np.ndarray, answer_mask: np.ndarray, min_overlap: float
) -> str | None:
    masks = {"question": question_mask, "answer": answer_mask}
    matched_parts = {
        name: num_matched
        for name, mask in masks.items()
        if (num_matched := mask.sum()) >= min_overlap * len(mask)
    }
    if len(matched_parts) == len(masks):
        return "both"
    return next(
        (
            name
            for name, num_matched in matched_parts.items()
            if num_matched >= _MIN_STANDALONE_WORDS
        ),
        None,
    )
