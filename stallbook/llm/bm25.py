"""A BM25 inverted index searched by block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import numpy as np

from stallbook.llm.arrays import segment_ids, concat_ranges, run_offsets, segment_sums
from stallbook.llm.words import HashedTexts

_K1, _B = 1.2, 0.75
# Impacts are quantized to integers so that upper bounds and scores sum without rounding error.
_SCORE_SCALE = 1 << 30


class Bm25Index:
    """An inverted index over entries, each a sequence of hashed terms.

    Scores are normalized by each entry's self-match score, so one threshold works for both long and short entries.
    """

    def __init__(self, entries: HashedTexts, block_size: int = 8):
        self._size = len(entries.bounds) - 1
        self._terms, token_term_ids = np.unique(entries.values, return_inverse=True)
        self._postings, term_freqs = np.unique(
            self._key(token_term_ids, segment_ids(entries.bounds)), return_counts=True
        )
        term_ids, self._entries = np.divmod(self._postings, self._size)
        self._lists = run_offsets(term_ids)

        doc_freqs = np.diff(self._lists)
        lengths = np.diff(entries.bounds)
        idf = np.log1p((self._size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norms = _K1 * (1 - _B + _B * lengths / lengths.mean())
        weights = (
            idf[term_ids]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norms[self._entries])
        )
        self_scores = np.bincount(self._entries, weights)
        self._impacts = np.ceil(
            _SCORE_SCALE * weights / self_scores[self._entries]
        ).astype(np.int64)
        self._term_maxima = np.maximum.reduceat(self._impacts, self._lists[:-1])

        # A block ends at its last entry, except that a posting list's final block extends to the end of the index.
        first_postings = np.flatnonzero(concat_ranges(0, doc_freqs) % block_size == 0)
        last_postings = np.append(first_postings[1:], len(term_ids)) - 1
        self._block_maxima = np.maximum.reduceat(self._impacts, first_postings)
        self._block_ends = np.where(
            last_postings + 1 == self._lists[term_ids[last_postings] + 1],
            self._size - 1,
            self._entries[last_postings],
        )
        self._blocks = self._key(term_ids[last_postings], self._block_ends)

        self._shift = 64 - (16 * len(self._terms)).bit_length()
        self._may_hold = np.zeros(1 << (64 - self._shift), bool)
        self._may_hold[self._terms >> self._shift] = True

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the hashes that are in the index vocabulary."""
        positions = np.flatnonzero(
            self._may_hold[(hashes >> self._shift).view(np.int64)]
        )
        term_ids = np.minimum(
            np.searchsorted(self._terms, hashes[positions]), len(self._terms) - 1
        )
        is_term = self._terms[term_ids] == hashes[positions]
        return positions[is_term], term_ids[is_term]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that meets the threshold, given queries as (query id, term id) pairs.

        Each distinct pair has a cursor on a posting list. The cursors of all queries advance in vectorized steps.
        """
        scaled_threshold = max(int(threshold * _SCORE_SCALE), 1)
        results = []
        pairs = np.sort(query_ids * len(self._terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pairs[run_offsets(pairs)[:-1]], len(self._terms)
        )
        cursors = self._lists[term_ids]
        while len(cursors):
            order = np.argsort(self._key(query_ids, self._entries[cursors]))
            pivots = self._pivots(
                query_ids[order], term_ids[order], cursors[order], scaled_threshold
            )
            active = order[pivots < self._size]
            query_ids = query_ids[active]
            term_ids = term_ids[active]
            cursors = cursors[active]
            pivots = pivots[pivots < self._size]
            if not len(active):
                break

            # The blocks covering the pivot give an upper bound for it and every entry up to the earliest block end.
            query_offsets = run_offsets(query_ids)
            next_entries = self._entries[cursors]
            up_to_pivot = np.flatnonzero(next_entries <= pivots)
            prefix_offsets = np.searchsorted(up_to_pivot, query_offsets)
            pivot_keys = self._key(term_ids[up_to_pivot], pivots[up_to_pivot])
            blocks = np.searchsorted(self._blocks, pivot_keys)
            is_candidate = (
                segment_sums(self._block_maxima[blocks], prefix_offsets)
                >= scaled_threshold
            )
            next_entries[up_to_pivot] = self._block_ends[blocks] + 1
            query_starts = query_offsets[:-1]
            targets = np.where(
                is_candidate,
                pivots[query_starts] + 1,
                np.minimum.reduceat(next_entries, query_starts),
            )

            impacts = np.zeros(len(up_to_pivot), np.int64)
            is_scored = np.repeat(is_candidate, np.diff(prefix_offsets))
            impacts[is_scored] = self._impacts_at(pivot_keys[is_scored])
            scores = segment_sums(impacts, prefix_offsets)
            hits = np.flatnonzero(scores >= scaled_threshold)
            normalized_scores = np.minimum(scores[hits] / _SCORE_SCALE, 1)
            results += zip(
                query_ids[query_starts[hits]].tolist(),
                pivots[query_starts[hits]].tolist(),
                normalized_scores.tolist(),
            )

            target_keys = self._key(
                term_ids[up_to_pivot], np.repeat(targets, np.diff(prefix_offsets))
            )
            cursors[up_to_pivot] = np.searchsorted(self._postings, target_keys)
            active = cursors < self._lists[term_ids + 1]
            query_ids = query_ids[active]
            term_ids = term_ids[active]
            cursors = cursors[active]
        return results

    def _pivots(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        cursors: np.ndarray,
        scaled_threshold: int,
    ) -> np.ndarray:
        """For each sorted cursor, return the first entry where its query's summed term maxima reach the threshold."""
        query_offsets = run_offsets(query_ids)
        maxima = self._term_maxima[term_ids]
        query_starts = query_offsets[:-1]
        sizes = np.diff(query_offsets)
        upper_bounds = np.cumsum(maxima)
        upper_bounds -= np.repeat(
            upper_bounds[query_starts] - maxima[query_starts], sizes
        )
        candidates = np.where(
            upper_bounds >= scaled_threshold, self._entries[cursors], self._size
        )
        return np.repeat(np.minimum.reduceat(candidates, query_starts), sizes)

    def _impacts_at(self, keys: np.ndarray) -> np.ndarray:
        positions = np.minimum(
            np.searchsorted(self._postings, keys), len(self._postings) - 1
        )
        return np.where(self._postings[positions] == keys, self._impacts[positions], 0)

    def _key(self, major: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return major * self._size + entries
