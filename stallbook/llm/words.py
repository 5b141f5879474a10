"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

import re
import string
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallbook.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


class HashedTexts(NamedTuple):
    """Hashes for a batch of texts. The hashes of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the given ASCII separators to spaces."""
    spaces = " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + spaces).encode(),
    )


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def to_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def normalize_text(text: bytes) -> bytes:
    """Apply NFKC normalization and case folding, and replace non-ASCII punctuation with spaces."""
    if text.isascii():
        return text.lower()
    casefolded = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return _NON_ASCII_PUNCTUATION.sub(" ", casefolded).encode()


def concat_texts(
    texts: Sequence[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte array with a space around each translated text, and the offset of each leading space."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
    )
    return data, lengths_to_offsets([len(text) + 1 for text in texts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a uint64."""
    windows = np.ndarray(
        len(data) + 8, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=(1,)
    )
    return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in full, in eight-byte chunks."""
    lengths = ends - starts
    hashes = mix64(leading_bytes(data, starts, lengths))
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = leading_bytes(
        data,
        np.repeat(starts[long_spans], tail_counts) + offsets,
        np.repeat(lengths[long_spans], tail_counts) - offsets,
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_chunks) + offsets.view(np.uint64)),
        lengths_to_offsets(tail_counts),
    )
    return mix64(hashes + lengths.view(np.uint64))


def hash_words(texts: Sequence[bytes], translation_table: bytes) -> HashedTexts:
    """Hash the words of each text, splitting on the bytes that ``translation_table`` maps to spaces."""
    data, offsets = concat_texts(texts, translation_table)
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return HashedTexts(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def hash_sliding_windows(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of ``n`` words in a single sequence."""
    num_windows = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_windows]
    for offset in range(1, n):
        hashes = hashes * _GOLDEN_RATIO + word_hashes[offset : offset + num_windows]
    return hashes


def hash_ngrams(word_hashes: HashedTexts, n: int) -> HashedTexts:
    """Hash the n-grams of each text, in order. A text of 1 to ``n - 1`` words yields one zero-padded n-gram."""
    lengths = np.diff(word_hashes.bounds)
    offsets = lengths_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = word_hashes.values
    counts = np.where(lengths >= n, lengths - n + 1, lengths > 0)
    return HashedTexts(
        hash_sliding_windows(padded, n)[concat_ranges(offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )


def distinct(hashed: HashedTexts) -> HashedTexts:
    """Sort and deduplicate the hashes within each text."""
    values = hashed.values.copy()
    offsets = hashed.bounds
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return HashedTexts(values[unique_indices], np.searchsorted(unique_indices, offsets))
