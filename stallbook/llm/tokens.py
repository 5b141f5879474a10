"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Between tasks, a text's token ids are serialized as one binary value of little-endian unsigned 32-bit integers.
"""

import codecs
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stallbook.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)
from stallbook.llm.words import leading_bytes, mix64

ID_TYPE = np.dtype("<u4")
_SLOT_BITS = 21
_REMEMBERED_IDS = 8 << 20
_MAX_CACHE_KEY_BYTES = 15

_LETTER, _WORD_END, _VISIBLE = 1, 2, 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
] |= _LETTER
_BYTE_CLASSES[list(b".,;:!?\n")] |= _WORD_END
# UTF-8 leading bytes of characters that are never whitespace.
_BYTE_CLASSES[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] |= _VISIBLE

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest to U+0100 and above.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# A plain word contains only these letters, with an optional leading space. The pattern matches their UTF-8 bytes.
_PLAIN_LETTERS = [
    letter
    for letter in map(chr, (*range(128), *range(0xC0, 0x100)))
    if letter.isalpha()
]
_PLAIN_WORD = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
# Candidate equivalents of a tokenizer's normalizer and pre-tokenizer for plain words.
_PLAIN_FORMS = (str, lambda words: words.replace(" ", "").lower())

# Synthetic inputs used to check that a fast path doesn't change the tokenizer's output.
_PROBE_TEXTS = (
    "It's one of the 1,024 probes.  Of the\n\n two, été...\tnaïve! I 'll go; so?\n日本語 a.b, e.g. end.\r\n x \n",
    *(f"{letter} {letter}x{letter}" for letter in _PLAIN_LETTERS),
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id.

    If ``specials_as_text`` is set, special tokens that appear in the input are encoded as ordinary text.
    """

    definition: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        directory: str | None = None,
        specials_as_text: bool = False,
    ):
        """Load a vocabulary from ``directory`` (default: ``$TOKENIZER_DIR``). Executors don't need the file."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, specials_as_text)


class Encoder:
    """A caching encoder that produces the same ids as the underlying tokenizer, several times faster.

    Texts are split before a word's leading space, and between a letter and trailing punctuation, so that token ids
    can be cached per word. On a cache miss, plain words are passed directly to the tokenizer's model. Each of these
    two fast paths is enabled only if it reproduces the tokenizer's output on the probe texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._model = self._tokenizer.model
        self._end_id = vocabulary.end_id
        self.largest_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())

        added_token_probes = [
            f"a{token.content}b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [*_PROBE_TEXTS, *added_token_probes]
        expected_ids = [
            token_id
            for probe in probes
            for token_id in (*self._ids_of(probe), self._end_id)
        ]
        for fast_paths in (
            *((True, normalizer) for normalizer in (*_PLAIN_FORMS, None)),
            (False, None),
        ):
            self._cuts_words, self._plain_form = fast_paths
            self._forget()
            if self.encode(pa.array(probes))[0].tolist() == expected_ids:
                break

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with the end id after each text. Nulls count as empty."""
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            byte_classes = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASSES), np.uint8
            )
            is_boundary[:-2] = (data[:-1] == ord(" ")) & (
                byte_classes[1:] & _VISIBLE > 0
            )
            is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (
                byte_classes[1:] & _WORD_END > 0
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        starts, counts = self._locate(data, word_offsets)
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(
            self._ids[concat_ranges(starts, counts)], offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        """Reset the cache. Each slot holds a word packed into two uint64s, its ``_ids`` offset and its token count."""
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self._ids, self._used = np.empty(_REMEMBERED_IDS, ID_TYPE), 0

    def _locate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's ``_ids`` offset and token count. Misses are encoded, and cached if short enough."""
        if self._used > _REMEMBERED_IDS:
            self._forget()
        lengths = np.diff(offsets)
        head = leading_bytes(data, offsets[:-1], lengths)
        tail = leading_bytes(data, offsets[:-1] + 8, lengths - 8)
        tail = tail << 8 | np.minimum(lengths, _MAX_CACHE_KEY_BYTES + 1).view(np.uint64)
        slots = (mix64(head ^ mix64(tail)) >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero((entries[:, 0] != head) | (entries[:, 1] != tail))

        words = to_binary(data, offsets).take(misses).dictionary_encode()
        token_spans = self._store(words.dictionary)[words.indices.to_numpy()]
        entries[misses] = np.column_stack([head[misses], tail[misses], token_spans])
        cacheable = misses[lengths[misses] <= _MAX_CACHE_KEY_BYTES]
        self._slots[slots[cacheable]] = entries[cacheable]
        return entries[:, 2].astype(np.int64), entries[:, 3].astype(np.int64)

    def _store(self, words: pa.Array) -> np.ndarray:
        """Encode the words, append their token ids to ``_ids``, and return each word's offset and token count."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(False) & (
            self._plain_form is not None
        )
        word_bytes = words.to_numpy(False)
        encoded = [
            self._ids_of(word.decode(errors="replace"))
            for word in word_bytes[~is_plain]
        ]
        if is_plain.any():
            normalized = self._plain_form(
                b"\n".join(word_bytes[is_plain]).decode()
            ).encode()
            byte_level_words = codecs.charmap_decode(
                normalized, "strict", _BYTE_CHARACTERS
            )[0].split(_BYTE_CHARACTERS[ord("\n")])
            encoded += [
                [token.id for token in tokens]
                for tokens in map(self._model.tokenize, byte_level_words)
            ]
        offsets = self._used + lengths_to_offsets(list(map(len, encoded)))
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] - len(self._ids)))
        self._ids[self._used : offsets[-1]], self._used = (
            np.fromiter(chain.from_iterable(encoded), ID_TYPE),
            offsets[-1],
        )
        token_spans = np.empty((len(words), 2), np.uint64)
        token_spans[np.argsort(is_plain, kind="stable")] = np.column_stack(
            [offsets[:-1], np.diff(offsets)]
        )
        return token_spans

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(vocabulary)
