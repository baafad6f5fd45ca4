"""Pack texts into blocks of normalized words and compute Rabin-Karp fingerprints of their phrases.

Each word in a block is followed by a one-byte separator: a space within a text segment, or a newline at the end of
one. A phrase is therefore a contiguous byte range that can be addressed by block index and word index.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmbell.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    slice_batches,
)
from firmbell.llm.shingles import word_hashes

BLOCK_SCHEMA = "lang string, words bigint, size bigint, packed binary"

_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_BLANK, _BREAK = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + _PHRASE_DELIMITERS, b" " + b"\n" * len(_PHRASE_DELIMITERS)
).lower()
_WORD_END = re.compile(rb"[ \n]")

# Base of the polynomial hash. It is odd, so its powers are invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def normalize_words(texts: list[bytes]) -> bytes:
    """Concatenate the texts' ASCII-lowercased words, each followed by a space, or a newline if it ends a segment."""
    data = np.frombuffer(
        bytearray(b"\n").join([*texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    keep_mask = (data != _BLANK) & (data != _BREAK)
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    last_words = np.searchsorted(word_ends, np.flatnonzero(data == _BREAK), "right") - 1
    data[word_ends[last_words[last_words >= 0]]] = _BREAK
    keep_mask[word_ends] = True
    return data[keep_mask].tobytes()


def _split_into_blocks(
    lang: str, normalized: bytes, block_bytes: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split normalized text into blocks of about ``block_bytes`` and compress them.

    Each block holds ``words`` words, plus up to ``overlap`` following words so that phrases can cross the boundary.
    """
    overlap_pattern = re.compile(rb"(?:[^ \n]++[ \n]){0,%d}" % overlap)
    start = 0
    while start < len(normalized):
        end = _WORD_END.search(
            normalized, min(start + block_bytes, len(normalized) - 1)
        ).end()
        text = (
            normalized[start : overlap_pattern.match(normalized, end).end() - 1] + b"\n"
        )
        word_count = normalized.count(b" ", start, end) + normalized.count(
            b"\n", start, end
        )
        compressed = pa.compress(text, "zstd", asbytes=True)
        yield pa.record_batch(
            {
                "lang": [lang],
                "words": [word_count],
                "size": [len(text)],
                "packed": [compressed],
            }
        )
        start = end


def build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Build single-language blocks from batches of lang and binary text. Both columns must be non-null."""
    buffers = defaultdict(bytearray)
    for batch in slice_batches(batches):
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            words = normalize_words(texts)
            if len(buffers[lang]) + len(words) > block_bytes:
                yield from _split_into_blocks(
                    lang, buffers.pop(lang), block_bytes, overlap
                )
            buffers[lang] += words
        while sum(map(len, buffers.values())) > 4 * block_bytes:
            lang_to_flush = max(buffers, key=lambda lang: len(buffers[lang]))
            yield from _split_into_blocks(
                lang_to_flush, buffers.pop(lang_to_flush), block_bytes, overlap
            )
    for lang, words in buffers.items():
        yield from _split_into_blocks(lang, words, block_bytes, overlap)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Block:
    """A decompressed row from ``build_blocks``. Phrases are identified by start word index and length in words."""

    def __init__(self, lang: str, words: int, size: int, packed: bytes):
        self.lang, self._own_words = lang, words
        self._data = np.frombuffer(
            pa.decompress(packed, size, "zstd", asbytes=True), np.uint8
        ).copy()
        word_ends = np.flatnonzero((self._data == _BLANK) | (self._data == _BREAK))
        self._goes_on = self._data[word_ends] == _BLANK
        self._data[word_ends] = _BLANK
        self._offsets = np.append(0, word_ends + 1)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return to_binary_array(self._data, self._offsets).dictionary_encode()

    @cached_property
    def _polynomials(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial prefix hashes of the words, and the inverse powers that make a range hash position-independent."""
        seed = int.from_bytes(
            hashlib.blake2b(self.lang.encode(), digest_size=8).digest()
        )
        hashes = (word_hashes(self._coded.dictionary)[0] ^ np.uint64(seed))[
            self._coded.indices.to_numpy()
        ]
        prefix_hashes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_hashes[1:])
        return prefix_hashes, _powers(_HASH_BASE_INVERSE, len(hashes))

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return each phrase's 64-bit fingerprint, which is consistent across blocks of the same language."""
        prefix_hashes, inverse_powers = self._polynomials
        return (
            prefix_hashes[starts + length] - prefix_hashes[starts]
        ) * inverse_powers[starts]

    def starts(self, length: int) -> np.ndarray:
        """Return the start indices of phrases with ``length`` words, excluding those that start in the overlap."""
        starts = np.arange(self._own_words)
        for offset in range(length - 1):
            starts = starts[self._goes_on[starts + offset]]
        return starts

    def keep_pairs(self, starts: np.ndarray) -> None:
        """Restrict subsequent phrases to bigrams that share a fingerprint with a bigram at one of ``starts``."""
        bigram_starts = self.starts(2)
        allowed_fingerprints = pa.array(self.fingerprints(starts, 2))
        self._goes_on[bigram_starts] = np.asarray(
            pc.is_in(self.fingerprints(bigram_starts, 2), allowed_fingerprints)
        )

    def tally(
        self, length: int, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted fingerprints truncated to their top ``bits``, each with a start index and occurrence count.

        Occurrences are only counted together if their words match, so a hash collision can produce multiple entries
        for one fingerprint, and even for one phrase.
        """
        starts, word_ids = self.starts(length), self._coded.indices.to_numpy()
        fingerprints = self.fingerprints(starts, length) >> np.uint64(64 - bits)
        order = np.argsort(fingerprints)
        starts = starts[order]
        run_offsets = run_starts(
            *(word_ids[offset:][starts] for offset in range(length))
        )
        return (
            fingerprints[order[run_offsets]],
            starts[run_offsets],
            np.diff(run_offsets, append=len(starts)),
        )

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the phrases as binary values of space-separated words."""
        byte_starts = self._offsets[starts]
        byte_lengths = self._offsets[starts + length] - 1 - byte_starts
        return to_binary_array(
            self._data[expand_ranges(byte_starts, byte_lengths)],
            lengths_to_offsets(byte_lengths),
        )
