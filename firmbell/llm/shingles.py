"""Compute each text's set of word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmbell.llm.batches import (
    map_text_segments,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(30)) * _FIRST_MIX
    hashes = (hashes ^ hashes >> np.uint64(27)) * _SECOND_MIX
    return hashes ^ hashes >> np.uint64(31)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in a binary array after ASCII lowercasing. Return the hashes and each text's word count."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts.view(pa.string())))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    # Read each word in 8-byte blocks and mix each block with its distance from the end of the word.
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    block_counts = (ends - starts + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    positions = np.repeat(
        starts - 8 * block_offsets[:-1], block_counts
    ) + 8 * np.arange(block_offsets[-1])
    remaining_bytes = np.repeat(ends, block_counts) - positions
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    prefix_sums = np.zeros(len(positions) + 1, np.uint64)
    np.cumsum(
        _mix_hashes(
            (blocks[positions] << excess_bits >> excess_bits)
            + remaining_bytes.view(np.uint64) * _GOLDEN
        ),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[block_offsets]), np.diff(
        np.searchsorted(starts, offsets)
    )


def _hash_word_windows(
    hashes: np.ndarray, word_counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``shingle_size`` word hashes. Return the window hashes and per-text offsets."""
    offsets = lengths_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[expand_ranges(offsets[:-1], word_counts)] = hashes
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(shingle_size):
        window_hashes *= _GOLDEN
        window_hashes += padded[i : i + len(window_hashes)]

    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return window_hashes[
        expand_ranges(offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``shingle_size``-word shingles as ascending signed integers.

    Words are split on ASCII whitespace. A text shorter than ``shingle_size`` has one shingle, or none if it has no words.
    """
    shingles, offsets = _hash_word_windows(
        *map_text_segments(texts, word_hashes), shingle_size
    )
    shingles = _mix_hashes(shingles).view(np.int64)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return np.split(
        shingles[unique_indices], np.searchsorted(unique_indices, offsets[1:-1])
    )
