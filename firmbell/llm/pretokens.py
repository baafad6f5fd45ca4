"""Vectorized pre-tokenization of text batches, equivalent to the byte-level BPE split pattern.

Whether a match starts at a character depends only on the character classes of its nearest neighbours. Array
comparisons can therefore find all matches, about ten times faster than a regex engine.
"""

import re
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from firmbell.llm.batches import to_binary_array, flatten_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "."}


class PreTokens(NamedTuple):
    """Concatenated texts: pre-token i is ``data[cuts[i]:cuts[i + 1]]``; text j starts at pre-token ``firsts[j]``."""

    data: np.ndarray
    cuts: np.ndarray
    firsts: np.ndarray

    def values(self) -> pa.Array:
        """Return all pre-tokens as a binary array."""
        return to_binary_array(self.data, self.cuts)

    def owners(self) -> np.ndarray:
        """Return the index of each pre-token's source text."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


class Splitter:
    """Splits texts by ``SPLIT_PATTERN``. Any ``special_tokens`` are matched first and kept as single pre-tokens."""

    def __init__(self, special_tokens: Sequence[str] = ()):
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(128)

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens. The input must not contain nulls."""
        data, offsets = flatten_bytes(texts)
        token_offsets = np.flatnonzero(self.starts(data, offsets))
        return PreTokens(data, token_offsets, np.searchsorted(token_offsets, offsets))

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token in the concatenated texts, plus a final True sentinel."""
        raw = data.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        special_spans = self._special_spans(raw, offsets)
        for span in special_spans:
            is_boundary[list(span)] = True

        char_classes = self._byte_kinds(raw, data)
        is_whitespace = char_classes == _WHITE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        # Split off the last character of a whitespace run. If it is a space, it begins the next pre-token.
        is_start[:-2] |= is_last_whitespace & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_last_whitespace & (data[:-1] >= 0x80))
        is_start[
            np.where(
                data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
            )
        ] = True

        for start, end in map(re.Match.span, _CONTRACTION.finditer(raw)):
            if is_start[start] and not is_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return is_start

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if not (self._specials and self._specials.search(raw)):
            return []
        return [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in self._specials.finditer(raw, *bounds)
        ]

    def _byte_kinds(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte. Invalid UTF-8 bytes are classified as symbols."""
        classes = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8).copy()
        decode_mask = data >= 0x80
        # Keep one ASCII byte between non-ASCII runs, so invalid bytes from two runs cannot combine into a character.
        decode_mask[1:] |= decode_mask[:-1].copy()
        utf32_bytes = (
            data[decode_mask]
            .tobytes()
            .decode(errors="surrogateescape")
            .encode("utf-32-le", errors="replace")
        )
        codepoints = np.frombuffer(utf32_bytes, "<u4")
        classes[decode_mask] = np.repeat(
            self._kinds_of(codepoints),
            1 + (codepoints >= 0x80) + (codepoints >= 0x800) + (codepoints >= 0x10000),
        )
        return classes

    def _kinds_of(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify code points, resolving cache misses with the tokenizers library to match its Unicode version."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for codepoint in np.unique(codepoints[self._kinds[codepoints] == _UNKNOWN]):
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(codepoint))) == 1
            )
            self._kinds[codepoint] = next(matches, _WHITE)
        return self._kinds[codepoints]
