"""Task-local content-defined chunking, and exact reconstruction of a text's token ids from those of its chunks."""

import hashlib
import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from firmbell.llm.batches import (
    SLICE_BYTES,
    TOKEN_ID,
    map_text_segments,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from firmbell.llm.tokenizer import Encoder, TokenCache

# The rolling hash is a polynomial in this odd base over a window's bytes, each mapped to a pseudorandom value.
_WINDOW = 16
_BASE = 0x9E3779B1
_SCRAMBLED = np.frombuffer(hashlib.shake_128(b"chunks").digest(4 * 256), "<u4")

DIGEST_BYTES = 16


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the hash of the window ending at each byte. Each iteration doubles the window width."""
    hashes, width = _SCRAMBLED[data], 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] * np.uint32(pow(_BASE, width, 2**32))
        width *= 2
    return hashes


class Chunks(NamedTuple):
    """Concatenated texts delimited by ``offsets``, where chunk i is ``data[cuts[i]:cuts[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, mean_bytes: int) -> "Chunks":
        """Split at character boundaries that follow a low-hash window, skipping candidates less than one window after
        the previous candidate. A passage is therefore chunked the same way regardless of its position.
        """
        data, offsets = flatten_bytes(texts)
        candidates = [offsets]
        for start in range(0, len(data), SLICE_BYTES):
            hashes = _rolling_hashes(data[start : start + SLICE_BYTES + _WINDOW])[
                _WINDOW - 1 : -1
            ]
            positions = (
                np.flatnonzero(hashes <= (2**32 - 1) // mean_bytes) + start + _WINDOW
            )
            candidates.append(positions[data[positions] & 0xC0 != 0x80])
        positions = np.sort(np.concatenate(candidates))
        return cls(
            data,
            offsets,
            np.union1d(offsets, positions[1:][np.diff(positions) >= _WINDOW]),
        )

    def values(self) -> pa.Array:
        """Return the chunks as a binary array."""
        return to_binary_array(self.data, self.cuts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each chunk."""
        return np.searchsorted(self.offsets, self.cuts[:-1], "right") - 1

    def digests(self) -> np.ndarray:
        """Return each chunk's BLAKE2b digest as a row of two 64-bit integers."""
        view = memoryview(self.data)
        cuts = self.cuts.tolist()
        digests = (
            hashlib.blake2b(view[a:b], digest_size=DIGEST_BYTES).digest()
            for a, b in zip(cuts, cuts[1:])
        )
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


class Reused(NamedTuple):
    """Token ``ids`` of independently encoded chunks, with byte offsets into the concatenated texts: ``places`` holds
    each token's start, and ``joins`` holds each chunk's start and end. Both offset arrays are sorted ascending.
    """

    ids: np.ndarray = np.empty(0, TOKEN_ID)
    places: np.ndarray = np.empty(0, np.int64)
    joins: np.ndarray = np.empty(0, np.int64)

    def between(self, start: int, end: int) -> "Reused":
        """Return the tokens and chunk boundaries in the byte range, with offsets relative to ``start``."""
        token_slice, boundary_slice = (
            slice(*np.searchsorted(offsets, [start, end]))
            for offsets in (self.places, self.joins)
        )
        return Reused(
            self.ids[token_slice],
            self.places[token_slice] - start,
            self.joins[boundary_slice] - start,
        )


class Decoder:
    """Decodes token ids to bytes using a byte-level BPE tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        alphabet = sorted(ByteLevel.alphabet())
        # Visible Latin-1 characters map to their own byte; higher code points map to the remaining bytes in order.
        visible = [ord(character) for character in alphabet if ord(character) < 256]
        char_to_byte = dict(
            zip(alphabet, visible + sorted(set(range(256)).difference(visible)))
        )
        self._specials = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        regular_tokens = (
            (token, token_id)
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in self._specials
        )
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in regular_tokens
        } | self._specials
        # The last entry is an empty sentinel for all out-of-vocabulary ids.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self.short_id = np.min_scalar_type(len(self._tokens))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the tokens and the offsets that delimit each token."""
        return flatten_bytes(self._tokens.take(np.minimum(ids, len(self._tokens) - 1)))


class ChunkCodec(Decoder):
    """Extends ``Decoder`` with encoding that reuses the token ids of pre-encoded chunks where possible."""

    def __init__(self, definition: str):
        super().__init__(definition)
        encoder = Encoder(definition)
        self._splitter = encoder.splitter
        self._memo = TokenCache(encoder.encode_pre_token)
        self._stretches_are_safe = not any(
            b" " in special or b"\n" in special for special in self._specials.values()
        )

    def encode(
        self, texts: pa.Array, reused: Reused = Reused()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text, keeping all valid ``reused`` ids."""
        offset = 0

        def encode_segment(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            nonlocal offset
            start, offset = offset, offset + len(flatten_bytes(values)[0])
            return self._repaired(values, reused.between(start, offset))

        return (
            map_text_segments(texts, encode_segment)
            if self._stretches_are_safe
            else encode_segment(texts)
        )

    def _repaired(
        self, texts: pa.Array, reused: Reused
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, re-encoding around chunk boundaries wherever the full-text and chunk pre-tokens differ.

        BPE merges never cross a pre-token boundary, so the ids match exactly from the first common pre-token on.
        """
        pre_tokens = self._splitter.split(texts)
        if not len(reused.ids):
            ids, offsets = self._memo.encode(pre_tokens.values())
            return ids, np.diff(offsets[pre_tokens.firsts])

        chunked_start_mask = self._splitter.starts(
            pre_tokens.data,
            np.union1d(pre_tokens.cuts[pre_tokens.firsts], reused.joins),
        )
        cuts_before = np.searchsorted(
            np.flatnonzero(chunked_start_mask), pre_tokens.cuts
        )
        reused_counts = np.diff(np.searchsorted(reused.places, pre_tokens.cuts))
        can_reuse = (
            chunked_start_mask[pre_tokens.cuts[:-1]]
            & chunked_start_mask[pre_tokens.cuts[1:]]
            & (np.diff(cuts_before) == 1)
            & (reused_counts > 0)
        )
        new_ids, new_offsets = self._memo.encode(pre_tokens.values().filter(~can_reuse))

        counts = reused_counts.copy()
        counts[~can_reuse] = np.diff(new_offsets)
        is_reused = np.repeat(can_reuse, counts)
        ids = np.empty(len(is_reused), TOKEN_ID)
        ids[is_reused], ids[~is_reused] = (
            reused.ids[np.repeat(can_reuse, reused_counts)],
            new_ids,
        )
        return ids, np.diff(lengths_to_offsets(counts)[pre_tokens.firsts])
