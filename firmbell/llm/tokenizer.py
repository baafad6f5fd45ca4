"""Encode text with a byte-level BPE file from the tokenizers library, caching the token ids of each pre-token."""

import codecs
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from firmbell.llm.batches import (
    TOKEN_ID,
    map_text_segments,
    lengths_to_offsets,
    cache_per_worker,
    expand_ranges,
    iter_text_segments,
)
from firmbell.llm.pretokens import PreTokens, Splitter

# The concatenated token ids of several texts, and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]

MEMO_BYTES = 2**25

# A byte-level vocabulary maps bytes that are not visible Latin-1 characters to code points starting at U+0100.
_RESPELT = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_SPELLING = "".join(chr(_RESPELT.get(byte, byte)) for byte in range(256))


def vocabulary_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class TokenCache:
    """LRU cache of token ids by word. Evicts half of its entries when it exceeds ``MEMO_BYTES``."""

    def __init__(self, encode_word: Callable[[bytes], list[int]]):
        self._encode_word = encode_word
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, TOKEN_ID)
        self._offsets = np.zeros(1, np.int64)
        self._last_used = np.empty(0, np.int32)
        self._calls = 0

    def encode(self, words: pa.Array) -> Encoded:
        """Return the token ids for a binary array of words, encoding only the distinct cache misses."""
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > MEMO_BYTES:
            retained_indices = np.argsort(-self._last_used, kind="stable")[
                : len(self._words) // 2
            ]
            self._ids, self._offsets = self._gather(retained_indices)
            self._words, self._last_used = (
                self._words.take(retained_indices),
                self._last_used[retained_indices],
            )
        dict_encoded = words.dictionary_encode()
        return self._gather(
            self._entries(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        token_ids = []
        end_offsets = []
        for word in new_words.to_numpy(zero_copy_only=False):
            token_ids += self._encode_word(word)
            end_offsets.append(len(token_ids))
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.array(end_offsets, np.int64)]
        )
        self._ids = np.concatenate([self._ids, np.array(token_ids, TOKEN_ID)])
        self._calls += 1
        self._last_used = np.pad(self._last_used, (0, len(misses)))
        self._last_used[cache_indices] = self._calls
        return cache_indices

    def _gather(self, cache_indices: np.ndarray) -> Encoded:
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return self._ids[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    As in the tokenizers library, a special token's string within a text is encoded as that token.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        special_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self.splitter = Splitter(list(special_tokens))
        self._special_ids = {
            token.encode(): [token_id] for token, token_id in special_tokens.items()
        }
        self._spans_words = any(
            " " in token or "\n" in token for token in special_tokens
        )
        self._model = tokenizer.model
        self._memo = TokenCache(self.encode_pre_token)

    def encode_pre_token(self, pre_token: bytes) -> list[int]:
        """Return the underlying tokenizer's ids for a single pre-token."""
        byte_level_text, _ = codecs.charmap_decode(pre_token, "strict", _SPELLING)
        return self._special_ids.get(pre_token) or [
            token.id for token in self._model.tokenize(byte_level_text)
        ]

    def split_by_stretch(self, texts: pa.Array) -> Iterator[tuple[slice, PreTokens]]:
        """Yield the source row slice and pre-tokens of each segment from ``iter_text_segments``."""
        for row_slice, segment in (
            [(slice(0, None), texts)]
            if self._spans_words
            else iter_text_segments(texts)
        ):
            yield row_slice, self.splitter.split(segment)

    def encode_documents(self, texts: pa.Array, end_id: int) -> Encoded:
        """Encode each text and append ``end_id`` to its token ids."""
        token_ids, counts = (
            self._encode(texts)
            if self._spans_words
            else map_text_segments(texts, self._encode)
        )
        return np.insert(token_ids, np.cumsum(counts), end_id), lengths_to_offsets(
            counts + 1
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = self.splitter.split(texts)
        token_ids, offsets = self._memo.encode(pre_tokens.values())
        return token_ids, np.diff(offsets[pre_tokens.firsts])


def read_byte_level_definition(path: str) -> str:
    """Read and validate a local tokenizer file, returning its contents.

    Raises ValueError unless the file defines a standard byte-level BPE, the only kind that ``Splitter`` supports.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_standard_byte_level
        or has_unsupported_flags
        or config.get("normalizer")
        or config["model"].get("dropout")
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE that splits unchanged text by the usual pattern"
        )
    return definition


def load_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for a per-worker cached ``Encoder`` built from ``read_byte_level_definition(path)``."""
    return cache_per_worker(spark, Encoder, read_byte_level_definition(path))
