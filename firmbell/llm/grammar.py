"""Re-Pair (Larsson and Moffat, 1999): compress token ids into a grammar whose rules each expand to a symbol pair."""

import io
import struct
from typing import NamedTuple

import numpy as np

from firmbell.llm.batches import TOKEN_ID, lengths_to_offsets, expand_ranges, run_starts

# A symbol pair and its position are packed into a single 64-bit sort key.
_SYMBOL_BITS = 21
MAX_IDS = MAX_TERMINALS = 2 ** (_SYMBOL_BITS - 1)

# A rule takes three integers to store, so it only saves space when used at least four times.
MIN_USES = 4

_MERGED_SENTINEL = -1
_NUMBERS_HEADER = "<IB"


def _write_numbers(numbers: np.ndarray) -> bytes:
    """Serialise integers as a (count, bit width) header followed by one packed bit plane per bit."""
    bit_width = int(numbers.max(initial=0)).bit_length()
    int32_values = numbers.astype(np.int32)
    planes = (
        np.packbits(int32_values & (1 << bit) != 0).tobytes()
        for bit in range(bit_width)
    )
    return struct.pack(_NUMBERS_HEADER, len(numbers), bit_width) + b"".join(planes)


def _read_numbers(stream: io.BytesIO) -> np.ndarray:
    count, bit_width = struct.unpack(
        _NUMBERS_HEADER, stream.read(struct.calcsize(_NUMBERS_HEADER))
    )
    numbers = np.zeros(count, np.int32)
    for bit in range(bit_width):
        plane = np.unpackbits(
            np.frombuffer(stream.read((count + 7) // 8), np.uint8), count=count
        )
        numbers |= plane.astype(np.int32) << bit
    return numbers


class Grammar(NamedTuple):
    """Symbols below ``terminals`` are token ids. Symbol ``terminals + i`` expands to ``lefts[i]``, ``rights[i]``."""

    terminals: int
    lefts: np.ndarray
    rights: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the five fields in order, bit-packing each to the width of its largest value."""
        return b"".join(map(_write_numbers, (np.array([self.terminals]), *self[1:])))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialise a grammar written by ``to_bytes``."""
        stream = io.BytesIO(data)
        terminals, *arrays = (_read_numbers(stream) for _ in cls._fields)
        return cls(int(terminals[0]), *arrays)

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, using expansion lengths to skip symbols outside that range."""
        lengths = np.concatenate(
            [np.ones(self.terminals, np.int32), self.expansion_lengths.astype(np.int32)]
        )
        symbols = self.sequence
        offsets = (lengths_to_offsets(lengths[symbols])[:-1] - start).astype(np.int32)
        ids = np.empty(end - start, TOKEN_ID)
        while len(symbols):
            if offsets.min() < 0 or offsets.max() >= len(ids):
                in_range_idx = np.flatnonzero(
                    (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
                )
                symbols = symbols[in_range_idx]
                offsets = offsets[in_range_idx]
            is_rule = symbols >= self.terminals
            terminal_idx = np.flatnonzero(~is_rule)
            nonterminal_idx = np.flatnonzero(is_rule)
            ids[offsets[terminal_idx]] = symbols[terminal_idx]
            rules = symbols[nonterminal_idx].astype(np.int64) - self.terminals
            offsets = offsets[nonterminal_idx]
            lefts = self.lefts[rules]
            symbols = np.concatenate([lefts, self.rights[rules]])
            offsets = np.concatenate([offsets, offsets + lengths[lefts]])
        return ids


def _frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray, min_uses: int
) -> tuple[np.ndarray, ...]:
    """Return the frequent pairs starting at ``positions``, their counts, and their positions grouped by pair."""
    keys = np.sort(
        (symbols[positions] << 2 * _SYMBOL_BITS)
        | (symbols[1:][positions] << _SYMBOL_BITS)
        | positions
    )
    starts = run_starts(keys >> _SYMBOL_BITS)
    counts = np.diff(starts, append=len(keys))
    frequent_idx = np.flatnonzero(counts >= min_uses)
    starts = starts[frequent_idx]
    counts = counts[frequent_idx]
    return (
        keys[starts] >> _SYMBOL_BITS,
        counts,
        keys[expand_ranges(starts, counts)] & (2**_SYMBOL_BITS - 1),
    )


def _resolve_overlaps(
    pairs: np.ndarray, counts: np.ndarray, positions: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Return a mask of the non-overlapping pair occurrences to replace.

    Where two overlap, the more frequent pair takes priority; in a run of one symbol, every second occurrence does.
    Ties are broken by hash, so that all copies of a repeated passage are compressed in the same pass.
    """
    hashes = (
        pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)
    ).view(np.int64)
    ranks = np.empty(len(pairs), np.int32)
    ranks[np.argsort(counts << 40 | hashes)] = np.arange(1, len(pairs) + 1)
    priority = np.zeros(n_symbols + 1, np.int32)
    priority[1:][positions] = np.repeat(2 * ranks, counts) | (
        positions.astype(np.int32) & 1
    )
    return ((priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:]))[
        positions
    ]


def compress(ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Repeatedly replace frequent pairs with new symbols until no pair occurs ``min_uses`` times.

    Each pass replaces all pairs that are more frequent than those they overlap, not just the most frequent pair.
    No pair spanning the boundary within an infrequent pair can become frequent, so the active set shrinks each pass.
    """
    terminals = int(ids.max(initial=0)) + 1
    if len(ids) > MAX_IDS or terminals > MAX_TERMINALS:
        raise ValueError(f"a grammar takes up to {MAX_IDS} ids below {MAX_TERMINALS}")
    sequence = ids.astype(np.int32)
    source_idx = np.arange(len(ids), dtype=np.int32)
    symbols = ids.astype(np.int64)
    candidate_idx = np.arange(len(ids) - 1)
    rules, lengths = [np.empty(0, np.int64)], np.ones(terminals, np.int64)
    while True:
        pairs, counts, positions = _frequent_pairs(symbols, candidate_idx, min_uses)
        if not len(pairs):
            lefts, rights = np.divmod(np.concatenate(rules), 2**_SYMBOL_BITS)
            return Grammar(
                terminals,
                lefts,
                rights,
                lengths[terminals:],
                sequence[sequence != _MERGED_SENTINEL],
            )
        is_selected = _resolve_overlaps(pairs, counts, positions, len(symbols))
        uses = np.add.reduceat(
            is_selected, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
        # Defer pairs that lost too many occurrences to overlaps until the next pass, except the most frequent pair.
        is_accepted = (uses >= min_uses) | ((counts == counts.max()) & (uses > 0))
        merge_idx = positions[
            np.flatnonzero(is_selected & np.repeat(is_accepted, counts))
        ]
        new_symbols = np.repeat(
            len(lengths) + np.arange(is_accepted.sum()), uses[is_accepted]
        )
        symbols[merge_idx] = sequence[source_idx[merge_idx]] = new_symbols
        sequence[source_idx[1:][merge_idx]] = _MERGED_SENTINEL
        rules.append(pairs[is_accepted])
        lengths = np.concatenate(
            [
                lengths,
                sum(lengths[side] for side in np.divmod(rules[-1], 2**_SYMBOL_BITS)),
            ]
        )

        is_candidate = np.zeros(len(symbols), bool)
        is_candidate[positions] = True
        is_active = is_candidate | np.roll(is_candidate, 1)
        is_candidate[merge_idx], is_active[1:][merge_idx] = (
            is_candidate[1:][merge_idx],
            False,
        )
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        source_idx = source_idx[active]
        candidate_idx = np.flatnonzero(is_candidate[active])
