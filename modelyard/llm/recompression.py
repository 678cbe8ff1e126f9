"""Recompression (Jez, 2015): each round replaces runs of symbols, then pairs of symbols, with new symbols.

A new symbol's name is a hash of the symbols it replaces. A hash of the name and the round number determines whether
a symbol is the left or right side of a pair. All tasks therefore assign the same names without sharing a dictionary,
and identical word sequences produce identical symbols except near their boundaries. Each symbol records its context,
the range of words that determines whether it forms, which identifies exactly the symbols a boundary can affect.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from modelyard.llm.arrays import combine_hashes, mix_hash, find_runs


@dataclass(frozen=True)
class Symbols:
    """Parallel arrays of symbols. Each covers words ``[start, end)`` and forms wherever its context ``[low, high)`` occurs."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> "Symbols":
        """Create one symbol per word, with only that word as its context."""
        starts = np.arange(len(hashes), dtype=np.int32)
        return cls(hashes, starts, starts + 1, starts, starts + 1)

    def __len__(self) -> int:
        return len(self.names)

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return a copy of the symbols at the given indices."""
        return Symbols(*(column[indices] for column in vars(self).values()))

    def compress_runs(self, words: np.ndarray) -> tuple["Symbols", np.ndarray]:
        """Collapse each run of equal symbols into one. Return the result and the indices of the new symbols."""
        run_starts, run_lengths = find_runs(self.names)
        last_indices = run_starts + run_lengths - 1
        lows = np.minimum.reduceat(self.lows, run_starts)
        highs = np.maximum.reduceat(self.highs, run_starts)
        starts = self.starts[run_starts]
        ends = self.ends[last_indices]
        merged = Symbols(
            self.names[run_starts],
            starts,
            ends,
            np.minimum(lows, starts - 1),
            np.maximum(highs, ends + 1),
        )
        new_indices = np.flatnonzero(run_lengths > 1)
        merged.names[new_indices] = combine_hashes(
            merged.names[new_indices], run_lengths[new_indices]
        )
        # One adjacent word is enough context to establish a run boundary, unless that word could continue the run.
        ambiguous = np.flatnonzero(words[starts - 1] == words[ends - 1])
        merged._depend_on(ambiguous, self, run_starts[ambiguous] - 1)
        ambiguous = np.flatnonzero(words.take(ends, mode="wrap") == words[starts])
        merged._depend_on(ambiguous, self, last_indices[ambiguous] + 1)
        return merged, new_indices

    def compress_pairs(self, round_number: int) -> tuple["Symbols", np.ndarray]:
        """Merge each adjacent left-right pair into one symbol. Return the result and the indices of the new symbols."""
        is_left = mix_hash(self.names + round_number) >= 2**63
        is_second = np.concatenate([[False], is_left[:-1] & ~is_left[1:], [False]])
        first_indices = np.flatnonzero(~is_second[:-1])
        merged = self.take(first_indices)
        # Whether a symbol is paired depends on the next symbol if it is a left one, and on the previous one otherwise.
        merged._depend_on(
            slice(None), self, first_indices + 2 * is_left[first_indices] - 1
        )
        new_indices = np.flatnonzero(is_second[first_indices + 1])
        merged.names[new_indices] = combine_hashes(
            merged.names[new_indices], self.names[first_indices[new_indices] + 1]
        )
        merged.ends[new_indices] = self.ends[first_indices[new_indices] + 1]
        return merged, new_indices

    def _depend_on(
        self,
        indices: np.ndarray | slice,
        previous_level: "Symbols",
        neighbours: np.ndarray,
    ) -> None:
        """Extend the contexts at ``indices`` in place to include those of their neighbours in the previous level.

        A missing neighbour is treated as lying just outside the word sequence.
        """
        lows = np.concatenate(
            [[-1], previous_level.lows, previous_level.ends[-1:]], dtype=np.int32
        )
        highs = np.concatenate(
            [[0], previous_level.highs, previous_level.ends[-1:] + 1], dtype=np.int32
        )
        self.lows[indices] = np.minimum(self.lows[indices], lows[neighbours + 1])
        self.highs[indices] = np.maximum(self.highs[indices], highs[neighbours + 1])


def interior_symbols(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the symbols whose context fits in ``window`` words, level by level, until no more can form."""
    symbols = Symbols.of_words(words)
    yield symbols
    for round_number in count():
        symbols, new_indices = symbols.compress_runs(words)
        yield _filter_within_window(symbols.take(new_indices), window)
        symbols, new_indices = symbols.compress_pairs(round_number)
        yield _filter_within_window(symbols.take(new_indices), window)
        if len(symbols) == 1 or (symbols.highs - symbols.lows > window).all():
            return


def select_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor name and anchor occurrence ID for each sliding window of words.

    The anchor is the longest symbol whose context lies inside the window, with ties broken by name, level and
    position. It depends only on the window's words, so identical windows have the same anchor at the same offset.
    """
    n_windows = len(words) - window + 1
    if n_windows < 1:
        return words[:0], np.zeros(0, np.uint32)
    levels = [vars(level).values() for level in interior_symbols(words, window)]
    symbols = Symbols(*map(np.concatenate, zip(*levels)))
    lengths = np.minimum(symbols.ends - symbols.starts, 255).astype(np.uint64)
    ranks = (
        lengths << 56
        | symbols.names >> 40 << 32
        | np.arange(len(symbols), dtype=np.uint64)
    )
    first_windows = np.maximum(symbols.highs - window, 0)
    last_windows = np.minimum(symbols.lows, n_windows - 1)
    anchor_indices = _max_covering_rank(
        first_windows, last_windows + 1, ranks, n_windows
    ).astype(np.uint32)
    return symbols.names[anchor_indices], anchor_indices


def _filter_within_window(symbols: Symbols, window: int) -> Symbols:
    return symbols.take(np.flatnonzero(symbols.highs - symbols.lows <= window))


def _max_covering_rank(
    starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each position, the maximum rank among the ranges ``[start, end)`` that cover it.

    This is a reverse sparse table: each range is inserted as two blocks of power-of-two width, and each block then
    propagates its rank down to its two halves.
    """
    sizes = ends - starts
    max_ranks = np.zeros(length, np.uint64)
    for power in reversed(range(int(sizes.max()).bit_length())):
        width = 2**power
        max_ranks[width:] = np.maximum(max_ranks[width:], max_ranks[: length - width])
        range_indices = np.flatnonzero(sizes >> power == 1)
        np.maximum.at(max_ranks, starts[range_indices], ranks[range_indices])
        np.maximum.at(max_ranks, ends[range_indices] - width, ranks[range_indices])
    return max_ranks
