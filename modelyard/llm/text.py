"""Vectorised tokenisation and hashing over the UTF-8 bytes of a batch, avoiding a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix_hash,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, ending with the total length."""
    large_texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = large_texts.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_texts.offset : large_texts.offset + len(large_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def normalise_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces, so remaining non-ASCII bytes belong to words."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes of normalised text that are part of a letter."""
    return is_between(data, "a", "z") | (data >= 0x80)


@dataclass(frozen=True)
class Tokens:
    """The words or lines of a batch, stored as byte ranges. The tokens of text ``i`` start at ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Split on ASCII whitespace without normalising, equivalent to matching ``WORD_PATTERN``."""
        data, byte_offsets = text_bytes(texts)
        return cls._runs(
            data, byte_offsets, (data != ord(" ")) & ~is_between(data, "\t", "\r")
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> "Tokens":
        """Extract lowercase alphanumeric tokens, for matching that ignores case and punctuation."""
        data, byte_offsets = text_bytes(normalise_text(texts))
        return cls._runs(
            data, byte_offsets, is_letter(data) | is_between(data, "0", "9")
        )

    @classmethod
    def lines(cls, texts: pa.Array) -> "Tokens":
        """Split on line feeds, dropping empty lines."""
        data, byte_offsets = text_bytes(texts)
        return cls._runs(data, byte_offsets, data != ord("\n"))

    @classmethod
    def _runs(
        cls, data: np.ndarray, byte_offsets: np.ndarray, token_mask: np.ndarray
    ) -> "Tokens":
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = token_mask[:-1] & token_mask[1:]
        continues_token[byte_offsets] = False
        starts = np.flatnonzero(token_mask & ~continues_token[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(token_mask & ~continues_token[1:]) + 1,
            np.searchsorted(starts, byte_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return sizes_to_segment_ids(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, i.e. the longest window starting there."""
        return self.offsets[1:][self.owners] - np.arange(len(self))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integers or booleans for each text."""
        return segment_sums(values, self.offsets)

    def count_inside(self, positions: np.ndarray) -> np.ndarray:
        """Count the given byte positions per token. Every position must fall within a token."""
        return np.bincount(
            np.searchsorted(self.ends, positions, "right"), minlength=len(self)
        )

    def characters(self) -> np.ndarray:
        """Return the length of each token in code points."""
        return (
            self.ends
            - self.starts
            - self.count_inside(np.flatnonzero(self.data & 0xC0 == 0x80))
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``max_bytes`` bytes, read in 8-byte chunks."""
        sizes = self.ends - self.starts
        sizes = sizes if max_bytes is None else np.minimum(sizes, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        chunk_counts = (sizes + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        remaining_bytes = np.repeat(sizes, chunk_counts) - chunk_offsets
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            & BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return segment_sums(
            combine_hashes(mix_hash(chunks), remaining_bytes),
            sizes_to_offsets(chunk_counts),
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the tokens selected by ``mask`` into one space-separated string per text."""
        sizes = (self.ends - self.starts)[mask]
        token_bytes = self.data[concat_ranges(self.starts[mask], sizes)]
        selected = pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(token_bytes)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_offsets(mask)[self.offsets], selected.cast(pa.string())
            ),
            " ",
        )


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes, using prefix sums to support any window length."""

    def __init__(self, hashes: np.ndarray):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(hashes), base, np.uint64))
            for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 2**64))
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def windows(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash the window of ``length`` elements at each start. The hash is independent of the window's position."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]
