"""Token counting for byte-level BPE vocabularies, with merges vectorised across all pre-tokens in a batch."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from modelyard.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
)
from modelyard.llm.batches import Columns, map_texts
from modelyard.llm.text import text_bytes

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Libraries disagree on whether recent Unicode characters are letters, so texts containing one fall back to `tokenizers`.
UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
# Bytes that vocabulary files map to the same code point. The rest map to consecutive code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

NO_MERGE = np.iinfo(np.int32).max
# Pre-tokens are deduplicated within a batch before merging, so larger batches save work.
BATCH_BYTES = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed BPE vocabulary. The rank of a merge is its index in ``pairs`` and ``merged``."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_tokens: tuple[str, ...]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        is_plain = pre_tokenizer.get("use_regex", True) and not (
            spec.get("normalizer") or pre_tokenizer.get("add_prefix_space")
        )
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = model["vocab"]
        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        code_points = {byte: byte for byte in PRINTABLE_BYTES} | {
            byte: 256 + i for i, byte in enumerate(non_printable)
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            np.array([token_ids[chr(code_points[byte])] for byte in range(256)]),
            pd.Index(
                [token_ids[left] << 32 | token_ids[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([token_ids[left + right] for left, right in merges], np.int64),
            tuple(
                sorted(
                    (token["content"] for token in spec.get("added_tokens", [])),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Each occurrence of a special token counts as one."""
        special_pattern = regex.compile(
            "|".join(map(regex.escape, self.special_tokens)) or "(?!)"
        )
        pre_tokens, n_special = [], []
        for text, has_unassigned in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, UNASSIGNED_CHAR_PATTERN).to_pylist(),
        ):
            parts, pre_tokenize = special_pattern.split(text), (
                _pre_tokenize_with_library
                if has_unassigned
                else PRE_TOKEN_PATTERN.findall
            )
            pre_tokens.append(
                pa.array(
                    [token for part in parts for token in pre_tokenize(part)],
                    pa.string(),
                )
            )
            n_special.append(len(parts) - 1)
        encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        token_counts = self._surviving_symbols(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        return (
            segment_sums(token_counts, sizes_to_offsets(list(map(len, pre_tokens))))
            + n_special
        )

    def _ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``NO_MERGE`` if there is none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self.pairs.get_indexer(
            symbols[positions] << 32 | symbols[next_positions]
        )
        return np.where(
            (ranks >= 0)
            & (next_positions > positions)
            & (segment_ids[positions] == segment_ids[next_positions]),
            ranks,
            NO_MERGE,
        )

    def _surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all BPE merges.

        Each iteration merges all occurrences of the lowest-ranked pair in each pre-token. Pre-tokens with no
        mergeable pair are dropped from later iterations.
        """
        data, byte_offsets = text_bytes(pre_tokens)
        lengths = np.diff(byte_offsets)
        symbols = self.byte_symbols[data]
        segment_ids = sizes_to_segment_ids(lengths)
        ranks = self._ranks(symbols, segment_ids, np.arange(len(symbols)))
        while len(symbols):
            starts, sizes = find_runs(segment_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != NO_MERGE
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self.merged[ranks[pair_starts]]
            np.subtract.at(lengths, segment_ids[pair_starts], 1)
            is_active[pair_starts + 1] = False
            active_positions = np.flatnonzero(is_active)
            symbols = symbols[active_positions]
            segment_ids = segment_ids[active_positions]
            ranks = ranks[active_positions]
            merged_positions = np.searchsorted(active_positions, pair_starts)
            stale_positions = np.concatenate(
                [merged_positions, merged_positions[merged_positions > 0] - 1]
            )
            ranks[stale_positions] = self._ranks(symbols, segment_ids, stale_positions)
        return lengths


def _pre_tokenize_with_library(text: str) -> list[str]:
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs such as ``aaaa``."""
    _, sizes = find_runs(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, sizes) % 2 == 0]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, without a shuffle.

    No special tokens are added and no padding or truncation is applied; null or empty texts have zero tokens.
    The vocabulary is serialised with the tasks, so executors do not need a copy of the file.
    """
    vocabulary = Vocabulary.read(tokenizer_file)

    def count_batch(texts: pa.Array) -> Columns:
        return {"n_bytes": pc.binary_length(texts), "n_tokens": vocabulary.count(texts)}

    return map_texts(
        docs, count_batch, "n_bytes long, n_tokens long", piece_bytes=BATCH_BYTES
    )
