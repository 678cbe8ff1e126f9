"""A BM25 inverted index that evaluates batches of threshold queries with block-max WAND (Ding and Suel, 2011).

Blocks are entry id ranges aligned across all posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013), so a query's
upper bound within a block is a simple sum, and all queries can advance their cursors in lockstep.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from modelyard.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)

BLOCK_ENTRIES = 8
# Queries are processed in batches spanning roughly this many blocks, to bound the size of intermediate arrays.
BLOCKS_PER_BATCH = 2**14
# Prevents rounding error in summed upper bounds from pruning an entry that scores exactly at the threshold.
SCORE_TOLERANCE = 1e-7

# Parallel arrays of query ids, retrieved entry ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index with per-block maxima and sorted postings encoded as ``term * n_entries + entry``.

    An impact is a term's BM25 weight in an entry, normalised by the total weight of that entry's terms. Scores
    therefore range from 0 to 1 regardless of entry length.
    """

    n_entries: int
    vocabulary: pd.Index
    postings: np.ndarray
    impacts: np.ndarray
    term_blocks: np.ndarray
    block_postings: np.ndarray
    block_numbers: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(cls, entries: Ragged, k1: float = 1.2, b: float = 0.75) -> "Bm25Index":
        """Build an index from one or more sequences of term hashes."""
        vocabulary, term_ids = np.unique(entries.values, return_inverse=True)
        postings, term_freqs = np.unique(
            term_ids * len(entries) + entries.owners, return_counts=True
        )
        term_ids, entry_ids = np.divmod(postings, len(entries))
        doc_freqs = np.bincount(term_ids)
        idf = np.log1p((len(entries) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        saturation = k1 * (1 - b + b * entries.sizes / entries.sizes.mean())
        weights = (
            idf[term_ids] * term_freqs * (k1 + 1) / (term_freqs + saturation[entry_ids])
        )
        impacts = weights / np.bincount(entry_ids, weights)[entry_ids]
        block_starts, block_sizes = find_runs(term_ids, entry_ids // BLOCK_ENTRIES)
        return cls(
            len(entries),
            pd.Index(vocabulary),
            postings,
            impacts,
            term_blocks=sizes_to_offsets(np.bincount(term_ids[block_starts])),
            block_postings=sizes_to_offsets(block_sizes),
            block_numbers=entry_ids[block_starts] // BLOCK_ENTRIES,
            block_maxima=np.maximum.reduceat(impacts, block_starts),
        )

    def least_scores(self, entries: Ragged, min_matches: np.ndarray) -> np.ndarray:
        """Return, per indexed entry, a lower bound on the score of any query matching ``min_matches`` of its values.

        A repeated term's impact is split evenly across its occurrences, and the lowest-impact occurrences are summed.
        """
        entry_ids = entries.owners
        posting_idx = np.searchsorted(
            self.postings,
            self.vocabulary.get_indexer(entries.values) * self.n_entries + entry_ids,
        )
        impacts = self.impacts[posting_idx] / np.bincount(posting_idx)[posting_idx]
        lowest_impacts = impacts[np.lexsort((impacts, entry_ids))] * (
            concat_ranges(0, entries.sizes) < min_matches[entry_ids]
        )
        return np.bincount(entry_ids, lowest_impacts, self.n_entries) - SCORE_TOLERANCE

    def search(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        threshold: float | np.ndarray,
    ) -> Hits:
        """For each query, return all entries that share a term with it and score at least ``threshold``.

        A query is the set of distinct terms in ``hashes[start:start + size]``. ``threshold`` is either a scalar or
        an array with one value per entry.
        """
        term_ids = self.vocabulary.get_indexer(hashes)
        thresholds = np.broadcast_to(threshold, self.n_entries)
        block_thresholds = (
            np.minimum.reduceat(thresholds, np.arange(0, self.n_entries, BLOCK_ENTRIES))
            - SCORE_TOLERANCE
        )
        n_blocks = len(block_thresholds)
        batch_size = max(BLOCKS_PER_BATCH // n_blocks, 1)
        hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            query_terms = term_ids[concat_ranges(starts[batch], sizes[batch])]
            pairs = np.sort(
                (sizes_to_segment_ids(sizes[batch]) << 32 | query_terms)[
                    query_terms >= 0
                ]
            )
            pairs = pairs[is_run_start(pairs)]
            group_ids, blocks = self._live_blocks(
                pairs >> 32, pairs & 0xFFFFFFFF, block_thresholds
            )
            for hit_group_ids, entry_ids, scores in self._wand(
                group_ids, blocks, block_thresholds, thresholds
            ):
                hits.append(
                    (batch_start + hit_group_ids // n_blocks, entry_ids, scores)
                )
        return tuple(map(np.concatenate, zip(*hits)))

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray, block_thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the group ids and indices of the posting blocks that survive block-max pruning.

        Blocks are grouped by (query, entry id range). A group survives if its block maxima sum to at least the block
        threshold, which is the lowest threshold of any entry in the range.
        """
        block_counts = self.term_blocks[term_ids + 1] - self.term_blocks[term_ids]
        blocks = concat_ranges(self.term_blocks[term_ids], block_counts)
        group_ids = (
            np.repeat(query_ids * len(block_thresholds), block_counts)
            + self.block_numbers[blocks]
        )
        upper_bounds = np.bincount(group_ids, self.block_maxima[blocks])
        live_idx = np.flatnonzero(
            upper_bounds[group_ids] >= block_thresholds[self.block_numbers[blocks]]
        )
        return group_ids[live_idx], blocks[live_idx]

    def _wand(
        self,
        group_ids: np.ndarray,
        blocks: np.ndarray,
        block_thresholds: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[Hits]:
        """Run WAND with one cursor per posting block, vectorized across all (query, entry id range) groups.

        With a group's cursors sorted by entry id, the pivot is the first entry at which the cumulative block maxima
        reach the block threshold; no earlier entry can qualify. Cursors behind the pivot skip ahead to it, and the
        pivot is scored once no cursor is behind it.
        """
        cursors = self.block_postings[blocks]
        while len(group_ids):
            entry_ids = self.postings[cursors] % self.n_entries
            order = np.argsort(group_ids * self.n_entries + entry_ids, kind="stable")
            group_ids = group_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entry_ids = entry_ids[order]
            starts, sizes = find_runs(group_ids)
            maxima = self.block_maxima[blocks]
            upper_bounds = np.cumsum(maxima)
            upper_bounds -= np.repeat((upper_bounds - maxima)[starts], sizes)
            is_candidate = upper_bounds >= block_thresholds[self.block_numbers[blocks]]
            pivots = np.minimum.reduceat(
                np.where(is_candidate, entry_ids, self.n_entries), starts
            )
            is_aligned = entry_ids[starts] == pivots
            scores = np.add.reduceat(
                self.impacts[cursors] * (entry_ids == np.repeat(pivots, sizes)), starts
            ).round(9)
            is_hit = is_aligned & (scores >= thresholds[entry_ids[starts]])
            yield group_ids[starts][is_hit], pivots[is_hit], scores[is_hit]
            skips = np.maximum(np.repeat(pivots + is_aligned, sizes) - entry_ids, 0)
            cursors = np.searchsorted(self.postings, self.postings[cursors] + skips)
            in_block = cursors < self.block_postings[blocks + 1]
            group_ids = group_ids[in_block]
            blocks = blocks[in_block]
            cursors = cursors[in_block]
