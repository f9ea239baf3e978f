"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

The threshold is fixed, so pruning decisions are independent of each other. The checks that WAND's cursors would perform
sequentially are therefore vectorised over a whole batch of queries, at block granularity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quadmill.llm.batches import RaggedArray, concat_ranges, run_start_mask

# Queries are processed in batches that touch about this many blocks, to bound memory use during a search.
_BLOCKS_PER_BATCH = 1 << 18
# Floating-point tolerance for upper bounds, which are summed in a different order than scores.
_EPSILON = 1e-9


class BlockMaxIndex(NamedTuple):
    """Posting lists split into blocks spanning ``block_size`` items, with the maximum weight per list and per block.

    ``terms`` is sorted, and a term's id is its index in that array. ``lists`` holds the block ids of each term, and
    ``blocks`` holds the item ids in each of those blocks. ``weights`` is aligned with ``blocks.values``.
    """

    terms: np.ndarray
    lists: RaggedArray
    list_max: np.ndarray
    blocks: RaggedArray
    block_max: np.ndarray
    weights: np.ndarray
    block_size: int
    block_count: int

    @classmethod
    def build(
        cls, item_terms: RaggedArray, weights: np.ndarray, block_size: int = 8
    ) -> BlockMaxIndex:
        """Build the index from each item's distinct terms. Bounds are tightest if adjacent items have similar weights."""
        order = np.argsort(item_terms.values, kind="stable")
        terms = item_terms.values[order]
        items = item_terms.owners()[order]
        weights = weights[order]
        block_starts = np.flatnonzero(
            run_start_mask(terms) | run_start_mask(items // block_size)
        )
        blocks = RaggedArray(items, np.append(block_starts, len(items)))
        block_max = RaggedArray(weights, blocks.offsets).reduce(np.maximum)
        list_starts = np.flatnonzero(run_start_mask(terms[block_starts]))
        lists = RaggedArray(
            items[block_starts] // block_size, np.append(list_starts, len(block_starts))
        )
        list_max = RaggedArray(block_max, lists.offsets).reduce(np.maximum)
        block_count = len(item_terms.sizes()) // block_size + 1
        return cls(
            terms[block_starts][list_starts],
            lists,
            list_max,
            blocks,
            block_max,
            weights,
            block_size,
            block_count,
        )

    def search(
        self, queries: RaggedArray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return (query index, item index, score) for every match that scores at least ``threshold``.

        Each query is a list of distinct term ids.
        """
        # A query has a pivot only if the maximum weights of its posting lists sum to at least the threshold.
        upper_bounds = RaggedArray(
            self.list_max[queries.values], queries.offsets
        ).reduce(np.add)
        candidates = np.flatnonzero(upper_bounds >= threshold - _EPSILON)
        costs = (
            RaggedArray(self.lists.sizes()[queries.values], queries.offsets).reduce(
                np.add
            )
            + self.block_count
        )
        hits = []
        for batch in np.split(
            candidates,
            np.flatnonzero(np.diff(np.cumsum(costs[candidates]) // _BLOCKS_PER_BATCH))
            + 1,
        ):
            sizes = queries.offsets[batch + 1] - queries.offsets[batch]
            rows, items, scores = self._search_blocks(
                RaggedArray.of_sizes(
                    queries.values[concat_ranges(queries.offsets[batch], sizes)], sizes
                ),
                threshold,
            )
            hits += zip(batch[rows].tolist(), items.tolist(), scores.tolist())
        return hits

    def _search_blocks(
        self, queries: RaggedArray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Shallow pointer movement: sum the block maxima without reading any postings.
        starts = self.lists.offsets[queries.values]
        sizes = self.lists.offsets[queries.values + 1] - starts
        blocks = concat_ranges(starts, sizes)
        query_block_keys = (
            np.repeat(queries.owners() * self.block_count, sizes)
            + self.lists.values[blocks]
        )
        candidates = np.flatnonzero(
            (
                np.bincount(query_block_keys, self.block_max[blocks])
                >= threshold - _EPSILON
            )[query_block_keys]
        )

        # Deep pointer movement: read the postings of the blocks that could reach the threshold.
        starts = self.blocks.offsets[blocks[candidates]]
        sizes = self.blocks.offsets[blocks[candidates] + 1] - starts
        postings = concat_ranges(starts, sizes)
        query_item_keys = (
            np.repeat(query_block_keys[candidates], sizes) * self.block_size
            + self.blocks.values[postings] % self.block_size
        )
        scores = np.bincount(query_item_keys, self.weights[postings])
        hit_keys = np.flatnonzero(scores >= threshold)
        return (
            *np.divmod(hit_keys, self.block_count * self.block_size),
            scores[hit_keys],
        )
