"""An inverted index that retrieves all items above a score threshold using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from hazecast.llm.arrays import offsets_to_parent_indices, find_run_offsets

_THRESHOLD = 1 - 1e-6


class BlockMaxIndex:
    """Posting lists of ``(term, item, impact)``, with the maximum impact per list and per block.

    Terms are 64-bit hashes and item ids are zero-based. An item is retrieved when the impacts of a query's
    distinct terms sum to at least 1, so each item's impacts must already be divided by its own threshold.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        n_items: int,
        block_size: int = 16,
    ) -> None:
        self._terms, list_ids = np.unique(terms, return_inverse=True)
        self._maybe_indexed = np.zeros(2 ** (len(self._terms).bit_length() + 4), bool)
        self._maybe_indexed[self._low_bits(self._terms)] = True
        # Every list ends with a sentinel posting (item id n_items) that marks its cursor as exhausted.
        self._end, self._stride = n_items, n_items + 1
        codes = np.concatenate(
            [
                list_ids * self._stride + items,
                np.arange(len(self._terms)) * self._stride + n_items,
            ]
        )
        order = np.argsort(codes)
        self._codes, self._impacts = (
            codes[order],
            np.append(impacts, np.zeros(len(self._terms)))[order],
        )
        self._items = self._codes % self._stride

        offsets = find_run_offsets(self._codes // self._stride)
        self._firsts, self._list_max = offsets[:-1], np.maximum.reduceat(
            self._impacts, offsets[:-1]
        )
        parents = offsets_to_parent_indices(offsets)
        block_offsets = find_run_offsets(
            parents, (np.arange(len(codes)) - offsets[parents]) // block_size
        )
        self._block_last = self._codes[block_offsets[1:] - 1]
        self._block_max = np.maximum.reduceat(self._impacts, block_offsets[:-1])

    def lists_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the indexed terms in ``terms`` and their posting list ids."""
        positions = np.flatnonzero(self._maybe_indexed[self._low_bits(terms)])
        list_ids = np.minimum(
            np.searchsorted(self._terms, terms[positions]), len(self._terms) - 1
        )
        found = self._terms[list_ids] == terms[positions]
        return positions[found], list_ids[found]

    def retrieve(
        self, queries: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, item) pairs that reach the threshold, given each query's posting list ids.

        All queries advance in lockstep, so each WAND step is a few vectorized operations over the cursors.
        """
        pairs = np.sort(queries * len(self._terms) + list_ids)
        queries, list_ids = np.divmod(
            pairs[find_run_offsets(pairs)[:-1]], max(1, len(self._terms))
        )
        items = self._items[self._firsts[list_ids]]
        hits = [np.zeros((2, 0), np.int64)]
        while len(queries):
            order = np.argsort(queries * self._stride + items)
            queries = queries[order]
            list_ids = list_ids[order]
            items = items[order]
            pivots = self._pivots(queries, list_ids, items)
            active = (pivots < self._end) & (items < self._end)
            queries = queries[active]
            list_ids = list_ids[active]
            items = items[active]
            pivots = pivots[active]
            offsets = find_run_offsets(queries)
            starts = offsets[:-1]
            parents = offsets_to_parent_indices(offsets)
            up_to_pivot = items <= pivots

            # Score the pivot only if its block-max upper bound reaches the threshold.
            pivot_codes = list_ids * self._stride + pivots
            blocks = np.searchsorted(self._block_last, pivot_codes)
            is_candidate = (
                np.add.reduceat(self._block_max[blocks] * up_to_pivot, starts)
                >= _THRESHOLD
            )
            to_score = np.flatnonzero(up_to_pivot & is_candidate[parents])
            postings = np.searchsorted(self._codes, pivot_codes[to_score])
            impacts = self._impacts[postings] * (
                self._codes[postings] == pivot_codes[to_score]
            )
            matched = starts[
                np.bincount(parents[to_score], impacts, len(starts)) >= _THRESHOLD
            ]
            hits.append(np.stack([queries[matched], pivots[matched]]))

            # Otherwise skip ahead: no item can qualify until a current block ends or another list contributes.
            skip_to = np.minimum.reduceat(
                np.where(
                    up_to_pivot, self._block_last[blocks] % self._stride + 1, items
                ),
                starts,
            )
            targets = np.minimum(
                np.where(is_candidate, pivots[starts] + 1, skip_to), self._end
            )[parents[up_to_pivot]]
            items[up_to_pivot] = self._items[
                np.searchsorted(
                    self._codes, list_ids[up_to_pivot] * self._stride + targets
                )
            ]
        return tuple(np.concatenate(hits, axis=1))

    def _pivots(
        self, queries: np.ndarray, list_ids: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return each cursor's pivot: its query's first item where the cumulative list maxima reach the threshold."""
        offsets = find_run_offsets(queries)
        max_impacts = self._list_max[list_ids]
        parents = offsets_to_parent_indices(offsets)
        running_totals = np.cumsum(max_impacts)
        meets_threshold = (
            running_totals - (running_totals - max_impacts)[offsets[parents]]
            >= _THRESHOLD
        )
        return np.minimum.reduceat(
            np.where(meets_threshold, items, self._end), offsets[:-1]
        )[parents]

    def _low_bits(self, terms: np.ndarray) -> np.ndarray:
        return terms.view(np.int64) & (len(self._maybe_indexed) - 1)
