"""Decision tree split finding, and in-memory training of a subtree whose rows fit in one task.

Targets are vectors, and a split reduces their weighted variance. For a scalar target this is the
squared-error criterion; for one-hot classes it is the Gini criterion. Split finding uses only integer
sums and hash-based feature sampling, so a node's rows and their histogram yield the same split.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hazecast.functions.hashing import hash_to_uniform

N_BINS = 256
LEAF = -1

# Small nodes are bucketed by these sizes, padded and sorted. Above the largest size, histograms are faster.
_SORTED_NODE_SIZES = np.array([2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192])
# Split nodes in small batches so that the arrays of per-threshold sums fit in the CPU cache.
_SUM_BATCH_SIZE = 100_000
_ROW_BATCH_SIZE = 4_000
_POSITION_BITS = 23


class Subtree(NamedTuple):
    """Nodes in level order. A row goes to ``left``, or to ``left + 1`` if its ``input`` bin is at least ``cut``."""

    input: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        node = np.zeros(len(bins), dtype=np.int64)
        active = np.arange(len(bins))
        while len(active := active[self.input[node[active]] != LEAF]):
            current = node[active]
            node[active] = self.left[current] + (
                bins[active, self.input[current]] >= self.cut[current]
            )
        return self.value.reshape(len(self.left), -1)[node]


class InputDraws(NamedTuple):
    """Samples candidate features for one tree's nodes. Node 1 is the root, and node n has children 2n and 2n + 1."""

    seed: int
    tree: int
    n_tried: int

    def of(self, nodes: np.ndarray, is_varying: np.ndarray) -> np.ndarray:
        """Return a row of candidate features per node, in random order with non-constant features first."""
        sort_keys = hash_to_uniform(
            self.seed, self.tree, nodes[:, None], np.arange(is_varying.shape[1])
        )
        return np.argsort(sort_keys - is_varying, axis=1)[:, : self.n_tried]


def _group_starts(groups: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(groups[1:] != groups[:-1]) + 1)


def _differing_bits(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduceat(values, starts) ^ np.bitwise_and.reduceat(
        values, starts
    )


def _factorize_targets(targets: np.ndarray) -> np.ndarray:
    """Return an integer code for each row. Rows with equal targets share a code."""
    order = np.lexsort(targets.T)
    codes = np.zeros(len(targets), np.int32)
    codes[order[1:]] = np.diff(targets[order], axis=0).any(axis=1).cumsum()
    return codes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` without the cost of bounds checking. The indices must be in range."""
    return values.take(indices, axis=-1, mode="wrap")


def _split_score(sums: np.ndarray) -> np.ndarray:
    return np.square(sums[1:], dtype=float).sum(axis=0) / sums[0]


def find_best_splits(
    tried: np.ndarray, cells: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and threshold for each node. Ties go to the first sampled feature.

    ``tried`` holds each node's candidate features, the first of which must be non-constant.
    ``cells`` are sorted and may repeat: each is an index into the flattened ``tried`` times :data:`N_BINS`,
    plus a bin. ``sums`` has one column per cell, holding the weight followed by the weighted targets.
    """
    candidates = cells // N_BINS
    bounds = np.append(_group_starts(candidates), len(cells))
    positions = (
        np.flatnonzero((cells[1:] > cells[:-1]) & (candidates[1:] == candidates[:-1]))
        + 1
    )
    candidate = candidates[positions]
    prefix_sums = np.zeros((len(sums), len(cells) + 1), np.int64)
    np.cumsum(sums, axis=1, out=prefix_sums[:, 1:])
    boundary_sums = _take_unchecked(prefix_sums, bounds)
    left = _take_unchecked(prefix_sums, positions) - _take_unchecked(
        boundary_sums, candidate
    )
    gains = _split_score(left) + _split_score(
        _take_unchecked(np.diff(boundary_sums), candidate) - left
    )
    nodes = candidate // tried.shape[1]
    maxima = np.flatnonzero(
        gains == np.maximum.reduceat(gains, _group_starts(nodes))[nodes]
    )
    best = positions[maxima[_group_starts(nodes[maxima])]]
    return (
        tried.ravel()[candidates[best]],
        (cells[best - 1] % N_BINS + cells[best] % N_BINS + 1) // 2,
    )


def _find_best_split_positions(
    sums: np.ndarray, is_valid_split: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best candidate index and the last position on the left of its split.

    Applies the criterion of :func:`find_best_splits` to equally sized nodes. ``sums`` is indexed by position,
    term, node and candidate, and is modified in place. A subtree's sums are exactly representable as floats.
    """
    for previous, current in pairwise(sums.reshape(len(sums), -1)):
        current += previous
    left = sums[:-1]
    # An empty side gives a NaN gain, which fmax ignores.
    with np.errstate(invalid="ignore"):
        gains = _split_scores_by_position(left)
        gains += _split_scores_by_position(np.subtract(sums[-1], left, out=left))
    gains *= is_valid_split
    best = np.fmax.reduce(gains, axis=0, initial=0)
    if not best.any(axis=1).all():
        gains[~is_valid_split] = np.nan
        best = np.fmax.reduce(gains, axis=0, initial=-1)
    nodes = np.arange(len(best))
    candidates = best.argmax(axis=1)
    return candidates, (gains[:, nodes, candidates] == best[nodes, candidates]).argmax(
        axis=0
    )


def _split_scores_by_position(sums: np.ndarray) -> np.ndarray:
    weight, first, *others = sums.swapaxes(0, 1)
    scores = first * first
    for other in others:
        scores += other * other
    return np.divide(scores, weight, out=scores)


def _drop_empty_terms(sums: np.ndarray) -> np.ndarray:
    """Drop the same number of all-zero terms from each node, since deep nodes contain few classes.

    ``sums`` is indexed by node, term and position.
    """
    if sums.shape[1] == 2:
        return sums
    is_empty = ~sums.any(axis=2)
    term_indices = np.argsort(is_empty, axis=1, kind="stable")[
        :, : max(2, np.sum(~is_empty, axis=1).max())
    ]
    return sums[np.arange(len(sums))[:, None], term_indices]


def _find_splits_by_sorting(
    bins: np.ndarray,
    terms: np.ndarray,
    entries: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    tried: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best candidate index and threshold for small nodes by sorting rows on each candidate feature."""
    nodes = np.arange(len(sizes))
    positions = np.arange(sizes.max())
    # Pad smaller nodes by repeating their last row with zero weight.
    rows = starts[:, None] + np.minimum(positions, sizes[:, None] - 1)
    node_terms = np.multiply(
        terms.take(entries[rows], axis=0).swapaxes(1, 2),
        positions < sizes[:, None, None],
        order="C",
    )
    node_terms = _drop_empty_terms(node_terms)
    feature_bins = bins.take(rows, axis=0).swapaxes(1, 2).reshape(-1, len(positions))
    keys = feature_bins.take(tried + bins.shape[1] * nodes[:, None], axis=0).astype(
        np.int32
    )
    keys <<= _POSITION_BITS
    keys |= (node_terms[0].size * nodes[:, None, None] + positions).astype(np.int32)
    keys.sort()
    keys = keys.transpose(2, 0, 1).copy()
    sorted_bins = keys >> _POSITION_BITS
    offsets = (keys & (2**_POSITION_BITS - 1)).astype(np.int64)
    sums = _take_unchecked(
        node_terms.ravel(),
        offsets[:, None]
        + len(positions) * np.arange(node_terms.shape[1])[:, None, None],
    )
    candidates, last_left = _find_best_split_positions(
        sums, sorted_bins[1:] > sorted_bins[:-1]
    )
    return (
        candidates,
        (
            sorted_bins[last_left, nodes, candidates]
            + sorted_bins[last_left + 1, nodes, candidates]
            + 1
        )
        // 2,
    )


def _find_splits_by_histogram(
    bins: np.ndarray,
    terms: np.ndarray,
    entries: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    tried: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best candidate index and threshold for large nodes from histograms, skipping zero terms."""
    nodes = np.arange(len(sizes))
    cells = np.arange(tried.size).reshape(tried.shape)
    slices = [
        slice(start, start + size)
        for start, size in zip(starts.tolist(), sizes.tolist(), strict=True)
    ]
    nonzero_terms = [
        np.flatnonzero(
            terms.take(
                entries[node_slice][_group_starts(entries[node_slice])], axis=0
            ).any(axis=0)
        )
        for node_slice in slices
    ]
    sums = np.zeros((N_BINS, max(2, *map(len, nonzero_terms)), *tried.shape))
    for node, node_slice in enumerate(slices):
        for start in range(node_slice.start, node_slice.stop, _ROW_BATCH_SIZE):
            rows = slice(start, min(start + _ROW_BATCH_SIZE, node_slice.stop))
            offsets = bins[rows].take(tried[node], axis=1, mode="wrap").astype(np.int32)
            offsets *= sums[0].size
            offsets = offsets + cells[node]
            row_terms = terms.take(entries[rows], axis=0)
            for index, term in enumerate(nonzero_terms[node]):
                values, term_offsets = row_terms[:, term], offsets
                if index and len(nonzero_terms[node]) > 2:
                    nonzero_rows = np.flatnonzero(values)
                    values = values[nonzero_rows]
                    term_offsets = offsets.take(nonzero_rows, axis=0)
                np.add.at(
                    sums.ravel()[index * tried.size :],
                    term_offsets.ravel(),
                    values.repeat(tried.shape[1]),
                )
    is_nonempty = sums[:, 0] > 0
    candidates, last_left = _find_best_split_positions(sums, is_nonempty[:-1])
    first_right = (
        is_nonempty[:, nodes, candidates] & (np.arange(N_BINS)[:, None] > last_left)
    ).argmax(axis=0)
    return candidates, (last_left + first_right + 1) // 2


def _find_splits(
    bins: np.ndarray,
    terms: np.ndarray,
    entries: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    tried: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and threshold for each node.

    ``starts`` and ``sizes`` give each node's row range, and ``terms[entries]`` gives each row's terms.
    """
    (features, thresholds), buckets = np.zeros(
        (2, len(sizes)), np.int64
    ), np.searchsorted(_SORTED_NODE_SIZES, sizes)
    for bucket in np.flatnonzero(np.bincount(buckets)):
        bucket_nodes = np.flatnonzero(buckets == bucket)
        is_small = bucket < len(_SORTED_NODE_SIZES)
        bucket_nodes = bucket_nodes[np.argsort(sizes[bucket_nodes])]
        split_fn, n_positions = (
            (_find_splits_by_sorting, _SORTED_NODE_SIZES[bucket])
            if is_small
            else (_find_splits_by_histogram, N_BINS)
        )
        # All features that separate two rows have the same gain, so only the first candidate is needed.
        n_candidates = 1 if n_positions == 2 else tried.shape[1]
        batch_size = max(
            1, _SUM_BATCH_SIZE // (n_positions * n_candidates * terms.shape[1])
        )
        for batch_start in range(0, len(bucket_nodes), batch_size):
            nodes = bucket_nodes[batch_start : batch_start + batch_size]
            candidates, thresholds[nodes] = split_fn(
                bins,
                terms,
                entries,
                starts[nodes],
                sizes[nodes],
                tried[nodes, :n_candidates],
            )
            features[nodes] = tried[nodes, candidates]
    return features, thresholds


def grow_subtree(
    bins: np.ndarray,
    targets: np.ndarray,
    sums: np.ndarray,
    root: int,
    max_depth: int,
    sampler: InputDraws,
    entries: np.ndarray | None = None,
) -> Subtree:
    """Grow a subtree from ``root`` until every leaf is pure, unsplittable or at ``max_depth`` in the full tree.

    Leaves hold the weighted means of ``targets``. ``sums`` holds the per-row terms for :func:`find_best_splits`.
    If given, ``entries`` maps each row to an index into ``targets`` and ``sums``, so both can be deduplicated.
    """
    # Pad rows to whole 64-bit words to compare the bins of eight features at once.
    padded = np.zeros((len(bins), bins.shape[1] + -bins.shape[1] % 8), np.uint8)
    padded[:, : bins.shape[1]], terms, target_codes, max_nodes = (
        bins,
        sums.T.astype(float, "C"),
        _factorize_targets(targets),
        2 * len(bins),
    )
    split_arrays = (
        np.full(max_nodes, LEAF, np.int16),
        np.zeros(max_nodes, np.int16),
        np.zeros(max_nodes, np.int32),
    )
    subtree = Subtree(*split_arrays, np.zeros((max_nodes, targets.shape[1])))
    entries = np.arange(len(bins)) if entries is None else entries
    sizes = np.array([len(bins)])
    node_ids = np.array([root])
    node_indices, n_nodes = np.array([0]), 1
    while True:
        starts = sizes.cumsum() - sizes
        varying_bits = _differing_bits(padded.view(np.uint64), starts)
        is_split = (
            (_differing_bits(target_codes.take(entries), starts) > 0)
            & varying_bits.any(axis=1)
            & (node_ids < 2**max_depth)
        )
        is_active = is_split.repeat(sizes)
        if len(leaf_rows := np.flatnonzero(~is_active)):
            weights = terms[entries[leaf_rows], :1]
            leaf_starts = sizes[~is_split].cumsum() - sizes[~is_split]
            totals = np.add.reduceat(
                targets.take(entries[leaf_rows], axis=0) * weights, leaf_starts
            )
            subtree.value[node_indices[~is_split]] = totals / np.add.reduceat(
                weights, leaf_starts
            )
        if not is_split.any():
            return Subtree(*(array[:n_nodes].ravel() for array in subtree))

        rows = np.flatnonzero(is_active)
        sizes = sizes[is_split]
        node_ids = node_ids[is_split]
        node_indices = node_indices[is_split]
        tried = sampler.of(
            node_ids, varying_bits[is_split].view(np.uint8)[:, : bins.shape[1]] > 0
        )
        features, thresholds = _find_splits(
            padded, terms, entries, starts[is_split], sizes, tried
        )
        left = n_nodes + 2 * np.arange(len(sizes))
        (
            subtree.input[node_indices],
            subtree.cut[node_indices],
            subtree.left[node_indices],
        ) = (features, thresholds, left)
        goes_right = _take_unchecked(
            padded.ravel(), rows * padded.shape[1] + features.repeat(sizes)
        ) >= thresholds.repeat(sizes)
        n_right = np.add.reduceat(goes_right, sizes.cumsum() - sizes, dtype=np.int64)
        # The next level lists all left children, then all right children, keeping each node's rows contiguous.
        order = np.append(rows.compress(~goes_right), rows.compress(goes_right))
        padded = padded.take(order, axis=0)
        entries = entries.take(order)
        sizes = np.append(sizes - n_right, n_right)
        node_ids = np.append(2 * node_ids, 2 * node_ids + 1)
        node_indices, n_nodes = np.append(left, left + 1), n_nodes + 2 * len(left)
