"""Isolation tree construction and batched leaf lookup.

Method: Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. Nodes use binary heap numbering: the
root is node 1, and node k has children 2k (value <= split threshold) and 2k + 1.
"""

import numpy as np

EULER_GAMMA = 0.5772156649
LEAF = -1

_WORD_BITS = 64
# Rows per lookup chunk: small enough for their bitmasks to stay in the CPU cache.
_CHUNK_ROWS = 256


def expected_path_length(rows):
    """Return the average path length needed to isolate one of `rows` points."""
    n = np.maximum(rows, 3).astype(float)
    depth = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(rows > 2, depth, rows - 1.0)


def grow_tree(points, random):
    """Build one tree over `points`, yielding (node_id, depth, feature, cut, rows) for each node."""
    max_depth = (max(len(points), 2) - 1).bit_length()
    stack = [(1, 0, points)]
    while stack:
        node, depth, samples = stack.pop()
        low = samples.min(axis=0)
        high = samples.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            yield node, depth, LEAF, None, len(samples)
            continue
        feature = splittable_features[random.integers(len(splittable_features))]
        cut = min(
            random.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        is_left = samples[:, feature] <= cut
        stack += [
            (2 * node, depth + 1, samples[is_left]),
            (2 * node + 1, depth + 1, samples[~is_left]),
        ]
        yield node, depth, feature, cut, len(samples)


class LeafIndex:
    """Bitmask index that finds a point's leaf in every tree at once, without tree traversal.

    Each leaf is a bounding box and is assigned one bit. For each feature, a lookup table maps every
    interval between adjacent split thresholds to a bitmask of the leaves that cover it. ANDing a
    point's bitmasks leaves one bit set per tree (based on Lucchese et al., "QuickScorer", SIGIR 2015).

    `feature`, `cut` (split threshold) and `rows` (sample count) are arrays indexed by tree and node;
    `rows` is 0 where there is no node.
    """

    def __init__(self, feature, cut, rows, features):
        self.trees = len(rows)
        self.sample_path = float(expected_path_length(rows[0, 1]))
        tree_ids, leaf_ids = np.nonzero((rows > 0) & (feature == LEAF))
        low, high, path_reductions = self._climb(
            feature, cut, rows, tree_ids, leaf_ids, features
        )

        leaf_counts = np.bincount(tree_ids)
        word_counts = -(-leaf_counts // _WORD_BITS)
        bit_offsets = (np.cumsum(word_counts) - word_counts) * _WORD_BITS
        bit_positions = (
            np.arange(len(tree_ids))
            + (bit_offsets - (np.cumsum(leaf_counts) - leaf_counts))[tree_ids]
        )
        word, bit = np.divmod(bit_positions, _WORD_BITS)

        self.cuts = [
            np.unique(cut[feature == feature_idx]) for feature_idx in range(features)
        ]
        self.masks = []
        for feature_idx, cuts in enumerate(self.cuts):
            toggles = np.zeros((len(cuts) + 2, word_counts.sum()), np.uint64)
            first_interval = np.searchsorted(cuts, low[:, feature_idx], "right")
            for interval in (
                first_interval,
                np.searchsorted(cuts, high[:, feature_idx]) + 1,
            ):
                np.bitwise_xor.at(
                    toggles, (interval, word), np.uint64(1) << bit.astype(np.uint64)
                )
            self.masks.append(np.bitwise_xor.accumulate(toggles, out=toggles))

        # Each word has one slot per bit, plus a zero-valued sentinel slot for "no bit set".
        self.first_slot = np.arange(word_counts.sum()) * (_WORD_BITS + 1)
        self.saved = np.zeros((word_counts.sum() * (_WORD_BITS + 1), features))
        self.saved[self.first_slot[word] + bit] = path_reductions
        self.saved_in_all = self.saved.sum(axis=1)

    @staticmethod
    def _climb(feature, cut, rows, tree_ids, leaf_ids, features):
        """Compute each leaf's bounding box and the path length reduction from each feature's splits."""
        low = np.full((len(leaf_ids), features), -np.inf)
        high = np.full((len(leaf_ids), features), np.inf)
        path_reductions = np.zeros((len(leaf_ids), features))
        node_ids = leaf_ids.copy()
        while len(active := np.flatnonzero(node_ids > 1)):
            child = (tree_ids[active], node_ids[active])
            parent = (tree_ids[active], node_ids[active] // 2)
            leaf_feature = (active, feature[parent])
            is_right = node_ids[active] % 2 == 1
            low[leaf_feature] = np.maximum(
                low[leaf_feature], np.where(is_right, cut[parent], -np.inf)
            )
            high[leaf_feature] = np.minimum(
                high[leaf_feature], np.where(is_right, np.inf, cut[parent])
            )
            path_reductions[leaf_feature] += (
                expected_path_length(rows[parent])
                - 1
                - expected_path_length(rows[child])
            )
            node_ids[active] //= 2
        return low, high, path_reductions

    def _mean_over_trees(self, points, slot_values):
        intervals = [
            np.searchsorted(cuts, points[:, feature_idx])
            for feature_idx, cuts in enumerate(self.cuts)
        ]
        sums = np.empty((len(points), *slot_values.shape[1:]))
        for start in range(0, len(points), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            bits = self.masks[0][intervals[0][chunk]]
            for masks, interval in zip(self.masks[1:], intervals[1:]):
                bits &= masks[interval[chunk]]
            bits -= np.uint64(1)
            sums[chunk] = slot_values.take(
                self.first_slot + np.bitwise_count(bits), axis=0
            ).sum(axis=1)
        return sums / self.trees

    def scores(self, points):
        """Return anomaly scores, 2 ^ (-mean path length / expected path length); near 1 if easily isolated."""
        if not self.sample_path:
            return np.full(len(points), 0.5)
        return 2.0 ** (
            self._mean_over_trees(points, self.saved_in_all) / self.sample_path - 1
        )

    def contributions(self, points):
        """Return each feature's contribution to log2(2 * score). Positive values make a point more anomalous."""
        return self._mean_over_trees(points, self.saved) / (self.sample_path or 1.0)
