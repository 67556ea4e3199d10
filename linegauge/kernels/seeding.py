"""Centre initialisation for k-means (Bahmani et al., "Scalable k-means++", VLDB 2012)."""

import numpy as np


def find_nearest_centres(points, centres):
    """Return each point's nearest centre and squared distance. Results are bit-identical however points are batched."""
    labels = np.zeros(len(points), int)
    min_sq_dists = np.full(len(points), np.inf)
    columns = np.ascontiguousarray(points.T)
    for label, centre in enumerate(centres):
        sq_dists = sum((column - value) ** 2 for column, value in zip(columns, centre))
        labels[sq_dists < min_sq_dists] = label
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return labels, min_sq_dists


def _sample_initial_centres(points, weights, count, random):
    centres, sampling_weights = [], weights
    while len(centres) < count and sampling_weights.any():
        centres.append(
            points[
                random.choice(len(points), p=sampling_weights / sampling_weights.sum())
            ]
        )
        sampling_weights = weights * find_nearest_centres(points, centres)[1]
    return np.array(centres)


def seed_centres(points, weights, count, random):
    """Run weighted k-means and return the weighted sum of squared distances and up to `count` centres."""
    centres = _sample_initial_centres(points, weights, count, random)
    cost = np.inf
    while True:
        labels, sq_dists = find_nearest_centres(points, centres)
        if weights @ sq_dists >= cost:
            return float(cost), sorted(map(tuple, centres.tolist()))
        cost, cluster_masks = weights @ sq_dists, (
            labels == label for label in np.unique(labels)
        )
        centres = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
