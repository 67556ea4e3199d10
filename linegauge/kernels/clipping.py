"""Sigma clipping in integer arithmetic, so that a value exactly on a bound is always kept."""

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

_INITIAL_BOUND = 2**62


class SigmaClipResult(NamedTuple):
    """The current bounds, the number of iterations that removed values, and the latest statistics."""

    low: int = -_INITIAL_BOUND
    high: int = _INITIAL_BOUND
    rounds: int = 0
    kept: int = 0
    removed: int = 0
    mean: float = 0.0
    deviation: float = 0.0

    def narrowed(self, sums, threshold):
        """Run one clipping iteration, given the count, sum and sum of squares of the values in range."""
        count, total, sum_squares = map(int, sums)
        scaled_variance = count * sum_squares - total**2
        n_removed = max(self.kept - count, 0)
        scaled_margin = math.isqrt(math.floor(threshold**2 * scaled_variance))
        return SigmaClipResult(
            low=max(self.low, -((scaled_margin - total) // count)),
            high=min(self.high, (total + scaled_margin) // count),
            rounds=self.rounds + (n_removed > 0),
            kept=count,
            removed=self.removed + n_removed,
            mean=total / count,
            deviation=math.sqrt(scaled_variance) / count,
        )


def sigma_clip(sums_within, threshold):
    """Iteratively clip to `threshold` standard deviations around the mean until convergence.

    `sums_within(low, high)` returns the count, sum and sum of squares of the values in an inclusive
    range, and `threshold` is a Fraction of at least 1.
    """
    previous, current = None, SigmaClipResult()
    while current != previous:
        previous = current
        current = current.narrowed(sums_within(current.low, current.high), threshold)
    return current


def build_range_sums(values, counts):
    """Build a `sums_within` function from prefix sums over ascending distinct values and their counts."""
    prefix_sums = [
        list(
            accumulate(
                (count * value**power for value, count in zip(values, counts)),
                initial=0,
            )
        )
        for power in range(3)
    ]

    def sums_within(low, high):
        start = bisect_left(values, low)
        end = bisect_right(values, high)
        return [sums[end] - sums[start] for sums in prefix_sums]

    return sums_within
