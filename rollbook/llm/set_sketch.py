"""SetSketch: compact registers that support HyperLogLog-style merging and MinHash-style banding.

Each element generates an ascending sequence of points with exponentially distributed spacings and
assigns them to random registers. A register stores its minimum point, quantised to a power of
`BASE`. The probability that two sets match in a register approximates their Jaccard similarity.
See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021.
"""

from __future__ import annotations

import numpy as np

from rollbook.llm.words import combine_hashes

BASE = 1.001
REGISTER_DTYPE = np.dtype("<u2")
# Poisson rate of points per register. With this rate and `BASE`, 16 bits cover any set size.
_RATE = 20.0
_POINTS_PER_BATCH = 30_000


def sketch_sets(
    hashes: np.ndarray, set_ids: np.ndarray, n_sets: int, n_registers: int
) -> np.ndarray:
    """Compute the registers of several sets from 64-bit element hashes and their set ids.

    An element stops generating points once they exceed every register of its set, so a large set
    costs little more than one point per element. All registers of an empty set are zero.
    """
    min_points = np.ones((n_sets, n_registers))
    last_points, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        n_points = min(max(_POINTS_PER_BATCH // len(hashes), 1), n_registers)
        bits = combine_hashes(
            np.arange(n_drawn, n_drawn + n_points, dtype=np.uint64)[:, None], hashes
        )
        points = np.log(((bits >> np.uint64(16)) + 0.5) / 2**48) / -(
            _RATE * n_registers
        )
        points[0] += last_points
        if n_points > 1:
            np.cumsum(points, axis=0, out=points)
        registers = (bits.view(np.int64) & 0xFFFF) * n_registers >> 16
        np.minimum.at(
            min_points.ravel(),
            (set_ids * n_registers + registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < min_points.max(1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_drawn += n_points
    levels = np.ceil(-np.log(min_points) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


class JointLikelihood:
    """Jaccard similarity likelihood for pairs of non-empty sets, given their sketches and sizes."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self._greater = np.count_nonzero(first > second, axis=1)
        self._less = np.count_nonzero(first < second, axis=1)
        self._equal = first.shape[1] - self._greater - self._less
        self._first_share = first_size / (first_size + second_size)
        self._second_share = 1 - self._first_share
        self._ceiling = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form for a base near 1."""
        u, v = self._first_share, self._second_share
        left = u * u * (self._equal + self._less)
        right = v * v * (self._equal + self._greater)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._less * self._greater * (u * v) ** 2
        )
        return (left + right - root) / (
            2 * (self._equal + self._less + self._greater) * u * v
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        u, v = self._first_share, self._second_share
        p_greater = _higher_register_probability(u - v * similarity)
        p_less = _higher_register_probability(v - u * similarity)
        outcomes = (
            (self._greater, p_greater),
            (self._less, p_less),
            (self._equal, 1 - p_greater - p_less),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def may_reach(self, threshold: float, n_sigma: float = 5.0) -> np.ndarray:
        """Return False where the set sizes or a likelihood-ratio test rule out the threshold.

        At five sigma, the false-negative rate for a pair exactly at the threshold is about 3e-7.
        """
        estimate = self.estimate()
        deviance = 2 * (self.log_likelihood(estimate) - self.log_likelihood(threshold))
        is_plausible = (estimate >= threshold) | (deviance <= n_sigma**2)
        return is_plausible & (self._ceiling >= threshold - 1e-9)


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the higher register value.

    `exclusive_fraction` is the fraction of the union that belongs only to that set.
    """
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
