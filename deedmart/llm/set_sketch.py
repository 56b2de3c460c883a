"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", VLDB 2021).

Each element generates an ascending sequence of exponentially spaced points, each assigned to a random register. A
register stores its minimum point, quantized to an integer power of ``BASE``. Sketches merge by register-wise maximum,
and the probability that corresponding registers match approximates the Jaccard similarity of the sets.
"""

from __future__ import annotations

import numpy as np

from deedmart.llm.blocks import mix64

# Parameters from the paper for 16-bit registers.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 2**16 - 1


def sketch(elements: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set, given the concatenated element hashes and the set ``sizes``.

    Sampling stops for an element once its points exceed every register of its set, so most need only a few draws.
    """
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    min_points = np.full((len(sizes), n_registers), np.inf)
    elements, last_point, n_draws = mix64(elements), np.zeros(len(elements)), 0
    while len(elements):
        count = max(1, n_draws // 2)
        random_bits = mix64(
            elements + np.arange(n_draws, n_draws + count, dtype=np.uint64)[:, None]
        )
        points = last_point - np.log(
            ((random_bits >> np.uint64(32)) + 0.5) / 2**32
        ).cumsum(axis=0)
        register_idx = (
            (random_bits & np.uint64(2**32 - 1)) * np.uint64(n_registers)
            >> np.uint64(32)
        ).view(np.int64)
        np.minimum.at(
            min_points.reshape(-1),
            (set_idx * n_registers + register_idx).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_point = points[-1, active]
        n_draws = n_draws + count
    values = np.floor(1 - np.log(min_points / (RATE * n_registers)) / np.log(BASE))
    return values.clip(0, MAX_REGISTER_VALUE).astype("<u2")


def log_likelihoods(
    query: np.ndarray,
    size: int,
    others: np.ndarray,
    sizes: np.ndarray,
    grid: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of each Jaccard similarity in ``grid`` between ``query`` and each of ``others``.

    Each row peaks at the joint maximum-likelihood estimate, which uses both set sizes and the counts of greater,
    smaller and equal registers. Similarities are capped at the maximum that the set sizes allow.
    """

    def prob_greater(fraction: np.ndarray) -> np.ndarray:
        """Return the probability that a set's register is greater, given the fraction of the union unique to it."""
        return np.maximum(
            -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-12
        )

    query_frac = (size / (size + sizes))[:, None]
    other_frac = 1 - query_frac
    similarity = np.minimum(
        grid, np.minimum(query_frac / other_frac, other_frac / query_frac)
    )
    p_gt = prob_greater(query_frac - other_frac * similarity)
    p_lt = prob_greater(other_frac - query_frac * similarity)
    n_gt = (query > others).sum(axis=1, keepdims=True)
    n_lt = (query < others).sum(axis=1, keepdims=True)
    return (
        n_gt * np.log(p_gt)
        + n_lt * np.log(p_lt)
        + (len(query) - n_gt - n_lt) * np.log1p(-p_gt - p_lt)
    )
