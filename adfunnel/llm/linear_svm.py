"""Linear support vector machines by dual coordinate descent in numpy."""

from __future__ import annotations

import numpy as np


def fit(rows: np.ndarray, y: np.ndarray, among: np.ndarray, cost: float = 4.0, passes: int = 12, seed: int = 1) -> np.ndarray:
    """Weights that separate the rows with ``y`` above 0 from the rest, of the rows numbered in ``among``.

    The last column of ``rows`` is a constant. Minimises the squared hinge loss; classes of unequal
    size weigh the same. The rows are read in place, never copied.
    """
    sign = np.where(y > 0, 1.0, -1.0)
    positive = (y[among] > 0).mean()
    ridge = np.where(y > 0, positive, 1 - positive) / cost
    norms = np.einsum("ij,ij->i", rows, rows) + ridge
    weights, duals = np.zeros(rows.shape[1]), np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(among):
            slope = sign[i] * (rows[i] @ weights) - 1 + ridge[i] * duals[i]
            moved = max(duals[i] - slope / norms[i], 0.0)
            if moved != duals[i]:
                weights += (moved - duals[i]) * sign[i] * rows[i]
                duals[i] = moved
    return weights
