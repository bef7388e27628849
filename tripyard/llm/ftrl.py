"""FTRL-proximal logistic regression over binary features (McMahan et al., 2013)."""

import math
from dataclasses import dataclass

import numpy as np

from tripyard.llm.ragged import Ragged

# Prior probability of the positive class, weighted as a single observation.
_PRIOR_SHARE = 0.1


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with a per-coordinate learning rate of `alpha / (beta + sqrt(sum of squared gradients))`.

    The `l1` and `l2` penalties apply per epoch, so increasing `epochs` does not weaken them.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 6

    def fit(
        self, examples: Ragged, labels: np.ndarray, num_features: int
    ) -> tuple[np.ndarray, float]:
        """Return the fitted weights and bias. Each example must list distinct feature indices."""
        num_positives = int(labels.sum())
        base_logit = math.log(
            (num_positives + _PRIOR_SHARE)
            / (len(labels) - num_positives + 1 - _PRIOR_SHARE)
        )
        # The bias is an unregularized feature appended to every example.
        rows = list(zip(examples.ended_with(num_features).each(), labels.tolist()))
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z = np.zeros(num_features + 1)
        n = np.zeros(num_features + 1)
        for epoch in range(1, self.epochs + 1):
            for indices, label in rows:
                active_z, active_n = z[indices], n[indices]
                sqrt_n = np.sqrt(active_n)
                weights = self._weights(active_z, sqrt_n, epoch)
                gradient = logistic(base_logit + weights.sum()) - label
                active_n += gradient * gradient
                z[indices] = (
                    active_z
                    + gradient
                    - (np.sqrt(active_n) - sqrt_n) / self.alpha * weights
                )
                n[indices] = active_n
        weights = self._weights(z, np.sqrt(n), self.epochs)
        return weights[:-1], base_logit + float(weights[-1])

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray, epoch: int) -> np.ndarray:
        """Apply the closed-form proximal step. A feature weight is 0 while `|z| <= l1 * epoch`."""
        shrinkage = z.clip(-self.l1 * epoch, self.l1 * epoch)
        denominator = (self.beta + sqrt_n) / self.alpha
        shrinkage[-1] = 0.0
        denominator[:-1] += self.l2 * epoch
        return (shrinkage - z) / denominator


def logistic(margin: float) -> float:
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * math.tanh(margin / 2)
