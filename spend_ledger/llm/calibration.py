"""Platt scaling: calibrate classifier margins into probabilities (Platt, 1999)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps a margin to the probability `sigmoid(slope * margin + intercept)`."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, held_out: Sequence[tuple[float, float]]) -> "Calibration":
        """Fit the calibration to held-out (margin, label) pairs.

        Labels are smoothed using the class counts, so perfectly separable data does not yield probabilities of 0 or 1.
        If either class is missing, return the default calibration, which treats margins as log odds.
        """
        margins, labels = np.array(sorted(map(tuple, held_out)), float).reshape(-1, 2).T
        num_positives = labels.sum()
        num_negatives = (1 - labels).sum()
        if not num_positives or not num_negatives:
            return cls()
        targets = np.where(
            labels > 0,
            (num_positives + 1) / (num_positives + 2),
            1 / (num_negatives + 2),
        )
        features = np.column_stack([margins, np.ones(len(margins))])
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probabilities = cls(*coefficients).probability(margins)
            hessian = (features.T * probabilities * (1 - probabilities)) @ features
            coefficients -= (
                np.linalg.lstsq(
                    hessian, features.T @ (probabilities - targets), rcond=None
                )[0]
                / 2
            )
        return cls(*coefficients.tolist())

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each margin."""
        return (1 + np.tanh((self.slope * margins + self.intercept) / 2)) / 2
