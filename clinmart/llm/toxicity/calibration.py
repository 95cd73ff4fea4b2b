"""Calibrate segment scores to probabilities using the extreme-value statistics of clean text.

In n tokens of clean text, about K n exp(-lambda s) maximal segments score at least s (Karlin and
Altschul, 1990). This expected count, the E-value, makes scores comparable across text lengths.
"""

from dataclasses import dataclass, replace

import numpy as np

from clinmart.llm.toxicity.lexicon import SCORE_SCALE

# Prevents a degenerate tail fit when the top clean segments all have the same score.
_MIN_SCALE = 0.25 * SCORE_SCALE
_NEWTON_STEPS = 50
_RIDGE = 1e-3


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_sigmoid(evidence: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a slope and intercept by Platt scaling. Smoothed targets keep them finite for separable classes."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.column_stack((evidence, np.ones(len(is_toxic))))
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predictions = _sigmoid(features @ weights)
        hessian = (
            features.T * predictions * (1 - predictions)
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (predictions - targets) + _RIDGE * weights
        )
        weights -= step / max(1.0, np.abs(step).max())
    return weights


@dataclass(frozen=True)
class Calibration:
    """Parameters of the clean-text score tail and of the sigmoid that maps a text's total surprisal to a probability."""

    decay: float = 1 / SCORE_SCALE
    log_rate: float = 0.0
    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    def fit(
        cls,
        text_indices: np.ndarray,
        scores: np.ndarray,
        lengths: np.ndarray,
        is_toxic: np.ndarray,
    ) -> "Calibration":
        """Fit on out-of-fold segment scores of labelled texts. If either class is missing, the result always predicts 0."""
        if is_toxic.all() or not is_toxic.any():
            return cls()
        # The tail threshold is the score exceeded by one segment per two clean texts.
        tail_scores = np.sort(np.append(scores[~is_toxic[text_indices]], 0))[::-1][
            : (~is_toxic).sum() // 2 + 1
        ]
        decay = 1 / max((tail_scores - tail_scores[-1]).mean(), _MIN_SCALE)
        tail_model = cls(
            decay,
            np.log(len(tail_scores) / max(lengths[~is_toxic].sum(), 1))
            + decay * tail_scores[-1],
        )
        slope, intercept = _fit_sigmoid(
            tail_model._evidence(text_indices, scores, lengths), is_toxic
        )
        if slope < 0:
            slope, intercept = _fit_sigmoid(np.zeros(len(is_toxic)), is_toxic)
        return replace(tail_model, slope=slope, intercept=intercept)

    def log_e_values(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log of the expected number of segments reaching each score in clean text of the given length."""
        return self.log_rate + np.log(lengths) - self.decay * scores

    def _evidence(
        self, text_indices: np.ndarray, scores: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        surprisal = np.maximum(-self.log_e_values(scores, lengths[text_indices]), 0)
        return np.log1p(np.bincount(text_indices, surprisal, len(lengths)))

    def probability(
        self, text_indices: np.ndarray, scores: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each text is toxic, based on all its segments with an E-value below 1."""
        return _sigmoid(
            self.slope * self._evidence(text_indices, scores, lengths) + self.intercept
        )
