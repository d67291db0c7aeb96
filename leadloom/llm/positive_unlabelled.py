"""Positive-unlabelled (PU) learning in NumPy.

Unlabelled examples are a mixture of positives and negatives, where `prior` is the fraction of positives. The risk on
negatives is therefore the risk of classifying the unlabelled examples as negative, minus `prior` times the risk of
classifying the positives as negative. This estimate is unbiased, but an overfitting model drives it below zero, so it
is clamped at zero (Kiryo et al., 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash

from leadloom.llm.training import Adam, sigmoid

# The learning rate decays to zero over this many full-batch steps.
STEPS = 400
LEARNING_RATE = 0.1
FOLDS = 3

LossGradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Computes the gradients of a risk with respect to the margins of the positive and the unlabelled examples."""


@dataclass(frozen=True)
class LinearModel:
    """A linear model."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row."""
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class PriorEstimator:
    """Estimates the fraction of positives in unlabelled data using best-bin estimation (Garg et al., 2021).

    Classifiers are trained to distinguish a positive sample from an unlabelled one. Above some score threshold all
    examples are positive, so the fraction of unlabelled examples above it equals the prior times the fraction of
    positives above it. The estimate needs only a histogram of `ranks`, so it scales to any number of examples. Scoring
    is out-of-fold: no example is scored by a model trained on it or on a duplicate of it.
    """

    models: list[LinearModel]
    """For each fold, the model that was trained on the other folds."""
    cuts: np.ndarray
    """Candidate thresholds: the margins of the positive sample, in ascending order."""

    @classmethod
    def fit(
        cls, positives: np.ndarray, unlabelled: np.ndarray, penalty: float
    ) -> "PriorEstimator":
        """Fit one model per fold. A fold that contains all of either sample gets a constant model."""

        def loss_gradient(
            pos_margins: np.ndarray, unl_margins: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return -sigmoid(-pos_margins) / len(pos_margins), sigmoid(
                unl_margins
            ) / len(unl_margins)

        models = []
        fallback = LinearModel(np.zeros(positives.shape[1]), 0.0)
        for fold in range(FOLDS):
            pos, unl = (
                sample[_assign_folds(sample) != fold]
                for sample in (positives, unlabelled)
            )
            models.append(
                _run_gradient_descent(pos, unl, loss_gradient, penalty)
                if len(pos) and len(unl)
                else fallback
            )
        return cls(models, np.sort(_held_out_margins(models, positives)))

    def ranks(self, features: np.ndarray) -> np.ndarray:
        """Return the number of thresholds in `cuts` at or below each row's margin."""
        return np.searchsorted(
            self.cuts, _held_out_margins(self.models, features), side="right"
        )

    def prior(self, counts: np.ndarray) -> float:
        """Estimate the class prior from the count of unlabelled examples at each rank, from 0 to `len(cuts)`."""
        num_below = np.searchsorted(self.cuts, self.cuts)
        pos_tail = 1 - num_below / len(self.cuts)
        unl_tail = 1 - np.cumsum(counts)[num_below] / counts.sum()
        error_bound = sum(
            np.sqrt(np.log(40) / (2 * size)) for size in (len(self.cuts), counts.sum())
        )
        best_bin = np.argmin((unl_tail + error_bound) / pos_tail)
        return float(min(unl_tail[best_bin] / pos_tail[best_bin], 1))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float
) -> LinearModel:
    """Fit a linear model by minimising the non-negative PU risk under the sigmoid loss, with an L2 `penalty`."""

    def loss_gradient(
        pos_margins: np.ndarray, unl_margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pos_grad = (
            -prior * sigmoid(pos_margins) * sigmoid(-pos_margins) / len(pos_margins)
        )
        unl_grad = sigmoid(unl_margins) * sigmoid(-unl_margins) / len(unl_margins)
        if negative_risk(pos_margins, unl_margins, prior) < 0:
            return -pos_grad, -unl_grad
        # The sigmoid loss is symmetric, so positives contribute the same gradient to the positive and negative risks.
        return 2 * pos_grad, unl_grad

    return _run_gradient_descent(positives, unlabelled, loss_gradient, penalty)


def negative_risk(
    pos_margins: np.ndarray, unl_margins: np.ndarray, prior: float
) -> float:
    """Return the unbiased estimate of the risk on negatives, given the positive and unlabelled margins."""
    return sigmoid(unl_margins).mean() - prior * sigmoid(pos_margins).mean()


def _assign_folds(features: np.ndarray) -> np.ndarray:
    return np.array(
        [xxhash.xxh32_intdigest(row.tobytes()) % FOLDS for row in features], np.intp
    )


def _held_out_margins(models: list[LinearModel], features: np.ndarray) -> np.ndarray:
    # Round because a row's floating-point error in a matrix product depends on the other rows in the batch.
    return np.choose(
        _assign_folds(features), [model.margins(features) for model in models]
    ).round(6)


def _run_gradient_descent(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    loss_gradient: LossGradient,
    penalty: float,
) -> LinearModel:
    # Without mean-centring, every weight would initially act as a bias and saturate the loss for all examples.
    mean = unlabelled.mean(axis=0)
    positives = positives - mean
    unlabelled = unlabelled - mean
    weights = np.zeros_like(mean)
    bias = np.zeros(1, mean.dtype)
    optimizer = Adam([weights, bias], LEARNING_RATE)
    for step in range(STEPS):
        pos_grad, unl_grad = loss_gradient(
            positives @ weights + bias, unlabelled @ weights + bias
        )
        weight_grad = pos_grad @ positives + unl_grad @ unlabelled + penalty * weights
        optimizer.rate = LEARNING_RATE * (1 - step / STEPS)
        optimizer.step([weight_grad, pos_grad.sum() + unl_grad.sum()])
    return LinearModel(weights.astype(np.float64), float(bias[0] - mean @ weights))
