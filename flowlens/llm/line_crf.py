"""A linear-chain conditional random field that labels each line of a document good or bad.

The probability of a labelling is proportional to the exponential of its score: the unary scores of its good lines
plus a coupling for each adjacent pair with the same label. Unary scores are linear in the line features.
Forward-backward gives each line's probability of being good, and document quality is their length-weighted mean.

Only documents have labels, and a bad document may contain good lines. Training therefore fits that mean to the
label with line labels latent, using the gradient from Domke, "Implicit differentiation by perturbation" (2010).
"""

from dataclasses import dataclass

import numpy as np

from flowlens.llm.arrays import sizes_to_offsets
from flowlens.llm.line_features import FEATURES, Lines

# Clip log odds to this magnitude so that products of probabilities do not underflow.
_MAX_LOG_ODDS = 30.0
_PERTURBATION = 1e-6
# Assumed fraction of incorrect labels, which bounds the influence of any single document.
_LABEL_NOISE = 0.005


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: a weight for each of ``FEATURES``, a bias and the coupling. The untrained default scores 0.5."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    coupling: float = 0.0

    def line_quality(self, lines: Lines) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        unary_scores = lines.features() @ np.array(self.weights) + self.bias
        return forward_backward(unary_scores, self.coupling, lines.before, lines.after)[
            0
        ]


def document_quality(lines: Lines, line_quality: np.ndarray) -> np.ndarray:
    """Return the expected fraction of each document's bytes that are in good lines."""
    offsets = sizes_to_offsets(lines.counts)[:-1]
    lengths = lines.lengths
    return np.add.reduceat(line_quality * lengths, offsets) / np.add.reduceat(
        lengths, offsets
    )


def forward_backward(
    unary_scores: np.ndarray,
    coupling: float,
    lines_before: np.ndarray,
    lines_after: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return each line's probability of being good and the expected number of adjacent pairs with the same label.

    ``lines_before`` and ``lines_after`` count the preceding and following lines within the same document.
    """
    odds = np.exp(np.clip(unary_scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    pair_potential = np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    forward = odds * _forward_messages(odds, pair_potential, lines_before)
    backward = (
        odds * _forward_messages(odds[::-1], pair_potential, lines_after[::-1])[::-1]
    )
    marginal_odds = forward * backward / odds
    left = forward[lines_after > 0]
    right = backward[lines_before > 0]
    agreement_weight = pair_potential * (left * right + 1)
    return marginal_odds / (1 + marginal_odds), float(
        np.sum(agreement_weight / (agreement_weight + left + right))
    )


def fit_line_model(
    lines: Lines, labels: np.ndarray, l2: float = 0.3, steps: int = 80
) -> LineModel:
    """Minimise the cross-entropy between ``document_quality`` and ``labels``, with regularisation strength ``l2``.

    Uses resilient backpropagation (Rprop) on standardised features, which needs no learning rate.
    """
    features = lines.features().astype(np.float64)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(features))])
    parameters = np.zeros(design_matrix.shape[1] + 1)
    step_size = np.full_like(parameters, 0.05)
    direction = np.zeros_like(parameters)
    for _ in range(steps):
        grad_sign = np.sign(
            loss_gradient(parameters, design_matrix, lines, labels) + l2 * parameters
        )
        sign_changed = grad_sign * direction < 0
        step_size = np.minimum(
            step_size
            * np.select([sign_changed, grad_sign * direction > 0], [0.5, 1.2], 1.0),
            0.5,
        )
        direction = np.where(sign_changed, 0.0, grad_sign)
        parameters -= step_size * direction
    weights = parameters[:-2] / std
    return LineModel(
        tuple(weights.tolist()),
        float(parameters[-2] - weights @ mean),
        float(parameters[-1]),
    )


def loss_gradient(
    parameters: np.ndarray, design_matrix: np.ndarray, lines: Lines, labels: np.ndarray
) -> np.ndarray:
    """Return the cross-entropy gradient with respect to the ``design_matrix`` column weights, then the coupling.

    Marginals are themselves a gradient, so their Jacobian is symmetric. Perturbing each unary score by the loss
    gradient for that line's marginal therefore shifts each expectation by the loss gradient for its parameter.
    """
    unary_scores = design_matrix @ parameters[:-1]
    coupling = parameters[-1]
    positions = (lines.before, lines.after)
    marginals, agreements = forward_backward(unary_scores, coupling, *positions)
    predicted = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * document_quality(
        lines, marginals
    )
    quality_grad = (
        (1 - 2 * _LABEL_NOISE) * (predicted - labels) / (predicted * (1 - predicted))
    )
    grad_per_byte = quality_grad / np.add.reduceat(
        lines.lengths, sizes_to_offsets(lines.counts)[:-1]
    )
    perturbation = (
        _PERTURBATION * np.repeat(grad_per_byte, lines.counts) * lines.lengths
    )
    perturbed_marginals, perturbed_agreements = forward_backward(
        unary_scores + perturbation, coupling, *positions
    )
    return (
        np.append(
            (perturbed_marginals - marginals) @ design_matrix,
            perturbed_agreements - agreements,
        )
        / _PERTURBATION
    )


def _forward_messages(
    odds: np.ndarray, pair_potential: float, lines_before: np.ndarray
) -> np.ndarray:
    """Return each line's forward message: the odds of being good contributed by all preceding lines.

    Each transition maps incoming odds x to (a x + b) / (c x + d), and these maps compose by matrix multiplication.
    A prefix scan composes them by doubling, so a document with a million lines takes twenty vectorised steps.
    """
    prev_odds = np.roll(odds, 1)
    transitions = np.array(
        [
            [pair_potential * prev_odds, np.ones_like(odds)],
            [prev_odds, np.full_like(odds, pair_potential)],
        ]
    )
    transitions[:, :, lines_before == 0] = 1.0
    stride = 1
    while len(active_lines := np.flatnonzero(lines_before >= stride)):
        composed = np.einsum(
            "ijn,jkn->ikn",
            transitions.take(active_lines, axis=2),
            transitions.take(active_lines - stride, axis=2),
        )
        transitions[:, :, active_lines] = composed / composed.sum(axis=(0, 1))
        stride *= 2
    return transitions[0, 0] / transitions[1, 0]
