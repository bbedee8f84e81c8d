"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.optimize import Adam, softmax
from tallyhouse.llm.pages.features import NUM_RELATIONS, BlockFeatures


@dataclass(frozen=True)
class Crf:
    """Scores a label sequence as the feature weights of blocks labelled 1 plus transition scores."""

    weights: dict[str, float]
    transitions: list[
        list[list[float]]
    ]  # Indexed by [relation][previous label][current label].

    def decode(self, page: BlockFeatures) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to 0."""
        best_scores, backpointers = (0.0, -np.inf), []
        for features, relation in zip(*page):
            from_0, from_1 = self.transitions[relation]
            emission_score = sum(self.weights.get(feature, 0.0) for feature in features)
            to_0 = best_scores[0] + from_0[0], best_scores[1] + from_1[0]
            to_1 = best_scores[0] + from_0[1], best_scores[1] + from_1[1]
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_scores = max(to_0), max(to_1) + emission_score
        labels = []
        label = int(best_scores[1] > best_scores[0])
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = int(backpointer[label])
        return labels[::-1]


def fit(
    pages: Sequence[BlockFeatures],
    labels: Sequence[Sequence[int]],
    l2_penalty: float = 0.3,
    steps: int = 150,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood. Each chain starts from label 0."""
    blocks = [features for page in pages for features in page.features]
    feature_names = sorted({feature for features in blocks for feature in features})
    feature_index = {name: i for i, name in enumerate(feature_names)}
    col_indices = np.array(
        [feature_index[name] for features in blocks for name in sorted(features)], int
    )
    row_indices = np.repeat(
        np.arange(len(blocks)), [len(features) for features in blocks]
    )
    relations = np.array(
        [relation for page in pages for relation in page.relations], int
    )
    lengths = np.array([len(page.relations) for page in pages], int)
    label_pairs = [
        2 * prev_label + label
        for page in labels
        for prev_label, label in zip([0, *page], page)
    ]
    observed = np.eye(4)[label_pairs].reshape(-1, 2, 2)

    weights = np.zeros(len(feature_names))
    transitions = np.zeros((NUM_RELATIONS, 2, 2))
    # Rare features have small gradients, so scale by 1 / sqrt(frequency) to compensate.
    grad_scale = np.bincount(col_indices, minlength=len(feature_names)) ** -0.5
    optimizer = Adam([weights, transitions], 0.5, steps)
    for _ in range(steps):
        scores = transitions[relations]
        scores[:, :, 1] += np.bincount(row_indices, weights[col_indices], len(blocks))[
            :, None
        ]
        residuals = pair_marginals(scores, lengths) - observed
        weight_grad = np.bincount(
            col_indices, residuals[:, :, 1].sum(axis=1)[row_indices], len(feature_names)
        )
        transition_grad = np.array(
            [residuals[relations == n].sum(axis=0) for n in range(NUM_RELATIONS)]
        )
        optimizer.step(
            grad_scale * (weight_grad + l2_penalty * weights),
            transition_grad + l2_penalty * transitions,
        )
    return Crf(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def pair_marginals(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each block's marginal probabilities over (previous label, current label) pairs.

    `scores` holds the log-potentials of those pairs for concatenated chains of the given `lengths`.
    The forward-backward algorithm is vectorised across all chains.
    """
    starts = np.cumsum(lengths) - lengths
    forward, backward = np.zeros((2, len(scores), 2))
    forward[starts[lengths > 0], 1] = -np.inf
    indices_by_step = [
        starts[lengths > step + 1] + step for step in range(lengths.max(initial=0) - 1)
    ]
    for idx in indices_by_step:
        forward[idx + 1] = np.logaddexp.reduce(
            forward[idx, :, None] + scores[idx], axis=1
        )
    for idx in reversed(indices_by_step):
        backward[idx] = np.logaddexp.reduce(
            scores[idx + 1] + backward[idx + 1, None, :], axis=2
        )
    joint_scores = forward[:, :, None] + scores + backward[:, None, :]
    return softmax(joint_scores.reshape(-1, 4)).reshape(-1, 2, 2)
