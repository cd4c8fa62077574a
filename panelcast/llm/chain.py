"""Forward-backward inference for linear chains with two tags, vectorized over all tokens in a batch.

The potentials are 2x2 matrices, and the forward and backward messages are their cumulative products.
Matrix multiplication is associative, so a parallel prefix scan computes them in O(log n) array operations.
"""

import numpy as np

# Clip scores to this magnitude so that the product of any two normalized matrices stays within float64 range.
MAX_SCORE = 60.0


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product.sum(axis=(0, 1))


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the odds of tag 1 after each potential matrix, starting from a uniform prior."""
    length = potentials.shape[-1]
    odds = np.ones(length + 1)
    if length > 1:
        odds[2::2] = _compute_messages(
            _normalized_matmul(potentials[..., : length - 1 : 2], potentials[..., 1::2])
        )
    (psi_00, psi_01), (psi_10, psi_11) = potentials[..., ::2]
    prev_odds = odds[:length:2]
    odds[1::2] = (psi_01 + prev_odds * psi_11) / (psi_00 + prev_odds * psi_10)
    return odds[1:]


class ChainPosterior:
    """Posterior distribution over the tags of concatenated sequences that begin at the offsets in `starts`.

    A tag sequence scores `emissions[t]` for each token `t` tagged 1, plus `transitions[a, b]` for each
    transition from tag `a` to tag `b`.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
    ) -> None:
        self.follows = np.ones(len(emissions), bool)
        self.follows[starts[starts < len(emissions)]] = False
        # Each sequence's first potential matrix has identical rows, making it independent of the previous sequence.
        self.potentials = np.where(self.follows, np.exp(transitions)[..., None], 1.0)
        self.potentials[:, 1] *= np.exp(np.clip(emissions, -MAX_SCORE, MAX_SCORE))
        self.forward = _compute_messages(self.potentials)
        self.backward = np.append(
            _compute_messages(self.potentials.swapaxes(0, 1)[..., ::-1])[::-1], 1.0
        )[1:]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token."""
        odds = self.forward * self.backward
        return odds / (1 + odds)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of tags."""
        positions = np.flatnonzero(self.follows)
        joint = self.potentials[..., positions]
        joint[1] *= self.forward[positions - 1]
        joint[:, 1] *= self.backward[positions]
        return (joint / joint.sum(axis=(0, 1))).sum(axis=-1)
