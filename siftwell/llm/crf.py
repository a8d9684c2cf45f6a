"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging."""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
IMPOSSIBLE_SCORE = -1e4

_BATCH_SEQUENCES = 128
_LEARNING_RATE = 0.3
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class LinearChainCRF:
    """Per-feature weights for BEGIN and INSIDE (OUTSIDE is fixed at 0) and a tag transition matrix.

    Sequences are scored with an implicit OUTSIDE tag at each end.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each token's BEGIN and INSIDE scores, given one row of feature ids per template."""
        return sum(self.weights.take(row, axis=0) for row in features)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence.

        Every span on the best path scores higher than tagging its tokens OUTSIDE. If no segment containing a token can
        do so, even with best-case transitions, that token must be OUTSIDE and the sequence can be split there.
        Running Viterbi on the remaining segments gives the same result as running it on the full sequence.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_entry = relative_transitions.max(axis=0)
        max_exit = relative_transitions[BEGIN:, OUTSIDE].max()
        gains = np.maximum(
            emissions[:, 0] + max_entry[BEGIN], emissions[:, 1] + max_entry[INSIDE]
        )
        prefix_sums = np.append(0, np.cumsum(gains))
        max_segment_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        is_candidate = max_segment_gain + max_exit > -1e-3

        tags = np.full(len(emissions), OUTSIDE, np.int8)
        for start, end in (
            np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            tags[start:end] = self.viterbi(emissions[start:end])
        return tags

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        """Return the Viterbi path, breaking ties in the order OUTSIDE, BEGIN, INSIDE."""
        incoming = self.transitions.T.tolist()
        scores, backpointers = [0.0, -np.inf, -np.inf], []
        for begin, inside in [
            *emissions.tolist(),
            (IMPOSSIBLE_SCORE, IMPOSSIBLE_SCORE),
        ]:
            path_scores = [
                [score + weight for score, weight in zip(scores, incoming[tag])]
                for tag in TAGS
            ]
            backpointers.append([row.index(max(row)) for row in path_scores])
            scores = [
                max(row) + emission
                for row, emission in zip(path_scores, (0.0, begin, inside))
            ]
        tags = [OUTSIDE]
        for prev_tags in backpointers[:0:-1]:
            tags.append(prev_tags[tags[-1]])
        return tags[:0:-1]

    def marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on a time-major batch; return tag marginals and expected transition counts."""
        scores = np.concatenate(
            [np.zeros_like(emissions[..., :1]), emissions], axis=2, dtype=float
        )
        potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward, backward = np.empty((2, len(potentials) + 1, *potentials.shape[1:]))
        forward[0], backward[-1] = np.eye(len(TAGS))[OUTSIDE], 1
        for step, potential in enumerate(potentials):
            unscaled = forward[step] @ exp_transitions * potential
            scale = unscaled.sum(axis=1, keepdims=True)
            forward[step + 1] = unscaled / scale
            potential /= scale
        for step in reversed(range(len(potentials))):
            backward[step] = (potentials[step] * backward[step + 1]) @ exp_transitions.T
        pair_counts = exp_transitions * np.tensordot(
            forward[:-1], potentials * backward[1:], axes=([0, 1], [0, 1])
        )
        return forward[1:] * backward[1:], pair_counts


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    feature_count: int,
    epochs: int = 6,
) -> LinearChainCRF:
    """Fit a CRF deterministically by maximising the L2-regularised conditional likelihood with AdaGrad."""
    model = LinearChainCRF(
        np.zeros((feature_count, 2), np.float32), np.zeros((len(TAGS), len(TAGS)))
    )
    model.transitions[OUTSIDE, INSIDE] = IMPOSSIBLE_SCORE
    weight_accumulator = np.ones(model.weights.shape)
    transition_accumulator = np.ones(model.transitions.shape)

    batches = []
    for sequence_ids in np.array_split(
        np.argsort(lengths, kind="stable"), len(lengths) // _BATCH_SEQUENCES + 1
    ):
        # Pad every sequence by at least one token. Padding can only be tagged OUTSIDE.
        steps = np.arange(lengths[sequence_ids].max() + 1)[:, None]
        token_mask = steps < lengths[sequence_ids]
        token_indices = (starts[sequence_ids] + steps)[token_mask]
        labels = np.full(token_mask.shape, OUTSIDE)
        labels[token_mask] = tags[token_indices]
        feature_ids, inverse = np.unique(
            features[:, token_indices], return_inverse=True
        )
        batches.append((token_mask, np.eye(len(TAGS))[labels], feature_ids, inverse))

    rng = np.random.default_rng(0)
    for batch_index in np.concatenate(
        [rng.permutation(len(batches)) for _ in range(epochs)]
    ):
        token_mask, labels, feature_ids, inverse = batches[batch_index]
        emissions = np.full((*token_mask.shape, 2), IMPOSSIBLE_SCORE)
        emissions[token_mask] = model.emissions(feature_ids[inverse])
        marginals, expected_pairs = model.marginals(emissions)

        errors = (labels - marginals)[token_mask][:, BEGIN:]
        gradient = np.column_stack(
            [
                np.bincount(inverse.ravel(), np.tile(error, len(inverse)))
                for error in errors.T
            ]
        )
        gradient -= _L2_PENALTY * model.weights[feature_ids]
        weight_accumulator[feature_ids] += gradient**2
        model.weights[feature_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_accumulator[feature_ids])
        )

        gradient = (
            np.tensordot(np.roll(labels, 1, axis=0), labels, axes=([0, 1], [0, 1]))
            - expected_pairs
        )
        transition_accumulator += gradient**2
        model.transitions[:] += (
            _LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
        )
    return model


def tagged_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last token of each span."""
    return np.flatnonzero(tags == BEGIN), np.flatnonzero(
        (tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)
    )
