"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A labeling splits a text into entity segments and single non-entity tokens. Its score is the sum of
each entity's feature weights for its kind and the transition weights between adjacent labels.
Label 0 is the non-entity (O) label, whose emission and self-transition scores are fixed at 0.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.common.arrays import parent_indices, runs
from shelfcast.llm.pii.rules import PII_KINDS, Span
from shelfcast.llm.pii.segments import FEATURE_HASH_BITS, Tokens

NUM_LABELS = len(PII_KINDS) + 1
TEXTS_PER_BATCH = 200
LEARNING_RATE = 0.5
# At the feature learning rate, transitions would become a per-entity penalty that favors long spans.
TRANSITION_LEARNING_RATE = 0.03
# Features unseen in training count against an entity, so unfamiliar text is left untagged.
UNSEEN_FEATURE_WEIGHT = -0.5
LOG_ZERO = -1e30

Example = tuple[str, list[Span]]


@dataclass(frozen=True)
class SemiMarkovCRF:
    """A CRF with `weights` indexed by (hashed feature, kind) and label-to-label `transitions`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: list[Example], epochs: int = 4) -> "SemiMarkovCRF":
        """Maximize the conditional likelihood of the labeled spans with Adagrad.

        Spans that do not match a candidate segment are treated as non-entity text.
        """
        weights = np.full(
            (1 << FEATURE_HASH_BITS, len(PII_KINDS)), UNSEEN_FEATURE_WEIGHT, np.float32
        )
        model = cls(weights, np.zeros((NUM_LABELS, NUM_LABELS)))
        weight_grad_sq_sums = np.ones_like(weights)
        transition_grad_sq_sums = np.ones((NUM_LABELS, NUM_LABELS))
        batches = [
            examples[i : i + TEXTS_PER_BATCH]
            for i in range(0, len(examples), TEXTS_PER_BATCH)
        ]
        lattices = [_Lattice(batch) for batch in batches]
        for lattice in lattices * epochs:
            # Clip the very large early gradients, which would otherwise stall all later Adagrad steps.
            weight_grad, transition_grad = (
                grad.clip(-10, 10) for grad in lattice.gradients(model)
            )
            weight_grad_sq_sums[lattice.rows] += weight_grad**2
            weights[lattice.rows] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sums[lattice.rows])
            )
            transition_grad_sq_sums += transition_grad**2
            model.transitions[:] += (
                TRANSITION_LEARNING_RATE
                * transition_grad
                / np.sqrt(transition_grad_sq_sums)
            )
            model.transitions[0, 0] = 0
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each candidate segment for each PII kind."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, texts: list[str]) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring labeling of each text."""
        tokens = Tokens(texts)
        # Prune candidates that cannot outscore non-entity tokens even with their best-case
        # transitions. They lose in every context, so pruning does not change the result.
        transitions = self.transitions
        max_transition_gain = (
            (transitions - transitions[:, :1]).max(axis=0)
            + (transitions - transitions[:1]).max(axis=1)
        )[1:]
        segments_by_text = [[] for _ in texts]
        for token_starts, token_ends, features in tokens.candidates():
            scores = self.scores(features)
            viable_indices, kind_ids = np.nonzero(scores + max_transition_gain > 0)
            token_starts = token_starts[viable_indices]
            token_ends = token_ends[viable_indices]
            text_indices, *char_offsets = tokens.locate(token_starts, token_ends)
            fields = (
                text_indices,
                token_ends,
                token_starts,
                kind_ids + 1,
                scores[viable_indices, kind_ids],
                *char_offsets,
            )
            for text_index, *segment in zip(*(field.tolist() for field in fields)):
                segments_by_text[text_index].append(segment)
        return [
            _viterbi_decode(sorted(segments), transitions.tolist()) if segments else []
            for segments in segments_by_text
        ]


def _viterbi_decode(segments: list[list], transitions: list[list[float]]) -> list[Span]:
    """Run Viterbi over segments sorted by end position, skipping non-entity tokens between them."""
    token_ends = [segment[0] for segment in segments]
    # `best_entity[i]` is the best path ending in segment i. `best_outside[i]` is the best path that
    # uses only segments before i and ends in the O label. Entries are (score, backpointer).
    best_entity, best_outside = [], [(0.0, -1)]
    for index, (_, token_start, label, score, _, _) in enumerate(segments):
        adjacent = range(
            bisect_left(token_ends, token_start),
            bisect_left(token_ends, token_start + 1),
        )
        path_score, backpointer = best_outside[adjacent.start]
        adjacent_paths = [
            (best_entity[i][0] + transitions[segments[i][2]][label], i)
            for i in adjacent
        ]
        path_score, backpointer = max(
            [(path_score + transitions[0][label], backpointer), *adjacent_paths]
        )
        best_entity.append((path_score + score, backpointer))
        exit_score = path_score + score + transitions[label][0]
        best_outside.append(
            (exit_score, index)
            if exit_score > best_outside[-1][0]
            else best_outside[-1]
        )
    spans, index = [], best_outside[-1][1]
    while index >= 0:
        _, _, label, _, start, end = segments[index]
        spans.append((PII_KINDS[label - 1], start, end))
        index = best_entity[index][1]
    return spans[::-1]


class _Lattice:
    """A lattice of all labelings of a batch of examples, with token boundaries as nodes.

    Edges for candidate segments come first, followed by one non-entity edge per token.
    """

    def __init__(self, examples: list[Example]):
        tokens = Tokens([text for text, _ in examples])
        token_starts, token_ends, features = (
            np.hstack(parts) for parts in zip(*tokens.candidates())
        )
        # All batches stay in memory, so store features as compact indices into `rows`.
        is_active = np.bincount(features.ravel()) > 0
        self.rows = np.flatnonzero(is_active)
        self._slots = (np.cumsum(is_active) - 1).astype(
            np.min_scalar_type(len(self.rows))
        )[features]
        text_indices, char_starts, char_ends = tokens.locate(token_starts, token_ends)
        gold_labels = {
            (index, *span): PII_KINDS.index(kind) + 1
            for index, (_, spans) in enumerate(examples)
            for kind, *span in spans
        }
        span_keys = zip(text_indices.tolist(), char_starts.tolist(), char_ends.tolist())
        self._gold = np.array([gold_labels.get(key, 0) for key in span_keys], np.int8)

        token_counts = np.diff(tokens.bounds)
        self._text = parent_indices(token_counts + 1)
        self._origins = tokens.bounds[:-1] + np.arange(len(token_counts))
        self._goals = self._origins + token_counts
        token_nodes = np.arange(tokens.bounds[-1]) + parent_indices(token_counts)
        self._source = np.concatenate(
            [token_starts + text_indices, token_nodes], dtype=np.int32
        )
        self._target = np.concatenate(
            [token_ends + text_indices, token_nodes + 1], dtype=np.int32
        )

        prev_labels, next_labels = np.zeros((2, len(self._text)), np.int64)
        gold_edges = np.flatnonzero(self._gold)
        prev_labels[self._target[gold_edges]] = next_labels[
            self._source[gold_edges]
        ] = self._gold[gold_edges]
        self._gold_moves = np.bincount(
            prev_labels * NUM_LABELS + next_labels, minlength=NUM_LABELS**2
        )

    def gradients(self, model: SemiMarkovCRF) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for the features in `rows` and for the transitions."""
        num_candidates = len(self._gold)
        exp_transitions = np.exp(model.transitions)
        scores = np.full((len(self._source), NUM_LABELS), LOG_ZERO)
        scores[:num_candidates, 1:], scores[num_candidates:, 0] = (
            model.scores(self.rows[self._slots]),
            0,
        )
        log_alpha = self._sweep(
            self._origins, self._source, self._target, scores, exp_transitions
        )
        log_beta = self._sweep(
            self._goals, self._target, self._source, scores, exp_transitions.T
        )
        prefix_scores = _apply_transitions(log_alpha, exp_transitions)
        suffix_scores = _apply_transitions(log_beta, exp_transitions.T)
        prefix_scores -= prefix_scores[self._goals, :1][self._text]

        log_marginals = (
            prefix_scores[self._source] + scores + suffix_scores[self._target]
        )
        errors = (
            np.eye(NUM_LABELS)[self._gold] - np.exp(log_marginals[:num_candidates])
        )[:, 1:]
        error_edges, kind_ids = np.nonzero(np.abs(errors) > 1e-4)
        flat_indices = (
            self._slots[:, error_edges].astype(np.intp) * len(PII_KINDS) + kind_ids
        )
        feature_errors = np.broadcast_to(
            errors[error_edges, kind_ids], flat_indices.shape
        )
        weight_grad = np.bincount(
            flat_indices.ravel(),
            feature_errors.ravel(),
            len(self.rows) * len(PII_KINDS),
        )

        alpha, beta = (
            np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
            for log_scores in (log_alpha, log_beta)
        )
        alpha /= ((alpha @ exp_transitions) * beta).sum(axis=1, keepdims=True)
        transition_grad = self._gold_moves.reshape(
            exp_transitions.shape
        ) - exp_transitions * (alpha.T @ beta)
        return weight_grad.reshape(-1, len(PII_KINDS)), transition_grad

    def _sweep(
        self,
        start_nodes: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        scores: np.ndarray,
        exp_transitions: np.ndarray,
    ) -> np.ndarray:
        """Run a forward or backward pass, returning the log-sum-exp of path scores by node and last label."""
        incoming = np.full((len(self._text), NUM_LABELS), LOG_ZERO)
        incoming[start_nodes, 0] = 0
        outgoing = _apply_transitions(incoming, exp_transitions)
        distance = np.abs(target - start_nodes[self._text[target]])
        order = np.lexsort((target, distance))
        for start, size in zip(*runs(distance[order])):
            edges = order[start : start + size]
            run_starts, run_lengths = runs(target[edges])
            path_scores = outgoing[source[edges]] + scores[edges]
            nodes = target[edges[run_starts]]
            max_scores = np.maximum.reduceat(path_scores, run_starts)
            weights = np.exp(
                (path_scores - np.repeat(max_scores, run_lengths, axis=0)).clip(min=-50)
            )
            incoming[nodes] = max_scores + np.log(np.add.reduceat(weights, run_starts))
            outgoing[nodes] = _apply_transitions(incoming[nodes], exp_transitions)
        return incoming


def _apply_transitions(
    log_scores: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Convert log scores indexed by the previous label into log scores indexed by the next label."""
    max_scores = log_scores.max(axis=1, keepdims=True)
    return max_scores + np.log(
        np.exp((log_scores - max_scores).clip(min=-200)) @ exp_transitions
    )
