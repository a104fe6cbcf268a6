"""Class-factored log-bilinear model (Mnih and Teh, 2012), trained with noise-contrastive estimation.

The context embeddings are projected by position-specific matrices and summed into a predicted
embedding. Its dot products with the class embeddings, and with the target embeddings within a
class, are added to the unigram log probabilities. Two small softmaxes then normalize exactly over
all symbols.
"""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.common.arrays import sizes_to_offsets, concat_ranges, runs

CLASS_SIZE = 128
NOISE_SAMPLES = 8
# Examples of the same class are grouped to share noise samples. Each step processes many groups.
GROUP_SIZE = 32
GROUPS_PER_STEP = 96
LEARNING_RATE = 0.08
SCORING_BATCH_SIZE = 1024


class LogBilinearModel:
    """Log-bilinear model over symbols with unigram `masses`, padded to a multiple of `CLASS_SIZE`.

    One weight matrix stacks the context embeddings, target embeddings, class embeddings and
    position matrices. At initialization the model is exactly the unigram model.
    """

    def __init__(self, masses: np.ndarray, context_size: int, width: int):
        self.context = context_size
        num_symbols = len(masses)
        num_classes = len(masses) // CLASS_SIZE
        self._targets, self._classes, self._mixing = np.cumsum(
            [num_symbols, num_symbols, num_classes]
        )
        rng = np.random.default_rng(0)
        self.weights = np.zeros(
            (self._mixing + context_size * width, width), np.float32
        )
        self.weights[:num_symbols] = rng.normal(0, 0.1, (num_symbols, width))
        self.weights[self._mixing :] = np.tile(np.eye(width), (context_size, 1))

        masses_by_class = masses.reshape(num_classes, CLASS_SIZE)
        self._class_prior = (masses_by_class.sum(axis=1) / masses.sum()).astype(
            np.float32
        )
        self._member_prior = (
            masses_by_class / masses_by_class.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        self._mass_before = np.append(0, np.cumsum(masses))

    def lifts(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return ln(normalized model probability / unigram probability) for each target."""
        log_ratios = np.empty(len(targets), np.float32)
        class_embeddings = self.weights[self._classes : self._mixing]
        order, class_starts, class_counts = _group_by_class(targets)
        for class_start, class_end in zip(class_starts, class_starts + class_counts):
            class_id = targets[order[class_start]] // CLASS_SIZE
            member_embeddings = self.weights[self._targets + class_id * CLASS_SIZE :][
                :CLASS_SIZE
            ]
            for start in range(class_start, class_end, SCORING_BATCH_SIZE):
                batch = order[start : min(start + SCORING_BATCH_SIZE, class_end)]
                _, predicted = self._predict(contexts[batch])
                log_ratios[batch] = _log_prob_ratio(
                    class_embeddings @ predicted.T, self._class_prior, class_id
                ) + _log_prob_ratio(
                    member_embeddings @ predicted.T,
                    self._member_prior[class_id],
                    targets[batch] % CLASS_SIZE,
                )
        return log_ratios

    def train(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        grad_sq_sums: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one shuffled Adagrad pass, accumulating squared gradients per row in `grad_sq_sums`."""
        shuffled = rng.permutation(len(targets))
        order, _, class_counts = _group_by_class(targets[shuffled])
        padded_offsets = sizes_to_offsets(-(-class_counts // GROUP_SIZE) * GROUP_SIZE)
        groups = np.full(padded_offsets[-1], -1)
        groups[concat_ranges(padded_offsets[:-1], class_counts)] = shuffled[order]
        groups = rng.permutation(groups.reshape(-1, GROUP_SIZE))

        width = self.weights.shape[1]
        flat_indices = np.empty(self.weights.shape, np.intp)
        for start in range(0, len(groups), GROUPS_PER_STEP):
            batch = groups[start : start + GROUPS_PER_STEP]
            sparse_grads = list(
                self._gradients(contexts[batch], targets[batch], batch >= 0, rng)
            )
            is_active = np.zeros(len(self.weights), bool)
            for rows, _ in sparse_grads:
                is_active[rows] = True
            active_rows = np.flatnonzero(is_active)
            update = np.zeros((len(active_rows), width), np.float32)
            flat_indices[active_rows] = np.arange(update.size).reshape(update.shape)
            for rows, grad in sparse_grads:
                # Unpickled weights propagate a copy of their dtype, which makes `add.at` very slow.
                flat_grad = grad.ravel().view(np.float32)
                np.add.at(
                    update.ravel(), flat_indices.take(rows, axis=0).ravel(), flat_grad
                )
            grad_sq_sums[active_rows] += np.einsum("ij,ij->i", update, update) / width
            update *= (LEARNING_RATE / np.sqrt(grad_sq_sums[active_rows] + 0.1))[
                :, None
            ]
            self.weights[active_rows] = self.weights.take(active_rows, axis=0) + update

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projection = self.weights[self._mixing :]
        inputs = self.weights.take(contexts, axis=0).reshape(-1, len(projection))
        predicted = inputs @ projection
        # Adding a constant lets the first weight of each output embedding act as its bias.
        predicted[:, 0] += 1
        return inputs, predicted

    def _gradients(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        valid_mask: np.ndarray,
        rng: np.random.Generator,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, gradients) of the NCE objective for the target class and class member.

        The unigram prior is both part of the model and the noise distribution, so it cancels in the odds.
        """
        inputs, predicted = self._predict(contexts)
        predicted = predicted.reshape(*targets.shape, -1)
        class_start = targets[:, :1] // CLASS_SIZE * CLASS_SIZE
        noise_members = self._draw(class_start, class_start + CLASS_SIZE, rng)
        noise_classes = self._draw(0 * class_start, self._targets, rng) // CLASS_SIZE
        predicted_grad = np.zeros_like(predicted)
        for true_rows, noise_rows in (
            (self._classes + targets // CLASS_SIZE, self._classes + noise_classes),
            (self._targets + targets, self._targets + noise_members),
        ):
            true_embeddings, noise_embeddings = (
                self.weights.take(rows, axis=0) for rows in (true_rows, noise_rows)
            )
            true_score_grad = (
                valid_mask
                * (
                    1
                    - _nce_data_probability(
                        np.einsum("gtw,gtw->gt", predicted, true_embeddings)
                    )
                )
            )[..., None]
            noise_score_grad = _nce_data_probability(
                predicted @ np.ascontiguousarray(noise_embeddings.mT)
            )
            noise_score_grad *= -valid_mask[..., None].astype(np.float32)
            predicted_grad += true_score_grad * true_embeddings
            predicted_grad += noise_score_grad @ noise_embeddings
            yield true_rows, true_score_grad * predicted
            yield noise_rows, noise_score_grad.mT @ predicted
        predicted_grad = predicted_grad.reshape(len(inputs), -1)
        yield contexts, predicted_grad @ self.weights[self._mixing :].T
        yield np.arange(self._mixing, len(self.weights)), inputs.T @ predicted_grad

    def _draw(
        self, start: np.ndarray, end: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample noise symbols for each group from `start:end`, in proportion to unigram mass."""
        shape = len(start), NOISE_SAMPLES
        samples = rng.uniform(self._mass_before[start], self._mass_before[end], shape)
        return np.minimum(np.searchsorted(self._mass_before, samples, "right"), end) - 1


def _group_by_class(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    class_ids = (targets // CLASS_SIZE).astype(np.uint16)
    order = np.argsort(class_ids, kind="stable")
    return order, *runs(class_ids[order])


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each scored sample comes from the data rather than the noise."""
    return 1 / (1 + NOISE_SAMPLES * np.exp(np.minimum(-scores, 50)))


def _log_prob_ratio(
    scores: np.ndarray, prior: np.ndarray, target_rows: np.ndarray | int
) -> np.ndarray:
    """Return the target row's prior-weighted log softmax minus its log prior, for each column."""
    scores -= scores.max(axis=0)
    return scores[target_rows, np.arange(scores.shape[1])] - np.log(
        prior @ np.exp(scores, out=scores)
    )
