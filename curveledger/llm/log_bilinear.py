"""A log-bilinear language model over a fixed number of vocabulary units, trained by noise-contrastive estimation (NCE).

The context embeddings are linearly projected to a predicted embedding. A unit's score is the dot product of its own
embedding with that prediction, plus a bias (Mnih and Teh, "A Fast and Simple Algorithm for Training Neural
Probabilistic Language Models", 2012). The output layer is a class-factored softmax, so exact normalisation takes two
small matrix products per token (Baltescu and Blunsom, "Pragmatic Neural Language Modelling in Machine Translation",
2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from curveledger.llm.batches import find_run_bounds


@dataclass(frozen=True)
class ModelSettings:
    """Model architecture and training hyperparameters."""

    classes: int = 64
    members: int = 64
    dimensions: int = 16
    context: int = 3
    noise_samples: int = 8
    batch_tokens: int = 16384
    learning_rate: float = 0.1

    @property
    def units(self) -> int:
        """Number of distinct units in the model's vocabulary."""
        return self.classes * self.members


class LogBilinear:
    """A log-bilinear model whose weights and AdaGrad accumulators are views into one flat ``state`` vector.

    The output matrix has one row per unit, followed by one per class. Output biases are fixed at the log of the unigram
    probabilities, which also serve as the noise distribution. An untrained model therefore equals the unigram model,
    and a bilinear score is the log-odds of data versus a single noise sample.
    """

    def __init__(
        self,
        settings: ModelSettings,
        unigram_freqs: np.ndarray,
        state: np.ndarray | None = None,
    ):
        self.settings = settings
        member_freqs = unigram_freqs.reshape(settings.classes, settings.members)
        class_freqs = member_freqs.sum(axis=1)
        self._noise = np.concatenate(
            [
                (member_freqs / class_freqs[:, None]).ravel(),
                class_freqs / unigram_freqs.sum(),
            ]
        )
        self._biases = np.log(self._noise).astype(np.float32)

        num_input_rows = settings.units + settings.context * settings.dimensions
        shape = (2, num_input_rows + len(self._noise), settings.dimensions)
        self.state = (
            np.zeros(shape, np.float32).ravel()
            if state is None
            else state.astype(np.float32)
        )
        self._weights, self._squared_gradients = self.state.reshape(shape)
        self._vectors, self._mixer, self._outputs = np.split(
            self._weights, [settings.units, num_input_rows]
        )
        if state is None:
            rng = np.random.default_rng(0)
            self._vectors[:] = rng.normal(0, 0.03, self._vectors.shape)
            self._mixer[:] = np.tile(np.eye(settings.dimensions), (settings.context, 1))
            self._squared_gradients[:] = 1

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, normalised over all units."""
        log_probs = np.zeros(len(targets))
        for batch in self._batches(targets):
            predicted = (
                self._vectors.take(contexts[batch], axis=0).reshape(len(batch), -1)
                @ self._mixer
            )
            for token_rows, output_rows, labels in self._choices(targets[batch]):
                logits = self._outputs[output_rows] @ predicted[token_rows].T
                logits += self._biases[output_rows, None]
                logits -= logits.max(axis=0)
                target_logits = logits[labels, np.arange(len(labels))]
                log_probs[batch[token_rows]] += target_logits - np.log(
                    np.exp(logits, out=logits).sum(axis=0)
                )
        return log_probs

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Take one AdaGrad step on the NCE objective per mini-batch."""
        for batch in self._batches(targets):
            context_ids = contexts[batch]
            context_embeddings = self._vectors.take(context_ids, axis=0).reshape(
                len(batch), -1
            )
            predicted = context_embeddings @ self._mixer
            grad_predicted = np.zeros_like(predicted)
            grad_outputs = np.zeros_like(self._outputs)
            for token_rows, output_rows, labels in self._choices(targets[batch]):
                grad_scores = self._contrast(
                    predicted[token_rows], output_rows, labels, rng
                )
                grad_outputs[output_rows] = grad_scores @ predicted[token_rows]
                grad_predicted[token_rows] += grad_scores.T @ self._outputs[output_rows]
            grad_context = (grad_predicted @ self._mixer.T).reshape(
                -1, self.settings.dimensions
            )
            grad_inputs = [
                np.bincount(context_ids.ravel(), column, self.settings.units)
                for column in grad_context.T
            ]
            gradient = np.vstack(
                [
                    np.transpose(grad_inputs),
                    context_embeddings.T @ grad_predicted,
                    grad_outputs,
                ],
                dtype=np.float32,
            )
            self._squared_gradients += np.square(gradient)
            self._weights += (
                self.settings.learning_rate
                * gradient
                / np.sqrt(self._squared_gradients)
            )

    def _contrast(
        self,
        predicted: np.ndarray,
        output_rows: slice,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return the NCE gradient with respect to each (output, token) score. Tokens share the same noise samples."""
        num_samples = self.settings.noise_samples
        embeddings = self._outputs[output_rows]

        def compute_data_posterior(scores: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(num_samples))))

        noise_counts = rng.multinomial(num_samples, self._noise[output_rows]).astype(
            np.float32
        )
        noise_ids = np.flatnonzero(noise_counts)
        gradient = np.zeros((len(embeddings), len(labels)), np.float32)
        gradient[noise_ids] = -noise_counts[noise_ids, None] * compute_data_posterior(
            embeddings[noise_ids] @ predicted.T
        )
        target_scores = np.einsum(
            "ij,ij->i", embeddings.take(labels, axis=0), predicted
        )
        gradient[labels, np.arange(len(labels))] += 1 - compute_data_posterior(
            target_scores
        )
        return gradient

    def _batches(self, targets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield mini-batches of token indices, sorted by target. Batches are strided so each spans the whole input."""
        num_batches = -(-len(targets) // self.settings.batch_tokens)
        for offset in range(num_batches):
            yield offset + num_batches * np.argsort(targets[offset::num_batches])

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield ``(token_rows, output_rows, labels)`` for the class softmax, then for each within-class softmax."""
        class_size = self.settings.members
        class_ids, member_ids = np.divmod(targets, class_size)
        yield slice(None), slice(self.settings.units, None), class_ids
        for start, end in pairwise(find_run_bounds(class_ids).tolist()):
            class_offset = class_ids[start] * class_size
            yield slice(start, end), slice(
                class_offset, class_offset + class_size
            ), member_ids[start:end]
