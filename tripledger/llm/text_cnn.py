"""A small convolutional text classifier in NumPy.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
word embeddings, filters of several widths, max pooling over the text, and a logistic output. Each
filter keeps its top k activations (k-max pooling) to distinguish a single ambiguous word from
repeated abuse. Each word is represented by two 32-bit hashes: one of the full word, and one of its
prefix, which acts as a stem shared with its other inflections.
"""

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WORD = re.compile(r"\w+")

_STEM_LENGTH = 5

# Long texts are convolved in chunks of this many words to bound memory. Results are unaffected.
_CHUNK_WORDS = 1 << 15


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for the architecture and for Adagrad training on class-balanced batches."""

    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks: int = 3
    steps: int = 400
    batch: int = 32
    rate: float = 0.1
    embedding_rate: float = 0.05
    word_dropout: float = 0.2
    seed: int = 0


@dataclass
class TextNetwork:
    """The vocabulary and weights of a text CNN.

    Row `i + 1` of `embeddings` corresponds to `hashes[i]`. Row 0 is all zeros and is used for
    out-of-vocabulary hashes.

    `filters` has one column per filter and one row per input of the widest window. Narrower
    filters are zero-padded, so a single matrix product applies them all. `output` has one row for
    each of the top k activations.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: str | None) -> float:
        """Return the probability of label 1 for the full text, or 0 if it has no words."""
        token_ids = self.rows(hash_words(text))
        return self.chance(self.pool(token_ids)[0]) if len(token_ids) else 0.0

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its token id (its row index in `embeddings`)."""
        if not len(self.hashes):
            return np.zeros(hashes.shape, np.int32)
        # searchsorted is several times faster when the lookup values are sorted.
        distinct, inverse = np.unique(hashes, return_inverse=True)
        indices = np.searchsorted(self.hashes, distinct, side="right").astype(np.int32)
        return (indices * (self.hashes[indices - 1] == distinct))[inverse].reshape(
            hashes.shape
        )

    def pool(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k ReLU activations and their input windows, indexed by rank and filter."""
        k, num_filters = self.output.shape
        width = len(self.filters) // self.embeddings.shape[1]
        filter_ids = np.arange(num_filters)
        windows = sliding_window_view(
            np.append(token_ids, [0] * (width + 2 * k)), width
        )[::2]
        maxima, positions = [], []
        for start in range(0, len(windows), _CHUNK_WORDS):
            chunk = self.embeddings.take(windows[start : start + _CHUNK_WORDS], axis=0)
            activations = self.filters.T @ chunk.reshape(len(chunk), -1).T
            for _ in range(k):
                position = activations.argmax(axis=1)
                maxima.append(activations[filter_ids, position])
                positions.append(start + position)
                activations[filter_ids, position] = -np.inf
        maxima = np.array(maxima)
        positions = np.array(positions)
        top_k = np.argsort(-maxima, axis=0, kind="stable")[:k], filter_ids
        return (
            np.maximum(maxima[top_k] + self.filter_bias, 0),
            windows[positions[top_k]],
        )

    def chance(self, pooled: np.ndarray) -> float:
        logit = float((pooled * self.output).sum() + self.output_bias[0])
        return 0.5 + 0.5 * math.tanh(logit / 2)


def hash_words(text: str | None) -> np.ndarray:
    """Return one `(word hash, stem hash)` row per word of the case-folded text."""
    words = _WORD.findall((text or "").casefold())
    tokens = map(str.encode, words + [word[:_STEM_LENGTH] for word in words])
    hashes = np.fromiter(map(zlib.crc32, tokens), np.uint32, 2 * len(words))
    return np.column_stack([hashes[: len(words)], ~hashes[len(words) :]])


def train_network(
    examples: Sequence[tuple[str, int]], settings: NetworkSettings = NetworkSettings()
) -> TextNetwork:
    """Fit a network to texts labelled 0 or 1. If either class is missing, every text scores 0."""
    rng = np.random.default_rng(settings.seed)
    hashed = [
        [hash_words(text) for text, label in examples if label == target]
        for target in (0, 1)
    ]
    hashes, doc_counts, pos_counts = _count_document_frequencies(hashed)
    network = _initialize_network(hashes, settings, rng)
    if not all(hashed):
        network.output_bias[:] = -np.inf
        return network

    token_ids = [[network.rows(doc) for doc in docs] for docs in hashed]
    prior = pos_counts.sum() / (doc_counts.sum() + 1)
    # Leave-one-out encoding: exclude each text from its own word counts, as at inference time.
    loo = [
        _compute_label_association(pos_counts - label, doc_counts - 1, prior)
        for label in (0, 1)
    ]
    optimizer = _Adagrad(network, settings)
    for _ in range(settings.steps):
        batch = []
        for label, docs in enumerate(token_ids):
            network.embeddings[1:, 0] = loo[label]
            for index in rng.integers(len(docs), size=settings.batch // 2):
                keep_mask = rng.random(docs[index].shape) >= settings.word_dropout
                pooled, windows = network.pool(docs[index] * keep_mask)
                error = network.chance(pooled) - label
                batch.append((error, pooled, windows, network.embeddings[windows]))
        optimizer.step(*map(np.array, zip(*batch)))
    network.embeddings[1:, 0] = _compute_label_association(
        pos_counts, doc_counts, prior
    )
    return network


def _count_document_frequencies(
    hashed: Sequence[Sequence[np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return hashes found in at least two texts, with their total and positive document counts."""
    by_label = [
        np.concatenate([np.empty(0, np.uint32), *map(np.unique, docs)])
        for docs in hashed
    ]
    hashes, doc_counts = np.unique(np.concatenate(by_label), return_counts=True)
    pos_counts = np.bincount(
        np.searchsorted(hashes, by_label[1]), minlength=len(hashes)
    )
    return (
        hashes[doc_counts > 1],
        doc_counts[doc_counts > 1],
        pos_counts[doc_counts > 1],
    )


def _compute_label_association(
    positive: np.ndarray, total: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the first embedding dimension: each word's association with label 1, from 0 to 1.

    It measures how far the Wilson lower bound of the word's positive rate exceeds `prior`. Only
    windows selected by max pooling receive gradients. With purely random initialization those are
    seldom the informative ones, and the network would overfit to rare words instead.
    """
    positive = np.clip(positive, 0, total)
    bound = (positive + 2 - 2 * np.sqrt(positive * (total - positive) / total + 1)) / (
        total + 4
    )
    return np.maximum(bound - prior, 0) / (1 - prior)


def _initialize_network(
    hashes: np.ndarray, settings: NetworkSettings, rng: np.random.Generator
) -> TextNetwork:
    """Draw small random weights, biasing each filter towards its first word's label association."""
    embeddings = rng.normal(0, 0.02, (len(hashes) + 1, settings.dimensions))
    embeddings[0] = 0
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(0, 0.1, (widths.max(), 2 * settings.dimensions, len(widths)))
    filters[0, :: settings.dimensions] += 1 / widths
    filters *= np.arange(widths.max())[:, None, None] < widths
    weights = (
        embeddings,
        filters.reshape(-1, len(widths)),
        np.zeros(len(widths)),
        rng.normal(0.05, 0.05, (settings.peaks, len(widths))),
        np.zeros(1),
    )
    return TextNetwork(hashes, *(array.astype(np.float32) for array in weights))


class _Adagrad:
    """Adagrad optimizer for log loss. Step sizes shrink with accumulated squared gradients."""

    def __init__(self, network: TextNetwork, settings: NetworkSettings) -> None:
        self.network, self.settings = network, settings
        self.dense = (
            network.filters,
            network.filter_bias,
            network.output,
            network.output_bias,
        )
        self.in_width = network.filters != 0
        self.squares = [np.full_like(weights, 1e-6) for weights in self.dense]
        # Initialize the accumulator to 1 so that rare words get only small updates.
        self.embedding_squares = np.ones_like(network.embeddings)

    def step(
        self,
        errors: np.ndarray,
        pooled: np.ndarray,
        windows: np.ndarray,
        inputs: np.ndarray,
    ) -> None:
        """Backpropagate one batch and update the weights.

        Takes each text's prediction error and pooled activations, plus the token ids and
        embeddings of the windows selected by pooling.
        """
        network = self.network
        deltas = errors[:, None, None] * network.output * (pooled > 0)
        gradients = (
            np.einsum("tpf,tpfi->if", deltas, inputs.reshape(*pooled.shape, -1))
            * self.in_width,
            deltas.sum(axis=(0, 1)),
            np.einsum("t,tpf->pf", errors, pooled),
            errors.sum(keepdims=True),
        )
        self._move_embeddings(windows.ravel(), deltas[..., None] * network.filters.T)
        for weights, accumulator, gradient in zip(self.dense, self.squares, gradients):
            accumulator += gradient**2
            weights -= self.settings.rate * gradient / np.sqrt(accumulator)

    def _move_embeddings(self, token_ids: np.ndarray, gradients: np.ndarray) -> None:
        embeddings = self.network.embeddings
        unique_ids, inverse = np.unique(token_ids, return_inverse=True)
        gradient = np.zeros((len(unique_ids), embeddings.shape[1]))
        np.add.at(gradient, inverse, gradients.reshape(len(token_ids), -1))
        self.embedding_squares[unique_ids] += gradient**2
        scale = self.settings.embedding_rate / np.sqrt(
            self.embedding_squares[unique_ids]
        )
        embeddings[unique_ids] -= scale * gradient
        embeddings[0] = 0
