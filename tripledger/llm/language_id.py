"""Language identification using sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of hashed character n-grams. Weights are fitted by
FTRL-Proximal with elastic-net regularization (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), which leaves most of them at exactly zero. Probabilities are then calibrated by
temperature scaling on a held-out set (Guo et al., "On Calibration of Modern Neural
Networks", 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.training import SampleLimits, collect_balanced_sample

UNDETERMINED = "und"

# Feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for feature extraction, regularization and training sample size.

    N-grams of 1 to `longest_ngram` characters are hashed into `2 ** feature_bits` features. Their
    document frequencies are counted over all labelled texts. The model is fitted on `sample`, with
    every `calibration_step`th text of each language held out for temperature scaling.
    """

    longest_ngram: int = 4
    feature_bits: int = 18
    sample: SampleLimits = SampleLimits(texts=4_000, characters=12_000_000)
    calibration_step: int = 5
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` has shape (features, languages), sized by the settings."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability."""
        features, values = _tf_idf(text, self.idf, self.settings)
        if not self.languages or not len(features):
            return UNDETERMINED, 0.0
        probabilities = _softmax(values @ self.weights[features] / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a classifier on `text` and `lang`, using rows with a label and at least one letter."""
    examples = labelled.select("text", F.col("lang").alias("label")).dropna()
    examples = examples.where(F.col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(examples, settings)
    sample = collect_balanced_sample(examples, settings.sample, settings.seed)
    languages = tuple(sorted({label for _, label in sample}))

    training, holdout = [], []
    for target, language in enumerate(languages):
        texts = (text for text, label in sample if label == language)
        for index, text in enumerate(texts, 1):
            split = training if index % settings.calibration_step else holdout
            split.append((_tf_idf(text, idf, settings), target))
    weights = _train_ftrl(training, len(languages), settings)
    return LanguageModel(
        settings, languages, idf, weights, _fit_temperature(holdout, weights)
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `lang_score`, based only on the full `text`.

    Text that is null or has no letters gets `und` and 0, as does every row if the model had no
    training data. Ties go to the language that sorts first. All rows are preserved and scored
    independently, without a shuffle. Existing columns with either name are overwritten.
    """

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(model.predict, texts), columns=["language", "score"])

    prediction = predict("text")
    return documents.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def _count_ngrams(text: str | None, settings: LanguageSettings) -> SparseVector:
    """Count hashed n-grams after lowercasing and collapsing each run of non-letters to a space."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(codes.view("U1"))
    if not is_letter.any():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    codes = np.where(is_letter, codes, np.uint32(ord(" ")))[
        is_letter | np.r_[True, is_letter[:-1]]
    ]
    features, hashes = [], np.ones_like(codes)
    for offset in range(min(settings.longest_ngram, len(codes))):
        hashes = hashes[: len(codes) - offset]
        hashes = (hashes ^ (hashes >> 15) ^ codes[offset:]) * _HASH_MULTIPLIER
        features.append(hashes >> (32 - settings.feature_bits))
    return np.unique(np.concatenate(features), return_counts=True)


def _tf_idf(
    text: str | None, idf: np.ndarray, settings: LanguageSettings
) -> SparseVector:
    """Return the L2-normalised TF-IDF vector, using sublinear term frequencies."""
    features, counts = _count_ngrams(text, settings)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / (np.linalg.norm(values) or 1)


def _inverse_document_frequencies(
    examples: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Each task accumulates into one fixed-size array, whose extra last entry is the document count.
    """
    num_features = 2**settings.feature_bits

    def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            counts[num_features] += len(batch)
            for text in batch["text"]:
                counts[_count_ngrams(text, settings)[0]] += 1
        nonzero = np.flatnonzero(counts)
        yield pd.DataFrame({"feature": nonzero, "texts": counts[nonzero]})

    task_counts = examples.select("text").mapInPandas(
        count_documents, "feature long, texts long"
    )
    totals = task_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(num_features + 1)
    counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + counts[num_features]) / (1 + counts[:num_features]))
    ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_ftrl(
    examples: Sequence[tuple[SparseVector, int]],
    num_classes: int,
    settings: LanguageSettings,
) -> np.ndarray:
    """Train weights online with per-coordinate learning rates. `z` and `n` follow the paper."""
    z = np.zeros((2**settings.feature_bits, num_classes), np.float32)
    n = np.zeros_like(z)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -soft_thresholded / (
            (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            (features, values), target = examples[index]
            active_z, active_n = z[features], n[features]
            weights = compute_weights(active_z, active_n)
            error = _softmax(values @ weights)
            error[target] -= 1
            gradient = np.outer(values, error.astype(np.float32))
            n[features] = updated_n = active_n + gradient**2
            sigma = (np.sqrt(updated_n) - np.sqrt(active_n)) / settings.alpha
            z[features] = active_z + gradient - sigma * weights
    return compute_weights(z, n)


def _fit_temperature(
    examples: Sequence[tuple[SparseVector, int]], weights: np.ndarray
) -> float:
    """Find the softmax temperature that minimizes log loss.

    Labels are smoothed as if one extra text had been mislabelled. Otherwise, a perfectly
    classified sample would drive the temperature to zero.
    """
    if not examples:
        return 1.0
    logits = np.array(
        [values @ weights[features] for (features, values), _ in examples]
    )
    num_classes = weights.shape[1]
    smoothing = 1 / (len(examples) + 2)
    targets = (1 - smoothing) * np.eye(num_classes)[
        [target for _, target in examples]
    ] + smoothing / num_classes

    def loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.02, 50, 400), key=loss))
