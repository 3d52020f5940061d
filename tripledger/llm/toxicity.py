"""Toxicity scores from a convolutional network, with a rejection threshold for each language."""

from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.text_cnn import NetworkSettings, TextNetwork, train_network
from tripledger.llm.training import SampleLimits, collect_balanced_sample

# Calibrated thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100

# Broadcast the labels up to this row count; above it, use a shuffle hash join.
MAX_BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings for the toxicity classifier.

    `sample` limits the training set. Thresholds are calibrated on all labelled documents: each
    language gets the threshold with the fewest misclassifications, with ties broken by distance to
    `default_threshold`. Languages with fewer than `min_per_label` documents of either label use
    the default.
    """

    sample: SampleLimits = SampleLimits(texts=6_000, characters=20_000_000)
    network: NetworkSettings = NetworkSettings()
    default_threshold: float = 0.7
    min_per_label: int = 20


@dataclass(frozen=True)
class ToxicityModel:
    network: TextNetwork
    default_threshold: float
    thresholds: dict[str, float]

    def judge(self, texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
        """Return each text's `score` and the `threshold` for its language."""
        scores = [self.network.score(text) for text in texts]
        thresholds = [
            self.thresholds.get(lang, self.default_threshold) for lang in languages
        ]
        return pd.DataFrame({"score": scores, "threshold": thresholds})


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on `documents` (`doc_id`, `text`, `lang`) joined to `labels` (`toxic`, 0 or 1).

    Null ids and labels are skipped, and a document with conflicting labels is treated as toxic.
    If either class is missing, the model scores everything as 0.
    """
    targets = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).dropna()
    targets = targets.where(F.col("label").isin(0, 1))
    can_broadcast = targets.count() <= MAX_BROADCAST_LABELS
    targets = targets.groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled = documents.select("doc_id", "text", "lang").join(
        targets.hint("broadcast" if can_broadcast else "shuffle_hash"), "doc_id"
    )
    sample = collect_balanced_sample(labelled, settings.sample, settings.network.seed)
    model = ToxicityModel(
        train_network(sample, settings.network), settings.default_threshold, {}
    )
    return replace(
        model, thresholds=calibrate_thresholds(with_toxicity(labelled, model), settings)
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity` (0 to 1, based only on the full `text`), `threshold` and `rejected`.

    A document is rejected if its score is at or above the threshold for its `lang`; null or unknown
    languages use the default. Text that is null or has no words scores 0. All rows are kept and
    scored independently, without a shuffle. Existing columns with these names are overwritten.
    """

    @F.pandas_udf("score double, threshold double")
    def predict(texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
        return model.judge(texts, languages)

    prediction = predict("text", "lang")
    score = prediction["score"]
    threshold = prediction["threshold"]
    return documents.withColumns(
        {"toxicity": score, "threshold": threshold, "rejected": score >= threshold}
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents rejected by `with_toxicity`, leaving the other rows unchanged."""
    scored = with_toxicity(
        documents.select("text", "lang", F.struct("*").alias("row")), model
    )
    return scored.where(~F.col("rejected")).select("row.*")


def calibrate_thresholds(
    scored: DataFrame, settings: ToxicitySettings
) -> dict[str, float]:
    """Compute a threshold per `lang` from a histogram of `toxicity` for each `label`."""
    bucket = F.floor(F.col("toxicity") * THRESHOLD_STEPS).alias("step")
    counts = (
        scored.where(F.col("lang").isNotNull()).groupBy("lang", "label", bucket).count()
    )
    histograms = defaultdict(lambda: np.zeros((2, THRESHOLD_STEPS + 1), np.int64))
    for language, label, bucket_index, count in counts.collect():
        histograms[language][label, bucket_index] = count
    return {
        language: _find_best_threshold(*histogram, settings.default_threshold)
        for language, histogram in histograms.items()
        if histogram.sum(axis=1).min() >= settings.min_per_label
    }


def _find_best_threshold(clean: np.ndarray, toxic: np.ndarray, default: float) -> float:
    def cost(step: int) -> tuple[int, float]:
        return clean[step:].sum() + toxic[:step].sum(), abs(
            step / THRESHOLD_STEPS - default
        )

    return min(range(1, THRESHOLD_STEPS), key=cost) / THRESHOLD_STEPS
