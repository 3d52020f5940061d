"""Additive models made of lookup tables, fitted one table at a time by grouped aggregates.

Each table fits the residuals of the previous ones per cell (a combination of feature values), as
in median polish or boosting with one split variable per step. Null is treated as a distinct
feature value, and cells unseen in training have zero effect.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.scratch import materialize

MEDIAN_ACCURACY = 1000
# A cell with this many rows has its median effect shrunk by half.
SHRINKAGE_PRIOR_ROWS = 2


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus one `effect` per step, looked up by the join key `cell`."""

    constant: float | None = 0.0
    steps: tuple[tuple[Column, DataFrame], ...] = ()

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        scored = df.withColumn(output_col, F.lit(self.constant).cast("double"))
        for cell, effects in self.steps:
            joined = scored.withColumn("cell", cell).join(effects, "cell", "left")
            scored = joined.withColumn(
                output_col, F.col(output_col) + F.coalesce("effect", F.lit(0.0))
            ).drop("cell", "effect")
        return scored

    def refine(
        self, train_df: DataFrame, features: Sequence[Column], effect: Column
    ) -> "AdditiveModel":
        """Add a step grouped by `features`. The `effect` aggregate may reference `score`."""
        cell = _hash_features(features)
        effects = (
            self.score(train_df).groupBy(cell.alias("cell")).agg(effect.alias("effect"))
        )
        return AdditiveModel(self.constant, (*self.steps, (cell, materialize(effects))))


def _hash_features(features: Sequence[Column]) -> Column:
    # xxhash64 skips nulls, so include null indicators to distinguish their positions.
    return F.xxhash64(*features, *map(F.isnull, features))


def approximate_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)


def fit_medians(
    train_df: DataFrame, target: Column, steps: Sequence[Sequence[Column]]
) -> AdditiveModel:
    """Fit an outlier-robust model of the median `target`. It predicts null if trained on no rows."""
    return fit_medians_multi_target(train_df, {"target": (target, steps)})["target"]


def fit_medians_multi_target(
    train_df: DataFrame, specs: Mapping[str, tuple[Column, Sequence[Sequence[Column]]]]
) -> dict[str, AdditiveModel]:
    """Fit median models for targets with the same number of steps, sharing one scan per step."""
    medians = (approximate_median(target) for target, _ in specs.values())
    intercepts = dict(zip(specs, train_df.agg(*medians).first()))
    cells = {
        name: [_hash_features([F.lit(name), *features]) for features in steps]
        for name, (_, steps) in specs.items()
    }
    residuals = (
        F.struct(
            (target - intercepts[name]).alias("gap"),
            F.array(cells[name]).alias("cells"),
        )
        for name, (target, _) in specs.items()
    )
    stacked = train_df.select(F.inline(F.array(*residuals))).filter(
        F.col("gap").isNotNull()
    )

    shrinkage_factor = F.count("*") / (F.count("*") + SHRINKAGE_PRIOR_ROWS)
    effect = approximate_median(F.col("gap") - F.col("score")) * shrinkage_factor
    joint = AdditiveModel()
    for step in range(max(map(len, cells.values()))):
        joint = joint.refine(stacked, [F.col("cells")[step]], effect)

    def extract_model(name: str) -> AdditiveModel:
        steps = (
            (_hash_features([cell]), table)
            for cell, (_, table) in zip(cells[name], joint.steps)
        )
        return AdditiveModel(intercepts[name], tuple(steps))

    return {name: extract_model(name) for name in specs}


def log_bucket(value: Column, buckets_per_log_unit: int) -> Column:
    """Return the natural-log bucket index of `value`, or null if it is not positive."""
    return F.floor(F.log(value) * buckets_per_log_unit)
