"""Train rating models on rows with a valid ``rating``."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.functions.scale import rating_to_notch, is_valid_rating
from notchwork.models.evaluation import (
    accuracy_by,
    classification_report,
    confusion_matrix,
)
from notchwork.models.example_blocks import as_rows, materialize_blocks, count_examples
from notchwork.models.forest import MAX_MLLIB_ROWS
from notchwork.models.layout import FeatureLayout
from notchwork.models.rating_model import RatingModel, get_model_spec
from notchwork.models.search import (
    DEFAULT_TRIALS,
    TRIALS_PER_FIT,
    Trial,
    families,
    keep_best,
)
from notchwork.operators.split import DEFAULT_SEED
from notchwork.sources.folders import materialize, write_job_report

# Training sets up to this size are placed in a single partition, in a deterministic order.
MIN_TASK_ROWS = MAX_MLLIB_ROWS


def _build_examples(rows: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Build blocks of labelled examples with ``features``, ``notch`` and ``place`` (a hash of ids and features)."""
    # Hashing the ids distributes rows with identical features. Casting to float drops the last digits of
    # scaled features, which depend on the summation order used to compute their means.
    id_columns = [
        name
        for name, data_type in rows.dtypes
        if data_type in ("string", "bigint", "int")
    ]
    row_hash = F.xxhash64(*id_columns, F.col("features.values").cast("array<float>"))
    return materialize_blocks(
        rows.where(is_valid_rating(F.col("rating")))
        .withColumn("features", layout.features())
        .select(
            "features",
            rating_to_notch(F.col("rating")).alias("notch"),
            row_hash.alias("place"),
        )
    )


def _order_for_sampling(examples: DataFrame) -> DataFrame:
    """Sort small training sets by ``place``, because MLlib's sampling depends on row order.

    Large sets are returned unchanged, as they are sampled by the ``place`` hash itself. In both cases a retried
    task samples the same rows, and the model is independent of the input's storage layout and the cluster size.
    """
    n_rows = count_examples(examples)
    if n_rows == 0:
        raise ValueError("There is no row with a rating on the scale to train on")
    if n_rows > MIN_TASK_ROWS:
        return examples
    return (
        materialize(as_rows(examples))
        .repartition(1, "place")
        .sortWithinPartitions("place")
    )


def train(
    rows: DataFrame,
    layout: FeatureLayout,
    model_type: str = "random_forest",
    params: Any = None,
    seed: int = DEFAULT_SEED,
) -> RatingModel:
    """Train a model with the given hyperparameters, or with the defaults for its model type."""
    spec = get_model_spec(model_type)
    params = params or spec.params()
    classifier = spec.classifier.fit(
        _order_for_sampling(_build_examples(rows, layout)), layout, params, seed
    )
    return RatingModel(model_type, params, layout, classifier)


def tune(
    rows: DataFrame,
    layout: FeatureLayout,
    model_type: str = "random_forest",
    n_trials: int = DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
    trials_per_fit: int = TRIALS_PER_FIT,
) -> tuple[RatingModel, list[Trial]]:
    """Tune hyperparameters on rows with a ``split`` column and return the best model and all trials.

    Ties go to the earliest trial. Every trial uses the full training set and training is deterministic, so the
    best model needs no refit. Lowering ``trials_per_fit`` requires more fits and increases the cost. The default
    hyperparameters are used if ``n_trials`` is 0 or there are no labelled validation rows.
    """
    train_df, val_df = (
        rows.where(F.col("split") == name) for name in ("train", "validation")
    )
    if n_trials == 0 or val_df.where(is_valid_rating(F.col("rating"))).isEmpty():
        return train(train_df, layout, model_type, seed=seed), []
    spec = get_model_spec(model_type)
    candidates = families(spec.params, n_trials, seed, trials_per_fit)
    examples = _order_for_sampling(_build_examples(train_df, layout))
    holdout = as_rows(_build_examples(val_df, layout))
    classifier, best, trials = keep_best(
        candidates, spec.classifier.search(examples, holdout, layout, candidates, seed)
    )
    return RatingModel(model_type, best.params, layout, classifier), trials


@dataclass(frozen=True)
class TrainingScores:
    """Model metrics on the training and validation sets."""

    n_train: int
    n_validation: int
    train_score: float
    val_score: float | None
    validation_report: list[dict[str, Any]]

    @classmethod
    def of(cls, predictions: DataFrame) -> TrainingScores:
        """Compute metrics from ``split``, ``rating`` and ``predicted_rating``, ignoring the test split."""
        eval_df = _to_evaluation_input(predictions)
        metrics_by_split = {
            row.split: row for row in accuracy_by(eval_df, "split").collect()
        }
        train_metrics = metrics_by_split["train"]
        val_metrics = metrics_by_split.get("validation")
        report_df = classification_report(
            confusion_matrix(eval_df.where(F.col("split") == "validation"))
        )
        return cls(
            n_train=train_metrics.n_judged,
            n_validation=val_metrics.n_judged if val_metrics else 0,
            train_score=train_metrics.accuracy,
            val_score=val_metrics.accuracy if val_metrics else None,
            validation_report=[row.asDict() for row in sorted(report_df.collect())],
        )


def report_training(
    predictions: DataFrame, trials: list[Trial], output_dir: str
) -> TrainingScores:
    """Log and write the accuracy scores, the per-rating validation report and all trial results."""
    scores = TrainingScores.of(predictions)
    write_job_report(
        predictions.sparkSession,
        output_dir,
        **asdict(scores),
        trials=describe_trials(trials),
    )
    return scores


def describe_trials(trials: list[Trial]) -> list[dict[str, Any]]:
    return [
        {"trial": trial.number, **asdict(trial.params), "val_score": trial.val_score}
        for trial in trials
    ]


def _to_evaluation_input(predictions: DataFrame) -> DataFrame:
    return predictions.withColumnRenamed("rating", "actual_rating")
