"""Prediction, feature importances and persistence for trained random forest and boosted tree rating models."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features.table import NotFittedError
from notchwork.functions.scale import notch_to_rating
from notchwork.models.boosting import BoostedTrees, BoostingParams
from notchwork.models.forest import Forest, ForestParams
from notchwork.models.layout import FeatureLayout
from notchwork.models.rule_table import RuleTable
from notchwork.sources.folders import exists, read_json, write_json


class ModelSpec(NamedTuple):
    classifier: type[Forest | BoostedTrees]
    params: type[ForestParams | BoostingParams]


MODEL_SPECS = {
    "random_forest": ModelSpec(Forest, ForestParams),
    "boosted_trees": ModelSpec(BoostedTrees, BoostingParams),
}


def get_model_spec(model_type: str) -> ModelSpec:
    if model_type not in MODEL_SPECS:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose from {', '.join(MODEL_SPECS)}"
        )
    return MODEL_SPECS[model_type]


@dataclass(frozen=True)
class RatingModel:
    """A trained classifier with the parameters and the feature layout that it was trained with."""

    model_type: str
    params: ForestParams | BoostingParams
    layout: FeatureLayout
    classifier: Forest | BoostedTrees

    def __post_init__(self) -> None:
        if not isinstance(self.classifier, get_model_spec(self.model_type).classifier):
            raise NotFittedError(
                f"Not a trained {self.model_type} that gives probabilities: {self.classifier!r}"
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` by notch, ``predicted_rating`` and its ``confidence``.

        Ties go to the better rating. Features may be null or infinite. Streaming input requires ``takes_one_pass``.
        """
        return _with_prediction(
            self.classifier.with_probabilities(
                df.withColumn("features", self.layout.features())
            )
        )

    def vote(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but also add a forest's ``votes`` by notch and its longest decision path, ``max_path``."""
        return _with_prediction(
            self.rules.with_votes(df.withColumn("features", self.layout.features()))
        )

    @property
    def takes_one_pass(self) -> bool:
        return not isinstance(self.classifier, Forest) or self.rules.fits_one_batch

    @property
    def rules(self) -> RuleTable:
        if not isinstance(self.classifier, Forest):
            raise TypeError(
                f"Only a forest has a table of rules, and this model is of type {self.model_type}"
            )
        return self.classifier.rules

    def rating_probabilities(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per input row and ``rating``, with its ``probability`` and ``is_predicted``."""
        exploded_df = self.predict(df).select(
            *passthrough_cols,
            "predicted_rating",
            F.posexplode("probabilities").alias("notch", "probability"),
        )
        rating = notch_to_rating(F.col("notch"))
        is_predicted = rating == F.col("predicted_rating")
        return exploded_df.select(
            *passthrough_cols,
            rating.alias("rating"),
            "probability",
            is_predicted.alias("is_predicted"),
        )

    def importances(self, top_n: int | None = None) -> dict[str, float]:
        """Return importances by feature name, highest first. Ties preserve feature order."""
        return dict(self._ranked_features[:top_n])

    @cached_property
    def _ranked_features(self) -> list[tuple[str, float]]:
        named_importances = zip(
            self.layout.names, self.classifier.importances(), strict=True
        )
        return sorted(named_importances, key=lambda pair: -pair[1])

    def summary(self) -> dict[str, Any]:
        return {
            "model_type": self.model_type,
            "n_features": self.layout.size,
            "feature_names": self.layout.names,
            "params": asdict(self.params),
            "top_features": self.importances(10),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        self.classifier.save(spark, f"{path}/classifier")
        metadata = {
            **self.summary(),
            "layout": asdict(self.layout),
            "importances": self.importances(),
        }
        # Written last as a commit marker: a directory without it is treated as having no trained model.
        write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        if not exists(spark, f"{path}/model.json"):
            raise NotFittedError(f"{path} holds no trained model")
        metadata = read_json(spark, f"{path}/model.json")
        spec = get_model_spec(metadata["model_type"])
        params = spec.params(**metadata["params"])
        layout = FeatureLayout(**metadata["layout"])
        classifier = spec.classifier.load(spark, f"{path}/classifier", layout, params)
        return cls(metadata["model_type"], params, layout, classifier)


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    max_probability = F.array_max("probabilities")
    notch = F.array_position("probabilities", max_probability).cast("int") - 1
    return scored_df.drop("features").withColumns(
        {"predicted_rating": notch_to_rating(notch), "confidence": max_probability}
    )
