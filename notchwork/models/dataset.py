"""The feature table with its labelled rows split into train, validation and test sets."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.features.base import ROW_KEYS, filing_order
from notchwork.features.table import NUMERIC_FEATURES, FeatureInputs, FeatureState
from notchwork.functions.scale import is_valid_rating
from notchwork.models.layout import FeatureLayout
from notchwork.operators.groups import last_row_per_key
from notchwork.operators.split import DEFAULT_SEED, Shares, split_exactly
from notchwork.sources.folders import materialize
from notchwork.sources.tables import Tables


def build_feature_layout(
    state: FeatureState, without: tuple[str, ...] = ()
) -> FeatureLayout:
    """Build the layout of all features, excluding the numeric features listed in ``without``."""
    return FeatureLayout(
        [name for name in NUMERIC_FEATURES if name not in without],
        len(state.vocabulary.terms),
    )


def get_latest_inputs(inputs: FeatureInputs) -> FeatureInputs:
    """Return each company's latest filing, or its only row if it never filed. Materialized as it is read twice."""
    return replace(
        inputs,
        rows=materialize(last_row_per_key(inputs.rows, ["company_id"], filing_order())),
    )


@dataclass(frozen=True)
class RatingDataset:
    """Feature inputs and fitted state. ``rated`` holds the rows with a valid rating, plus their ``split`` column."""

    inputs: FeatureInputs
    state: FeatureState
    rated: FeatureInputs

    @classmethod
    def build(
        cls,
        tables: Tables,
        shares: Shares = Shares(),
        seed: int = DEFAULT_SEED,
        fit_on_train: bool = False,
    ) -> RatingDataset:
        """Build the dataset, fitting feature state on all rows, or only on the training set if ``fit_on_train``.

        Rows are split before text vectors are added, to reduce the amount of data shuffled.
        """
        inputs = FeatureInputs.build(tables)
        rated_df = inputs.rows.where(is_valid_rating(F.col("rating")))
        split_inputs = replace(
            inputs,
            rows=split_exactly(rated_df, ROW_KEYS, shares, seed).drop("position"),
        )
        state = FeatureState.fit(
            split_inputs.where(F.col("split") == "train") if fit_on_train else inputs
        )
        return cls(inputs, state, split_inputs)

    @cached_property
    def labelled(self) -> DataFrame:
        """Features and ``split`` of the rated rows, materialized lazily because training alone does not need them."""
        return materialize(self.state.transform(self.rated))

    @property
    def layout(self) -> FeatureLayout:
        return build_feature_layout(self.state)

    @property
    def train_rows(self) -> DataFrame:
        return self.state.transform(self.rated.where(F.col("split") == "train"))
