"""Explain random forest predictions with feature contributions along each row's decision paths.

A node's value is the fraction of its training rows that have the predicted rating. The change in value from a node
to its child is attributed to the node's split feature (Palczewska et al., 2013). The root value plus all
contributions equals the leaf value, so averaged over the trees they sum to the predicted probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.functions.scale import rating_to_notch
from notchwork.models.rating_model import RatingModel
from notchwork.models.rule_table import zeros
from notchwork.models.trees import NodeArrays

# Tolerance for the floating-point error left when contributions cancel out.
CONTRIBUTION_EPSILON = 1e-14

# Offsets into a row's totals: the notch to explain, the sum of root values, then one contribution per feature.
_NOTCH, _BASE, _FIRST_CREDIT = range(3)
_EXPLANATION_SCHEMA = "base_probability double, features array<string>, contributions array<double>, other_contribution double"
_ROWS_AT_ONCE = 1024


def explain(model: RatingModel, df: DataFrame, n_reasons: int = 10) -> DataFrame:
    """Add ``predicted_rating``, its ``probability``, and a breakdown of that probability by feature.

    ``base_probability`` is the forest's prior for the rating. ``features`` lists the top ``n_reasons`` features by
    absolute contribution, with ties broken by feature order, and ``contributions`` holds their signed values.
    ``other_contribution`` is the sum of the rest. Only random forest models are supported.
    """
    rules, layout = model.rules, model.layout
    n_trees = len(rules.tree_sizes)
    predictions_df = (
        model.predict(df)
        .drop("probabilities")
        .withColumn("features", layout.features())
    )
    initial_totals = F.array_prepend(
        zeros(1 + layout.size),
        rating_to_notch(F.col("predicted_rating")).cast("double"),
    )

    def explain_batch(totals: pa.Array) -> pa.Array:
        matrix = totals.flatten().to_numpy().reshape(len(totals), -1)
        names = pa.array(layout.names, pa.string())
        starts = range(0, len(matrix), _ROWS_AT_ONCE)
        return pa.concat_arrays(
            [
                _build_explanations(
                    matrix[i : i + _ROWS_AT_ONCE] / n_trees, names, n_reasons
                )
                for i in starts
            ]
        )

    explained_df = rules.fold(
        predictions_df, initial_totals, _add_contributions
    ).withColumn("parts", F.arrow_udf(explain_batch, _EXPLANATION_SCHEMA)("totals"))
    return (
        explained_df.withColumnRenamed("confidence", "probability")
        .withColumns(
            {
                name: F.col("parts")[name]
                for name in explained_df.schema["parts"].dataType.names
            }
        )
        .drop("totals", "parts")
    )


def _build_explanations(
    means: np.ndarray, feature_names: pa.Array, n_reasons: int
) -> pa.StructArray:
    """Split each row's totals, averaged over the trees, into the base probability, top contributions and remainder."""
    contributions = np.where(
        np.abs(means[:, _FIRST_CREDIT:]) > CONTRIBUTION_EPSILON,
        means[:, _FIRST_CREDIT:],
        0.0,
    )
    order = np.argsort(-np.abs(contributions), axis=1, kind="stable")
    largest, rest = np.hsplit(
        np.take_along_axis(contributions, order, axis=1), [n_reasons]
    )
    is_nonzero = largest != 0
    offsets = np.append(0, np.cumsum(is_nonzero.sum(axis=1))).astype(np.int32)
    fields = {
        "base_probability": pa.array(means[:, _BASE]),
        "features": pa.ListArray.from_arrays(
            offsets, feature_names.take(order[:, :n_reasons][is_nonzero])
        ),
        "contributions": pa.ListArray.from_arrays(offsets, largest[is_nonzero]),
        # cumsum fixes the summation order (largest first), so the result does not depend on the batch shape.
        "other_contribution": pa.array(rest.cumsum(axis=1)[:, -1:].sum(axis=1)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _add_contributions(
    trees: NodeArrays, matrix: np.ndarray, totals: np.ndarray
) -> None:
    paths = trees.paths(matrix)
    count_indexes = paths * trees.class_counts.shape[1] + totals[
        :, _NOTCH, None
    ].astype(int)
    values = trees.class_counts.take(count_indexes) / trees.n_rows.take(paths)
    totals[:, _BASE] += values[0].sum(axis=1)
    # Once a row reaches a leaf its delta is 0, so it does not matter which total it is added to.
    total_indexes = (
        trees.feature.take(paths[:-1])
        + (np.arange(len(totals)) * totals.shape[1] + _FIRST_CREDIT)[:, None]
    )
    np.add.at(
        totals.reshape(-1), total_indexes.ravel(), np.diff(values, axis=0).ravel()
    )
