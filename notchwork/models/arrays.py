"""Convert features and probabilities between Arrow batches and NumPy matrices on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_AT_ONCE = 1024


def iter_dense_matrices(
    features: pa.StructArray, n_features: int
) -> Iterator[np.ndarray]:
    """Convert sparse ``indexes`` and ``values`` to consecutive dense matrices of shape (rows, features)."""
    for start in range(0, len(features), _ROWS_AT_ONCE):
        indexes, values = features[start : start + _ROWS_AT_ONCE].flatten()
        matrix = np.zeros((len(indexes), n_features))
        row_indexes = np.repeat(
            np.arange(len(indexes)), indexes.value_lengths().to_numpy()
        )
        matrix[row_indexes, indexes.flatten().to_numpy()] = values.flatten().to_numpy()
        yield matrix


def map_features(
    transform_fn: Callable[[np.ndarray], np.ndarray], n_features: int
) -> Column:
    """Apply ``transform_fn`` to dense matrices of ``features`` and return an array of doubles per row."""

    def transform_batch(features: pa.Array) -> pa.Array:
        return _to_list_array(
            np.vstack(
                [
                    transform_fn(matrix)
                    for matrix in iter_dense_matrices(features, n_features)
                ]
            )
        )

    return F.arrow_udf(transform_batch, "array<double>")("features")


def update_totals(
    update_fn: Callable[..., None], n_features: int, *extra_cols: str
) -> Column:
    """Return each row's ``totals`` after ``update_fn`` modifies them in place using ``features`` and ``extra_cols``."""

    def update_batch(
        features: pa.Array, previous_totals: pa.Array, *columns: pa.Array
    ) -> pa.Array:
        totals = (
            previous_totals.flatten()
            .to_numpy()
            .reshape(len(previous_totals), -1)
            .copy()
        )
        for i, matrix in enumerate(iter_dense_matrices(features, n_features)):
            row_slice = slice(i * _ROWS_AT_ONCE, (i + 1) * _ROWS_AT_ONCE)
            update_fn(
                matrix, totals[row_slice], *(column[row_slice] for column in columns)
            )
        return _to_list_array(totals)

    return F.arrow_udf(update_batch, "array<double>")("features", "totals", *extra_cols)


def compute_accuracies(examples: DataFrame, classifiers: list) -> list[float]:
    """Return each classifier's accuracy at predicting ``notch``, computed in a single pass over the examples."""

    def predict(matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                classifier.probabilities(matrix).argmax(axis=1)
                for classifier in classifiers
            ]
        )

    predictions_df = examples.select(
        "notch", map_features(predict, classifiers[0].n_features).alias("notches")
    )
    exploded_df = predictions_df.select(
        "notch", F.posexplode_outer("notches").alias("number", "predicted")
    )
    accuracies_df = exploded_df.groupBy("number").agg(
        F.avg((F.col("predicted") == F.col("notch")).cast("int"))
    )
    return [accuracy for _, accuracy in sorted(accuracies_df.collect())]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
