"""Tests for calibration rules, outputs and fitted factors."""

import math

import numpy as np
import pytest
from notchwork.ratings.history import compute_history_features
from tests.support import day, make_df


@pytest.mark.parametrize("frequency", [math.inf, None])
def test_change_frequency_for_single_day_history_is_configurable(spark, frequency):
    reviews_df = make_df(
        spark,
        "credit_ratings",
        [{"company_id": "C", "date": day("2024-01-01"), "rating": "A"}],
    )
    assert (
        compute_history_features(reviews_df, frequency).first().rating_change_frequency
        == frequency
    )
