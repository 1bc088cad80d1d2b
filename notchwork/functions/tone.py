"""Sentiment classes and probabilities from a text model's three logits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notchwork.functions.numbers import is_finite

# Class labels in logit order. A class's tone is its index minus 1.
SENTIMENTS = ["negative", "neutral", "positive"]


def _unpack_logits(logits: Column) -> list[Column]:
    return [F.get(logits, index) for index in range(len(SENTIMENTS))]


def usable_logits(logits: Column) -> Column:
    """Return whether the array contains exactly three finite numbers; never null."""
    negative, neutral, positive = map(is_finite, _unpack_logits(logits))
    return F.coalesce(
        (F.array_size(logits) == 3) & negative & neutral & positive, F.lit(False)
    )


def tone_of_logits(logits: Column) -> Column:
    """Return -1, 0 or 1 for the class with the largest logit. Ties resolve to the first class."""
    negative, neutral, positive = _unpack_logits(logits)
    return (
        F.when(negative >= F.greatest(neutral, positive), -1)
        .when(neutral >= positive, 0)
        .otherwise(1)
    )


def _shifted_exponentials(logits: Column) -> list[Column]:
    """Exponentiate the logits after subtracting their maximum to avoid overflow."""
    max_logit = F.array_max(logits)
    return [F.exp(logit - max_logit) for logit in _unpack_logits(logits)]


def softmax(logits: Column) -> Column:
    """Return a struct with the probability of each class."""
    exp_logits = _shifted_exponentials(logits)
    total = exp_logits[0] + exp_logits[1] + exp_logits[2]
    return F.struct(
        *[
            (exp_logit / total).alias(name)
            for name, exp_logit in zip(SENTIMENTS, exp_logits)
        ]
    )


def top_probability(logits: Column) -> Column:
    """Return the probability of the most likely class."""
    exp_logits = _shifted_exponentials(logits)
    return 1.0 / (exp_logits[0] + exp_logits[1] + exp_logits[2])


def tone_to_sentiment(tone: Column) -> Column:
    """Map -1, 0 and 1 to ``negative``, ``neutral`` and ``positive``."""
    return F.get(F.lit(SENTIMENTS), tone + 1)


def sentiment_to_tone(sentiment: Column) -> Column:
    """Map ``positive`` to 1, ``negative`` to -1 and anything else to 0."""
    return (
        F.when(sentiment == "positive", 1)
        .when(sentiment == "negative", -1)
        .otherwise(0)
    )
