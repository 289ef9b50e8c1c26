"""Sentiment arithmetic as Column expressions: softmax, label choice, validity.

Logits are arrays of doubles in a model's label order.  Everything runs as
Spark higher-order functions, so stored logits never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label order of the default three-class model's logits.
LABELS = ("negative", "neutral", "positive")

# Word patterns of the stand-in scorer: case-sensitive, matching inside words.
STANDIN_NEGATIVE_PATTERN = "terrible|awful"
STANDIN_POSITIVE_PATTERN = "love|great"
# Constant logit the stand-in scorer gives the neutral label.
STANDIN_NEUTRAL_LOGIT = 0.5


def labels_literal(labels=LABELS) -> Column:
    return F.array(*[F.lit(x) for x in labels])


def usable_logits(logits: Column, expected_length: Column | int) -> Column:
    """True when logits are non-NULL, of the expected length, and every element is finite."""
    n = expected_length if isinstance(expected_length, Column) else F.lit(expected_length)
    finite = F.forall(
        logits,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )
    return F.coalesce(logits.isNotNull() & (F.size(logits) == n) & finite, F.lit(False))


def softmax(logits: Column) -> Column:
    """exp(x_i - max x) / sum_j exp(x_j - max x), element-wise."""
    top = F.array_max(logits)
    shifted = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def top_label(probabilities: Column, labels: Column) -> Column:
    """The label of the largest probability; the earliest position wins a tie."""
    pos = F.array_position(probabilities, F.array_max(probabilities))
    return F.element_at(labels, pos.cast("int"))


def scores_map(labels: Column, probabilities: Column) -> Column:
    """Label-to-probability map."""
    return F.map_from_arrays(labels, probabilities)


def standin_logits(processed_text: Column) -> Column:
    """Stand-in scorer: counts of negative words, 0.5, counts of positive words."""
    t = F.coalesce(processed_text, F.lit(""))
    return F.array(
        F.regexp_count(t, F.lit(STANDIN_NEGATIVE_PATTERN)).cast("double"),
        F.lit(STANDIN_NEUTRAL_LOGIT),
        F.regexp_count(t, F.lit(STANDIN_POSITIVE_PATTERN)).cast("double"),
    )
