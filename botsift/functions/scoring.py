"""The seven weighted bot rules as Column expressions.

The score is a left-to-right sum of doubles in rule order, capped at 1.  It
is never rounded, so a nominal 0.85 is 0.8499999999999999; thresholds compare
against that exact double.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BotRule:
    name: str
    weight: float
    feature: str
    condition: Callable[[Column], Column]
    description: str


# The seven rules with their weights, in the order they are added.
BOT_RULES = (
    BotRule("R1", 0.20, "followers_count", lambda v: v < 10, "followers_count < 10"),
    BotRule("R2", 0.15, "default_profile_image", lambda v: v == 1, "default_profile_image = 1"),
    BotRule("R3", 0.10, "default_profile", lambda v: v == 1, "default_profile = 1"),
    BotRule("R4", 0.20, "followers_friends_ratio", lambda v: v < 0.1, "followers_friends_ratio < 0.1"),
    BotRule("R5", 0.10, "caps_ratio", lambda v: v > 0.3, "caps_ratio > 0.3"),
    BotRule("R6", 0.15, "url_count", lambda v: v > 2, "url_count > 2"),
    BotRule("R7", 0.10, "has_description", lambda v: v == 0, "has_description = 0"),
)

# Values the scorer assumes for a feature missing from a record.  These differ
# from the extractor defaults: an absent profile flag scores as 0 here.
SCORER_DEFAULTS = {
    "followers_count": 0,
    "default_profile_image": 0,
    "default_profile": 0,
    "followers_friends_ratio": 1.0,
    "caps_ratio": 0.0,
    "url_count": 0,
    "has_description": 0,
}

# A post is a bot when its score is strictly above this value.
BOT_CUTOFF = 0.5


def rule_fires(rule: BotRule, features: Mapping[str, Column]) -> Column:
    """Whether ``rule`` fires on a feature record; NULL features take the scorer default."""
    value = F.coalesce(features[rule.feature], F.lit(SCORER_DEFAULTS[rule.feature]))
    return rule.condition(value)


def bot_score(features: Mapping[str, Column]) -> Column:
    """Sum of the weights of the firing rules, added in rule order, capped at 1."""
    score = F.lit(0.0)
    for rule in BOT_RULES:
        score = score + F.when(rule_fires(rule, features), F.lit(rule.weight)).otherwise(F.lit(0.0))
    return F.least(score, F.lit(1.0))


def is_bot(score: Column) -> Column:
    """The rule-based verdict: score strictly above 0.5."""
    return score > F.lit(BOT_CUTOFF)


def kept_by_filter(is_bot_col: Column, confidence: Column, threshold: float | Column) -> Column:
    """The bot filter: keep a post unless it is flagged with confidence at or above threshold.

    A NULL flag counts as not a bot and a NULL confidence as 0.
    """
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (~F.coalesce(is_bot_col, F.lit(False))) | (
        F.coalesce(confidence, F.lit(0.0)) < thr
    )
