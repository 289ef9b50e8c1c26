"""Bot features as Column expressions.

Each extractor returns an ordered ``{name: Column}`` dict, so a caller can
merge extractors (a later extractor wins a name clash) and select them in
one projection.  Nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsift.functions.text import UPPER_PATTERN, text_or_empty

Extractor = Callable[[], dict[str, Column]]

# Order of the 23 features in a feature record.
FEATURE_NAMES = (
    "text_length", "url_count", "mention_count", "hashtag_count", "caps_ratio",
    "exclamation_count", "question_count",
    "followers_count", "friends_count", "statuses_count", "favourites_count",
    "listed_count", "verified", "default_profile", "default_profile_image",
    "has_description", "name_length", "screen_name_length",
    "followers_friends_ratio", "friends_followers_ratio", "statuses_per_day",
    "hour_of_day", "day_of_week",
)

# Profile counts read from the author profile; absent counts are 0.
PROFILE_COUNTS = (
    "followers_count", "friends_count", "statuses_count", "favourites_count", "listed_count",
)


def _user(field: str, user: str = "user") -> Column:
    return F.col(user).getField(field)


def _occurrences(t: Column, n: Column, literal: str) -> Column:
    """Non-overlapping occurrences of a literal, from the length the text loses without it."""
    removed = n - F.length(F.replace(t, F.lit(literal), F.lit("")))
    return (removed / len(literal)).cast("int") if len(literal) > 1 else removed


def text_features(text: str = "text") -> dict[str, Column]:
    """Features 1-7 from the raw text (NULL as empty).

    Counts come from how much shorter the text gets without the searched
    characters, so no per-match arrays are built.
    """
    t = text_or_empty(text)
    n = F.length(t)
    uppers = n - F.length(F.regexp_replace(t, UPPER_PATTERN, ""))
    return {
        "text_length": n,
        "url_count": _occurrences(t, n, "http"),
        "mention_count": _occurrences(t, n, "@"),
        "hashtag_count": _occurrences(t, n, "#"),
        "caps_ratio": uppers / F.greatest(n, F.lit(1)),
        "exclamation_count": _occurrences(t, n, "!"),
        "question_count": _occurrences(t, n, "?"),
    }


def profile_features(user: str = "user") -> dict[str, Column]:
    """Features 8-18 from the author profile, with the extractor defaults.

    A NULL profile or field is absent: counts default to 0, ``verified`` to
    false, and the two default-profile flags to **true**.
    """
    out: dict[str, Column] = {
        c: F.coalesce(_user(c, user), F.lit(0).cast("bigint")) for c in PROFILE_COUNTS
    }
    out["verified"] = F.coalesce(_user("verified", user), F.lit(False)).cast("int")
    out["default_profile"] = F.coalesce(_user("default_profile", user), F.lit(True)).cast("int")
    out["default_profile_image"] = F.coalesce(
        _user("default_profile_image", user), F.lit(True)
    ).cast("int")
    out["has_description"] = (
        F.coalesce(_user("description", user), F.lit("")) != F.lit("")
    ).cast("int")
    out["name_length"] = F.length(F.coalesce(_user("name", user), F.lit("")))
    out["screen_name_length"] = F.length(F.coalesce(_user("screen_name", user), F.lit("")))
    return out


def follow_ratios(user: str = "user") -> dict[str, Column]:
    """Features 19-20: both counts are raised to at least 1 before dividing."""
    f = F.greatest(F.coalesce(_user("followers_count", user), F.lit(0).cast("bigint")), F.lit(1))
    g = F.greatest(F.coalesce(_user("friends_count", user), F.lit(0).cast("bigint")), F.lit(1))
    return {
        "followers_friends_ratio": f.cast("double") / g.cast("double"),
        "friends_followers_ratio": g.cast("double") / f.cast("double"),
    }


def account_activity(user: str = "user") -> dict[str, Column]:
    """Feature 21 and the placeholder account age it is derived from.

    The age is the status count integer-divided by 10, at least 1 day; real
    sign-up times are not used.
    """
    s = F.coalesce(_user("statuses_count", user), F.lit(0).cast("bigint"))
    age = F.greatest(F.call_function("div", s, F.lit(10)), F.lit(1).cast("bigint"))
    return {
        "account_age_days": age,
        "statuses_per_day": s.cast("double") / age.cast("double"),
    }


def temporal_features() -> dict[str, Column]:
    """Features 22-23: placeholders fixed at hour 12 and weekday 1."""
    return {
        "hour_of_day": F.lit(12).cast("int"),
        "day_of_week": F.lit(1).cast("int"),
    }


def real_time_features(
    created_at: str = "created_at", signup: Column | None = None, user: str = "user"
) -> dict[str, Column]:
    """Posting hour, weekday (Monday 0), calendar-day account age and statuses per day.

    These read real timestamps, unlike :func:`temporal_features`.
    """
    ts = F.col(created_at)
    signed_up = signup if signup is not None else _user("created_at", user)
    days = F.datediff(F.to_date(ts), F.to_date(signed_up))
    age = F.when(days.isNotNull(), F.greatest(days, F.lit(1)))  # greatest() alone would skip a NULL
    s = F.coalesce(_user("statuses_count", user), F.lit(0).cast("bigint"))
    return {
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
        "account_age_days": age,
        "statuses_per_day": s.cast("double") / age.cast("double"),
    }


def user_features(user: str = "user") -> dict[str, Column]:
    """Features 8-21: profile, follow ratios and statuses per day."""
    out = profile_features(user)
    out.update(follow_ratios(user))
    out["statuses_per_day"] = account_activity(user)["statuses_per_day"]
    return out


# The default extractor registry, in the order their output is merged.
DEFAULT_EXTRACTORS: Mapping[str, Extractor] = {
    "text_features": text_features,
    "user_features": user_features,
    "temporal_features": temporal_features,
}


def posting_time_features(created_at: str = "created_at") -> dict[str, Column]:
    """Features 22-23 from a real posting time: hour (0-23) and weekday (Monday 0)."""
    ts = F.col(created_at)
    return {"hour_of_day": F.hour(ts), "day_of_week": F.weekday(ts)}


# A registry whose temporal features read the real posting time instead of the placeholders.
REAL_TIME_EXTRACTORS: Mapping[str, Extractor] = {
    "text_features": text_features,
    "user_features": user_features,
    "temporal_features": posting_time_features,
}


def feature_columns(extractors: Mapping[str, Extractor] | None = None) -> dict[str, Column]:
    """Merge the output of every extractor; a later extractor wins a name clash."""
    merged: dict[str, Column] = {}
    for extract in (extractors or DEFAULT_EXTRACTORS).values():
        merged.update(extract())
    return merged
