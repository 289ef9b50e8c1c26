"""Author-profile observations: current profile, change history, jumps, renames, as-of lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.operators.common import pick_per_key
from botsift.operators.sequence import asof_join, with_next, with_previous

SNAPSHOT_ORDER = ["observed_at", "snapshot_id"]

# Profile fields whose change opens a new version in the profile history.
TRACKED_FIELDS = ("screen_name", "name", "description", "verified", "default_profile", "default_profile_image")

# Snapshot columns that replace the embedded profile when rescoring.
SNAPSHOT_PROFILE_FIELDS = (
    "screen_name", "name", "followers_count", "friends_count", "statuses_count",
    "favourites_count", "listed_count", "verified", "default_profile", "default_profile_image",
    "description",
)


def current_profiles(snapshots: DataFrame) -> DataFrame:
    """One row per account: its newest snapshot (latest observed_at, then larger snapshot_id).

    Columns: author_id first, then the snapshot's other columns as stored.
    """
    cols = ["author_id"] + [c for c in snapshots.columns if c != "author_id"]
    return pick_per_key(snapshots, ["author_id"], SNAPSHOT_ORDER, latest=True, columns=cols)


def merge_profiles(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert newer observations into a current-profile table.

    Keeping the newest snapshot is associative and idempotent, so merging
    batches in any order, or the same batch twice, gives the same table.
    """
    rows = updates if current is None else current.unionByName(updates.select(*current.columns))
    return current_profiles(rows)


def follower_jumps(snapshots: DataFrame, min_gain: int = 1000) -> DataFrame:
    """Consecutive observations of an account whose follower count rose by at least ``min_gain``."""
    rows = snapshots.filter(F.col("followers_count").isNotNull()).select(
        "author_id", "observed_at", "snapshot_id", "followers_count")
    pairs = with_previous(rows, "author_id", SNAPSHOT_ORDER, ["snapshot_id", "followers_count"])
    gain = F.col("followers_count") - F.col("prev_followers_count")
    return pairs.filter(gain >= min_gain).select(
        F.col("snapshot_id").alias("to_snapshot_id"),
        "author_id",
        F.col("prev_snapshot_id").alias("from_snapshot_id"),
        "observed_at",
        F.col("prev_followers_count").alias("followers_before"),
        F.col("followers_count").alias("followers_after"),
        gain.alias("gain"),
    )


def screen_name_changes(snapshots: DataFrame) -> DataFrame:
    """Renames between consecutive observations of an account (case-sensitive)."""
    rows = snapshots.filter(F.col("screen_name").isNotNull()).select(
        "author_id", "observed_at", "snapshot_id", "screen_name")
    pairs = with_previous(rows, "author_id", SNAPSHOT_ORDER, ["screen_name"])
    return pairs.filter(
        F.col("prev_screen_name").isNotNull() & (F.col("prev_screen_name") != F.col("screen_name"))
    ).select(
        "snapshot_id", "author_id", F.col("observed_at").alias("changed_at"),
        F.col("prev_screen_name").alias("old_screen_name"),
        F.col("screen_name").alias("new_screen_name"),
    )


def profile_history(snapshots: DataFrame) -> DataFrame:
    """Versioned profile history: a version opens whenever a tracked field changes.

    Fields compare NULL-safely and exactly.  ``valid_to`` is the next version's
    ``valid_from``, NULL for the open version.
    """
    rows = snapshots.select("author_id", *SNAPSHOT_ORDER, *TRACKED_FIELDS)
    prev = with_previous(rows, "author_id", SNAPSHOT_ORDER, ["snapshot_id", *TRACKED_FIELDS])
    same = F.lit(True)
    for f in TRACKED_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"prev_{f}"))
    starts = prev.filter(F.col("prev_snapshot_id").isNull() | ~same).select(
        "author_id", *SNAPSHOT_ORDER, *TRACKED_FIELDS)
    versions = with_next(starts, "author_id", SNAPSHOT_ORDER, ["observed_at"])
    return versions.select(
        "snapshot_id", "author_id",
        F.col("observed_at").alias("valid_from"),
        F.col("next_observed_at").alias("valid_to"),
        *TRACKED_FIELDS,
    )


def asof_profiles(posts: DataFrame, snapshots: DataFrame, cols) -> DataFrame:
    """Attach the author's latest snapshot at or before each post's creation time."""
    return asof_join(
        posts, snapshots, key="author_id", left_time="created_at",
        right_time="observed_at", right_tiebreak="snapshot_id", right_cols=list(cols), prefix="snap_",
    )


def profile_from_snapshot(prefix: str = "snap_") -> Column:
    """The profile struct built from a matched snapshot; NULL fields stay NULL (defaults apply later)."""
    return F.struct(
        *[F.col(prefix + f).alias(f) for f in SNAPSHOT_PROFILE_FIELDS],
        F.col(prefix + "account_created_at").alias("created_at"),
    )
