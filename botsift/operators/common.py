"""Small shared helpers: size-checked broadcast and one-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension table that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and Catalyst/AQE choose a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str],
    latest: bool,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order`` tuple.

    Expressed as ``min``/``max`` of a struct ``(order..., row)``, so the
    aggregation combines map-side: a key holding a third of all rows is reduced
    to one row per input partition before the shuffle, unlike a window
    partitioned by the key.  ``order`` must end in a unique column so the row
    payload is never compared.
    """
    columns = list(columns or df.columns)
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*[F.col(c) for c in columns]).alias("_row"))
    agg = (F.max if latest else F.min)(packed).alias("_pick")
    return df.groupBy(*keys).agg(agg).select("_pick._row.*")


def cohort(is_bot: str = "is_bot") -> Column:
    """'bot' for a flagged post, 'real' otherwise (a NULL flag is real)."""
    return F.when(F.coalesce(F.col(is_bot), F.lit(False)), F.lit("bot")).otherwise(F.lit("real"))
