"""Ordered per-key operations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so
an account that writes a third of all posts becomes a third of the job in one
task.  These operators partition by ``(key, time bucket)`` instead and carry
the one value that crosses a bucket boundary through a small per-bucket
summary (one row per non-empty key and bucket):

* :func:`with_previous` -- the previous row of the same key (like ``lag``);
* :func:`asof_join` -- the latest right row at or before each left row.

Both are compositions of aggregations, unions and windows; the big side is
shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width: one hour of event time.
DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: Column, seconds: int) -> Column:
    """Whole ``seconds``-wide buckets of a timestamp (NTZ or not)."""
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.floor(micros / F.lit(seconds * 1_000_000)).cast("bigint")


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: its value on the previous row of the key.

    Rows are ordered by ``order`` (a timestamp first, then unique tie-breakers);
    the first row of a key gets NULLs.  Rows whose key or timestamp is NULL are
    returned with NULLs and take no part in the ordering.
    """
    time_col = order[0]
    valid = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    payload = list(df.columns)
    tracked = list(dict.fromkeys([*order, *cols]))
    rows = df.filter(valid).withColumn("_b", time_bucket(F.col(time_col), bucket_seconds))

    last = rows.groupBy(key, "_b").agg(
        F.max(F.struct(*[F.col(c) for c in tracked])).alias("_last"))
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_b"))
    ).filter(F.col("_carry").isNotNull())

    real = rows.select(
        *[F.col(c) for c in payload], "_b", F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in tracked]).alias("_cur"),
    )
    sentinel = carry.select(
        *[(F.col(key) if c == key else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in payload],
        "_b", F.lit(0).alias("_kind"), F.col("_carry").alias("_cur"),
    )
    w = Window.partitionBy(key, "_b").orderBy("_kind", *[F.col(f"_cur.{c}") for c in order])
    joined = (
        real.unionByName(sentinel)
        .withColumn("_prev", F.lag("_cur").over(w))
        .filter(F.col("_kind") == 1)
        .select(*payload, *[F.col(f"_prev.{c}").alias(prefix + c) for c in cols])
    )
    rest = df.filter(~valid).select(
        *payload, *[F.lit(None).cast(df.schema[c].dataType).alias(prefix + c) for c in cols])
    return joined.unionByName(rest)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    right_cols: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    prefix: str = "",
) -> DataFrame:
    """Attach to each left row the latest right row of its key at or before ``left_time``.

    Ties on ``right_time`` go to the larger ``right_tiebreak``.  Left rows with a
    NULL key or time, or without such a right row, get NULL right columns.
    ``right_cols`` are added as ``prefix + name``; the right key and time may be
    among them.
    """
    lcols = list(left.columns)
    rtracked = list(dict.fromkeys([right_time, right_tiebreak, *right_cols]))
    rtypes = {c: right.schema[c].dataType for c in rtracked}

    lvalid = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    lrows = left.filter(lvalid).withColumn("_b", time_bucket(F.col(left_time), bucket_seconds))
    rrows = (
        right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
        .select(key, *rtracked)
        .withColumn("_b", time_bucket(F.col(right_time), bucket_seconds))
    )
    rstruct = F.struct(*[F.col(c) for c in rtracked])

    # Latest right row of every earlier bucket, for each (key, bucket) that has left rows.
    rlast = rrows.groupBy(key, "_b").agg(F.max(rstruct).alias("_r")).withColumn("_k", F.lit(1))
    lbuckets = lrows.groupBy(key, "_b").agg(F.lit(None).cast(rlast.schema["_r"].dataType).alias("_r")) \
        .withColumn("_k", F.lit(0))
    before = Window.partitionBy(key).orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rlast.unionByName(lbuckets)
        .withColumn("_carry", F.last("_r", ignorenulls=True).over(before))
        .filter((F.col("_k") == 0) & F.col("_carry").isNotNull())
        .select(key, "_b", "_carry")
    )

    def _nulls(cols, types):
        return [F.lit(None).cast(types[c]).alias(c) for c in cols]

    ltypes = {c: left.schema[c].dataType for c in lcols}
    other_l = [c for c in lcols if c != key]
    left_part = lrows.select(
        *lcols, "_b", F.lit(2).alias("_kind"), F.col(left_time).alias("_t"),
        F.lit(None).cast("bigint").alias("_tb"), F.lit(None).cast(rlast.schema["_r"].dataType).alias("_r"))
    right_part = rrows.select(
        key, *_nulls(other_l, ltypes), "_b", F.lit(1).alias("_kind"), F.col(right_time).alias("_t"),
        F.col(right_tiebreak).cast("bigint").alias("_tb"), rstruct.alias("_r"))
    carry_part = carry.select(
        key, *_nulls(other_l, ltypes), "_b", F.lit(0).alias("_kind"),
        F.lit(None).cast(left.schema[left_time].dataType).alias("_t"),
        F.lit(None).cast("bigint").alias("_tb"), F.col("_carry").alias("_r"))

    # Sentinel first, then by time; at equal times right rows precede left rows.
    w = (Window.partitionBy(key, "_b")
         .orderBy(F.when(F.col("_kind") == 0, 0).otherwise(1), "_t", "_kind", "_tb")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (
        left_part.unionByName(right_part).unionByName(carry_part)
        .withColumn("_m", F.last("_r", ignorenulls=True).over(w))
        .filter(F.col("_kind") == 2)
        .select(*lcols, *[F.col(f"_m.{c}").alias(prefix + c) for c in right_cols])
    )
    rest = left.filter(~lvalid).select(*lcols, *[F.lit(None).cast(rtypes[c]).alias(prefix + c) for c in right_cols])
    return matched.unionByName(rest)


def with_next(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: its value on the next row of the key.

    Implemented as :func:`with_previous` over the mirrored order (negated
    timestamp and tie-breakers), so it shares its skew behaviour.
    """
    time_col, *ties = order
    mirrored = df.withColumn("_rt", F.timestamp_micros(-F.unix_micros(F.col(time_col).cast("timestamp"))))
    for i, t in enumerate(ties):
        mirrored = mirrored.withColumn(f"_rt{i}", -F.col(t))
    out = with_previous(mirrored, key, ["_rt", *[f"_rt{i}" for i in range(len(ties))]], cols,
                        bucket_seconds, prefix)
    return out.drop("_rt", *[f"_rt{i}" for i in range(len(ties))])


def lower_median(df: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """Exact lower median of a non-negative ``bigint`` per key, without collecting a group.

    The lower median is the sorted value at 0-based position floor((k - 1) / 2).
    It is found by radix selection over four 16-bit digits: each round counts
    the remaining candidates per (key, digit) -- an aggregation that combines
    map-side -- and picks the digit holding the target rank from a cumulative
    count over at most 65,536 rows per key.  A hot key therefore never puts its
    values into one task's memory.

    The per-key state (target rank and digits chosen so far) has one row per
    key; when the key count is within the broadcast bound it is broadcast, so
    the values are never shuffled by key for the join.  The values are
    persisted once and the small state is checkpointed after each round.
    """
    from pyspark import StorageLevel

    from botsift.operators.common import BROADCAST_ROW_LIMIT
    from botsift.session import cut_lineage

    vals = df.select(F.col(key), F.col(value).cast("bigint").alias("_v")).filter(
        F.col(key).isNotNull() & F.col("_v").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    state = cut_lineage(vals.groupBy(key).agg(F.count(F.lit(1)).alias("_k")).select(
        key, F.floor((F.col("_k") - 1) / 2).cast("bigint").alias("_r"), F.lit(0).cast("bigint").alias("_prefix")))
    small = state.count() <= BROADCAST_ROW_LIMIT

    def side(frame: DataFrame) -> DataFrame:
        return F.broadcast(frame) if small else frame

    for shift in (48, 32, 16, 0):
        candidates = vals.join(side(state), key)
        if shift + 16 < 64:
            candidates = candidates.filter(F.shiftrightunsigned(F.col("_v"), shift + 16) == F.col("_prefix"))
        digits = (
            candidates
            .groupBy(key, F.shiftrightunsigned(F.col("_v"), shift).bitwiseAND(0xFFFF).alias("_d"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        w = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
        chosen = (
            digits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
            .join(side(state), key)
            .filter((F.col("_before") <= F.col("_r")) & (F.col("_r") < F.col("_before") + F.col("_n")))
            .select(
                key,
                (F.col("_r") - F.col("_before")).alias("_r"),
                (F.shiftleft(F.col("_prefix"), 16) + F.col("_d")).alias("_prefix"),
            )
        )
        state = cut_lineage(chosen)
    vals.unpersist()
    return state.select(key, F.col("_prefix").alias(out))
