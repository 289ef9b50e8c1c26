"""Bounded, repeatable samples for fitting models, and the split into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that no model learns labels from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, by: list[str], size: int) -> DataFrame:
    """About ``size`` rows (all, if there are fewer), picked by a hash of the columns ``by``; the same ones on every run."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), *by), F.lit(1 << 30)) < int(size / total * (1 << 30)))


def sample_of_each(rows: DataFrame, group_col: str, by: list[str], size: int, least: int) -> DataFrame:
    """About ``size`` rows, and about ``least`` of each group at least (all, if it has fewer).

    Rows are picked by a hash of the columns ``by``, the same ones on every run; the row
    of a group with the smallest hash is always among them.
    """
    hashed = rows.withColumn("pick", F.pmod(F.xxhash64(F.lit("sample"), *by), F.lit(1 << 30)))
    groups = hashed.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"), F.min("pick").alias("first")).collect()
    total = sum(g.n for g in groups)
    limits = [(g[0], max(g["first"], int(min(1, max(size / total, least / g.n)) * (1 << 30)))) for g in groups]
    kind = rows.schema[group_col].dataType.simpleString()
    limits = rows.sparkSession.createDataFrame(limits, f"`{group_col}` {kind}, upto long")
    return hashed.join(F.broadcast(limits), group_col).filter("pick <= upto").drop("pick", "upto")
