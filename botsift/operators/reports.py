"""Counts and sentiment reports over scored posts.

Every report is a global aggregation with map-side partial aggregation; the
only rows shuffled are partial counts.  Shares are computed over the already
aggregated rows (a handful of labels), never over posts.

Reports count posts, not accounts.  Percentages are ``100 * n / total``,
unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.operators.common import cohort

# Labels of the comparison grid, in display order.
COMPARISON_LABELS = ("positive", "negative", "neutral")
# Cohorts in display order.
COHORTS = ("real", "bot")
# Label a missing prediction counts as in the cohort reports.
MISSING_LABEL = "neutral"


def bot_counts(scored: DataFrame) -> DataFrame:
    """One row: bot_count, real_count, total_count (a NULL flag counts as real)."""
    return scored.agg(
        F.count_if(F.coalesce(F.col("is_bot"), F.lit(False))).alias("bot_count"),
        F.count(F.lit(1)).alias("total_count"),
    ).select(
        "bot_count",
        (F.col("total_count") - F.col("bot_count")).alias("real_count"),
        "total_count",
    )


def bot_share(scored: DataFrame) -> DataFrame:
    """Two rows (real, bot): n and pct of all posts; no rows for empty input."""
    return share_from_counts(bot_counts(scored))


def share_from_counts(counts: DataFrame) -> DataFrame:
    """Turn a (bot_count, real_count, total_count) row into the two cohort rows."""
    rows = F.array(
        F.struct(F.lit("real").alias("cohort"), F.col("real_count").alias("n")),
        F.struct(F.lit("bot").alias("cohort"), F.col("bot_count").alias("n")),
    )
    return (
        counts.filter(F.col("total_count") > 0)
        .select(F.inline(rows), "total_count")
        .select("cohort", "n", (F.lit(100.0) * F.col("n") / F.col("total_count")).alias("pct"))
    )


def cohort_label_counts(scored: DataFrame, label: str = "predicted_sentiment") -> DataFrame:
    """Posts per (cohort, sentiment); a missing label counts as neutral."""
    return scored.groupBy(
        cohort().alias("cohort"),
        F.coalesce(F.col(label), F.lit(MISSING_LABEL)).alias("sentiment"),
    ).agg(F.count(F.lit(1)).alias("n"))


def distribution_from_counts(counts: DataFrame) -> DataFrame:
    """sentiment, n, pct from (sentiment, n) rows, largest first, ties by label."""
    per_label = counts.groupBy("sentiment").agg(F.sum("n").cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return per_label.select(
        "sentiment", "n", (F.lit(100.0) * F.col("n") / total).alias("pct")
    ).orderBy(F.desc("n"), F.asc("sentiment"))


def sentiment_distribution(scored: DataFrame, only_cohort: str | None = None) -> DataFrame:
    """Count and share of each label, optionally within one cohort ('bot' or 'real')."""
    counts = cohort_label_counts(scored)
    if only_cohort is not None:
        counts = counts.filter(F.col("cohort") == only_cohort)
    return distribution_from_counts(counts)


def bot_sentiment(scored: DataFrame) -> DataFrame:
    """Sentiment distribution of bot posts only."""
    return sentiment_distribution(scored, "bot")


def real_sentiment(scored: DataFrame) -> DataFrame:
    """Sentiment distribution with bot posts excluded."""
    return sentiment_distribution(scored, "real")


def comparison_from_counts(counts: DataFrame) -> DataFrame:
    """The zero-filled cohort-by-label grid from (cohort, sentiment, n) rows.

    Labels outside the three are dropped, from the denominator too.
    """
    aggs = []
    for c in COHORTS:
        for lab in COMPARISON_LABELS:
            hit = (F.col("cohort") == c) & (F.col("sentiment") == lab)
            aggs.append(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{c}_{lab}"))
    wide = counts.agg(*aggs)
    rows = []
    for c in COHORTS:
        total = sum((F.col(f"{c}_{lab}") for lab in COMPARISON_LABELS), F.lit(0))
        for lab in COMPARISON_LABELS:
            n = F.col(f"{c}_{lab}")
            pct = F.when(total > 0, F.lit(100.0) * n / total).otherwise(F.lit(0.0))
            rows.append(F.struct(F.lit(c).alias("cohort"), F.lit(lab).alias("sentiment"),
                                 n.alias("n"), pct.alias("pct")))
    return wide.select(F.inline(F.array(*rows)))


def sentiment_comparison(scored: DataFrame) -> DataFrame:
    """Six rows: cohort (real, bot) by label (positive, negative, neutral), within-cohort pct."""
    return comparison_from_counts(cohort_label_counts(scored))


def analysis_summary(scored: DataFrame, label: str = "predicted_sentiment") -> DataFrame:
    """One row: total, bot and real counts and the count of each label over all posts."""
    flag = F.coalesce(F.col("is_bot"), F.lit(False))
    lab = F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(flag).alias("bot_count"),
        F.count_if(lab == "positive").alias("positive_count"),
        F.count_if(lab == "negative").alias("negative_count"),
        F.count_if(lab == "neutral").alias("neutral_count"),
    ).select(
        "total_count", "bot_count",
        (F.col("total_count") - F.col("bot_count")).alias("real_count"),
        "positive_count", "negative_count", "neutral_count",
    )


def exclusion_effect(counts: DataFrame) -> DataFrame:
    """What bot exclusion changes: each label's share over all posts and over real posts only.

    From (cohort, sentiment, n) rows: all_n and all_pct over every post,
    real_n and real_pct over real posts, and shift_pct = real_pct - all_pct.
    """
    per_label = counts.groupBy("sentiment").agg(
        F.sum("n").cast("bigint").alias("all_n"),
        F.coalesce(F.sum(F.when(F.col("cohort") == "real", F.col("n"))), F.lit(0)).cast("bigint").alias("real_n"),
    )
    everything = Window.partitionBy()
    all_total = F.sum("all_n").over(everything)
    real_total = F.sum("real_n").over(everything)
    real_pct = F.when(real_total > 0, F.lit(100.0) * F.col("real_n") / real_total).otherwise(F.lit(0.0))
    return per_label.select(
        "sentiment", "all_n", (F.lit(100.0) * F.col("all_n") / all_total).alias("all_pct"),
        "real_n", real_pct.alias("real_pct"),
    ).withColumn("shift_pct", F.col("real_pct") - F.col("all_pct"))


def report_tables(counts: DataFrame) -> dict[str, DataFrame]:
    """The four chart reports, all derived from one (cohort, sentiment, n) table."""
    per_cohort = counts.groupBy("cohort").agg(F.sum("n").alias("n"))
    share_counts = per_cohort.agg(
        F.coalesce(F.sum(F.when(F.col("cohort") == "bot", F.col("n"))), F.lit(0)).cast("bigint").alias("bot_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_count"),
    ).withColumn("real_count", F.col("total_count") - F.col("bot_count"))
    return {
        "bot_share": share_from_counts(share_counts).select(
            "cohort", F.lit(None).cast("string").alias("sentiment"), "n", "pct"),
        "bot_sentiment": distribution_from_counts(counts.filter(F.col("cohort") == "bot")).select(
            F.lit("bot").alias("cohort"), "sentiment", "n", "pct"),
        "real_sentiment": distribution_from_counts(counts.filter(F.col("cohort") == "real")).select(
            F.lit("real").alias("cohort"), "sentiment", "n", "pct"),
        "sentiment_comparison": comparison_from_counts(counts),
    }


def write_reports(scored: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the four chart reports as tables under ``out_dir`` and return them read back.

    The posts are scored and counted once: the small (cohort, sentiment)
    count table is written first and every report is derived from it, so
    model inference is never repeated per report.  Returned rows carry a
    ``report`` column naming their table.
    """
    spark = scored.sparkSession
    base_path = f"{out_dir}/cohort_label_counts"
    cohort_label_counts(scored).write.mode("errorifexists").format(fmt).save(base_path)
    counts = spark.read.format(fmt).load(base_path)
    parts = []
    for name, table in report_tables(counts).items():
        path = f"{out_dir}/{name}"
        table.write.mode("errorifexists").format(fmt).save(path)
        parts.append(spark.read.format(fmt).load(path).select(F.lit(name).alias("report"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
