"""Jobs over the landed JSON feed: validated load, lenient typing, per-file quality."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.session import new_work_dir
from botsift.sources import feed
from botsift.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_post_lines").select(
        *[F.col(f.name).cast(f.dataType) for f in feed.FEED_LINE_SCHEMA.fields])


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) or os.path.exists(path)


def load_feed(spark: SparkSession, lines: DataFrame, posts_path: str, quarantine_path: str) -> dict[str, int]:
    """Append new valid lines to the posts table and new invalid ones to quarantine.

    Lines whose line_id is already in either table are skipped, so rerunning
    over files that were loaded before adds nothing.  Returns the counts added.
    """
    parsed = feed.parse_feed_lines(lines)
    for path in (posts_path, quarantine_path):
        if _table_exists(spark, path):
            seen = spark.read.parquet(path).select("line_id")
            parsed = parsed.join(seen, "line_id", "left_anti")
    parsed = parsed.persist()
    good = feed.valid_posts(parsed)
    bad = feed.quarantined(parsed)
    added = {"posts": good.count(), "quarantined": bad.count()}
    good.write.mode("append").parquet(posts_path)
    bad.write.mode("append").parquet(quarantine_path)
    parsed.unpersist()
    return added


def ingest_post_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed into a posts table (quarantining invalid lines) and return the posts table."""
    out_dir = out_dir or new_work_dir(spark, "feed-load")
    posts_path, quarantine_path = f"{out_dir}/posts", f"{out_dir}/quarantine"
    load_feed(spark, _lines(spark, data_dir), posts_path, quarantine_path)
    return spark.read.parquet(posts_path).select(*feed.FEED_COLUMNS)


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that is a JSON object as a typed post row (unreadable fields NULL)."""
    return feed.lenient_posts(feed.parse_feed_lines(_lines(spark, data_dir)))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, repeated lines, valid and invalid lines."""
    return feed.feed_quality(_lines(spark, data_dir))
