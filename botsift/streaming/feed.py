"""Continuous load of the landed JSON feed into the posts and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.sources import feed
from botsift.streaming.posts import read_batches, read_landing


def read_feed_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Landed feed lines (Parquet files of line_id, source_file, payload) read as a stream."""
    return read_landing(spark, landing, feed.FEED_LINE_SCHEMA)


def _load_batch(posts_dir: str, quarantine_dir: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_feed_lines(batch).persist()
        feed.valid_posts(parsed).write.mode("overwrite").parquet(f"{posts_dir}/batch_id={batch_id}")
        feed.quarantined(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        parsed.unpersist()
    return load


def stream_ingest_post_lines(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """Load newly landed feed lines continuously; return the posts table loaded so far.

    Lines seen before (same line_id, in this or any earlier batch) are dropped
    by streaming deduplication, whose seen-id state lives in the checkpoint;
    each batch's rows are written under its batch id, so a replayed batch
    overwrites rather than repeats its output.
    """
    lines = read_feed_stream(spark, landing).dropDuplicates(["line_id"])
    q = (lines.writeStream.outputMode("append")
         .foreachBatch(_load_batch(f"{out_dir}/posts", f"{out_dir}/quarantine"))
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = read_batches(spark, f"{out_dir}/posts")
    if rows is None:
        return feed.valid_posts(feed.parse_feed_lines(spark.createDataFrame([], feed.FEED_LINE_SCHEMA)))
    return rows.select(*feed.FEED_COLUMNS)
