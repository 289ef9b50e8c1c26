"""Continuous versions of the post jobs, as Structured Streaming queries.

Posts arrive as Parquet files in a landing folder and are read as a stream in
file order (which follows ``row_id`` and ``ingested_at``).  Every job keeps
its progress and state in a checkpoint folder and writes through
``foreachBatch`` into folders named by batch id, overwriting on replay, so a
batch re-run after a failure or restart is written exactly once.  Results are
read back by taking, per key, the row of the latest batch.

Late-data rules are applied per row (``ingested_at`` against the window end
plus the allowance), so results do not depend on how input is split into
micro-batches.  Window state is bounded by an event-time watermark: counters
are dropped once no row can count for them any more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.functions import text as tx
from botsift.operators import bots, reports
from botsift.operators.common import pick_per_key
from botsift.operators.sentiment import analyze_sentiment
from botsift.sources.posts import POST_SCHEMA, flatten_posts



def read_landing(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    """Stream the Parquet files at ``landing``, a folder or a single file; an error if there are none."""
    files = spark.read.schema(schema).parquet(landing).inputFiles()
    if not files:
        raise FileNotFoundError(f"no Parquet files to stream at {landing}")
    folder, _, name = landing.rstrip("/").rpartition("/")
    stream = spark.readStream.schema(schema)
    if len(files) == 1 and files[0].endswith(f"/{name}"):  # a stream starts from a folder, not from a file
        return stream.option("pathGlobFilter", name).parquet(folder)
    return stream.parquet(landing)


def read_post_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Landed posts, read as a stream with the declared schema."""
    return read_landing(spark, landing, POST_SCHEMA)


def _batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def run_to_completion(stream: DataFrame, out: str, checkpoint: str, mode: str) -> None:
    """Process everything available now, writing each micro-batch under ``out``; then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    q = (stream.writeStream.outputMode(mode).foreachBatch(_batch_writer(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_batches(spark: SparkSession, out: str) -> DataFrame | None:
    """All micro-batch outputs written under ``out`` (each with its batch_id)."""
    try:
        return spark.read.option("basePath", out).parquet(f"{out}/batch_id=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the row written by the latest batch."""
    cols = [c for c in rows.columns if c != "batch_id"]
    return pick_per_key(rows, list(keys), ["batch_id"], latest=True, columns=cols)


# ---------------------------------------------------------------- dedupe

FLAT_POST_TYPE = T.StructType(
    [f for f in POST_SCHEMA.fields if f.name != "user"]
    + [T.StructField(f"user_{f.name}", f.dataType) for f in POST_SCHEMA["user"].dataType.fields]
)


def _dedupe_batch(out: str) -> Callable[[DataFrame, int], None]:
    """Write the rows of one micro-batch that pass deduplication under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.filter(F.col("id").isNotNull())
        first = pick_per_key(keyed, ["id"], ["row_id"], latest=False)
        earlier = read_batches(spark, out)
        if earlier is not None:
            seen = earlier.filter(F.col("batch_id") < batch_id).filter(F.col("id").isNotNull()).select("id")
            first = first.join(seen, "id", "left_anti")
        rows = flatten_posts(first).unionByName(flatten_posts(batch.filter(F.col("id").isNull())))
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def stream_dedupe_posts(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """Pass each post on once: its first delivery; rows without an id all pass.

    Within a micro-batch the delivery with the smallest row_id is chosen
    exactly, whatever order the rows arrive in; ids passed on by earlier
    batches are then removed with an anti-join against the ids already
    written.  Each batch writes under its batch id and reads only earlier
    batches, so a replayed batch overwrites its own output with the same rows.
    """
    q = (read_post_stream(spark, landing).writeStream.outputMode("append")
         .foreachBatch(_dedupe_batch(f"{out_dir}/posts"))
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = read_batches(spark, f"{out_dir}/posts")
    return rows.drop("batch_id") if rows is not None else spark.createDataFrame([], FLAT_POST_TYPE)


# ------------------------------------------------------- windowed counters


def windowed_counts(
    rows: DataFrame,
    key_cols: Sequence[str],
    window_start: str,
    window_end: str,
    window_minutes: int,
    lateness_seconds: int,
    sums: dict[str, Column],
) -> DataFrame:
    """Running sums per key of a posting-time window, with exact lateness and bounded state.

    A row counts when ``ingested_at`` is at most ``window_end`` plus the
    allowance; that rule is applied per row, so results do not depend on the
    micro-batch split.  Counting is a native streaming aggregation.  Its state
    is bounded by a watermark on ``least(created_at, ingested_at)``: the
    aggregation is also keyed by a window over that time (``_bucket``), which
    only splits a window's counts into parts summed when reading.  Because rows
    arrive in ingestion order, no row that passes the lateness rule is older
    than the watermark (delay = allowance + window + 10 minutes), while the
    state of a part is dropped once the watermark passes it.
    """
    allowed = F.col("ingested_at") <= F.col(window_end) + F.make_dt_interval(secs=F.lit(lateness_seconds))
    delay_minutes = lateness_seconds // 60 + window_minutes + 10
    return (
        rows.filter(allowed)
        .withColumn("_wm", F.least(F.col("created_at"), F.col("ingested_at")).cast("timestamp"))
        .withWatermark("_wm", f"{delay_minutes} minutes")
        .groupBy(F.window("_wm", f"{window_minutes} minutes").start.alias("_bucket"),
                 window_start, window_end, *key_cols)
        .agg(*[c.alias(n) for n, c in sums.items()])
    )


def _final_sums(spark: SparkSession, out: str, keys: Sequence[str], sums: Sequence[str]) -> DataFrame | None:
    """Latest written value of every (bucket, key) part, summed over the parts of each key."""
    rows = read_batches(spark, out)
    if rows is None:
        return None
    latest = latest_per_key(rows, ["_bucket", *keys])
    return latest.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def bot_share_window_stream(posts: DataFrame, minutes: int = 10, lateness_seconds: int = 3600) -> DataFrame:
    """Posts and bot posts per window of posting time, dropping posts that arrive too late."""
    scored = bots.detect_bots(posts).filter(F.col("created_at").isNotNull())
    w = F.window("created_at", f"{minutes} minutes")
    rows = scored.select(
        "created_at", "ingested_at", "is_bot",
        w.start.cast("timestamp_ntz").alias("window_start"), w.end.cast("timestamp_ntz").alias("window_end"))
    return windowed_counts(rows, [], "window_start", "window_end", minutes, lateness_seconds, {
        "posts": F.count(F.lit(1)), "bot_posts": F.count_if("is_bot")})


def stream_bot_share_windows(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """Run the windowed bot-share stream; return the final count of every window."""
    run_to_completion(bot_share_window_stream(read_post_stream(spark, landing)),
                      f"{out_dir}/windows", f"{out_dir}/checkpoint", "update")
    final = _final_sums(spark, f"{out_dir}/windows", ["window_start", "window_end"], ["posts", "bot_posts"])
    if final is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, "
                                         "posts bigint, bot_posts bigint")
    return final.select("window_start", "window_end", "posts", "bot_posts")


def hashtag_window_stream(posts: DataFrame, lateness_seconds: int = 7200) -> DataFrame:
    """Posts per hashtag per hour of posting time (a tag counts once per post)."""
    rows = posts.filter(F.col("created_at").isNotNull()).select(
        "created_at", "ingested_at",
        F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start"),
        F.explode(tx.hashtags("text")).alias("tag"),
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    return windowed_counts(rows, ["tag"], "window_start", "window_end", 60, lateness_seconds,
                           {"posts": F.count(F.lit(1))})


def stream_hashtag_windows(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """Run the trending-hashtag stream; return the final count of every (hour, tag)."""
    run_to_completion(hashtag_window_stream(read_post_stream(spark, landing)),
                      f"{out_dir}/hashtags", f"{out_dir}/checkpoint", "update")
    final = _final_sums(spark, f"{out_dir}/hashtags", ["window_start", "tag"], ["posts"])
    if final is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, tag string, posts bigint")
    return final.select("window_start", "tag", "posts")


# ------------------------------------------------------ running sentiment grid


def cohort_label_count_stream(posts: DataFrame) -> DataFrame:
    """Running posts per (cohort, label): a native streaming aggregation with bounded keys."""
    scored = analyze_sentiment(bots.detect_bots(posts))
    return reports.cohort_label_counts(scored)


def stream_sentiment_comparison(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """Keep the bot-versus-real grid current; return the grid after everything landed so far."""
    run_to_completion(cohort_label_count_stream(read_post_stream(spark, landing)),
                      f"{out_dir}/counts", f"{out_dir}/checkpoint", "update")
    rows = read_batches(spark, f"{out_dir}/counts")
    if rows is None:
        rows = spark.createDataFrame([], "cohort string, sentiment string, n bigint, batch_id bigint")
    return reports.comparison_from_counts(latest_per_key(rows, ["cohort", "sentiment"]))
