"""Session construction and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``; they never pick a
machine-local temporary folder themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC wall-clock timestamps, AQE for
# runtime re-planning (partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str = "local[8]",
    app_name: str = "botsift",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume (mainly for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session (``spark.checkpoint.dir`` or a directory set with
    ``setCheckpointDir``).  Only a single-machine ``local`` session without one
    gets a fresh folder of its own; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if not configured and sc.master.startswith("local"):
            import tempfile

            configured = tempfile.mkdtemp(prefix="botsift-checkpoints-")
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame reliably in the checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame to the checkpoint folder and read it back.

    Cuts lineage like a checkpoint; the planner then also knows the real size, where a
    checkpoint keeps an estimate that loops of joins multiply without bound.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_lean(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for a small frame made from large shuffles: their files go at once.

    Otherwise they stay on disk until the driver happens to collect its garbage.  Spark drops
    them after queries and checkpoints, not after writes, so the rows take a checkpoint first.
    """
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLE_FILES, "false")
    conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        rows = cut_lineage(df.select("*"))  # the setting holds for frames made from now on
    finally:
        conf.set(DROP_SHUFFLE_FILES, before)
    return materialize(rows)
