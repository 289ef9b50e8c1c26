"""Reading the stored tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.sources.posts import conform_posts

# Tables of the social-post domain, each one Parquet dataset named <table>.parquet.
TABLES = (
    "social_posts",
    "raw_post_lines",
    "author_snapshots",
    "model_logits",
    "scoring_models",
    "bot_annotations",
    "sentiment_annotations",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post deliveries, conformed to the post schema."""
    return conform_posts(read_table(spark, data_dir, "social_posts"))


class VersionedTable:
    """A keyed table kept as immutable Parquet versions under one folder.

    Each upsert writes ``version=N+1`` next to the previous versions and never
    rewrites files in place, so a failed or repeated write leaves the last
    complete version readable.  Readers take the newest complete version (one
    with a ``_SUCCESS`` marker).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _folders(self) -> dict[int, bool]:
        """Every version folder, and whether its write was completed."""
        fs, root = self._fs()
        if not fs.exists(root):
            return {}
        out = {}
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("version="):
                out[int(name.split("=", 1)[1])] = fs.exists(st.getPath().suffix("/_SUCCESS"))
        return out

    def versions(self) -> list[int]:
        return sorted(v for v, complete in self._folders().items() if complete)

    def read(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.path}/version={v[-1]}") if v else None

    def write(self, df: DataFrame) -> DataFrame:
        # A failed write may have left a folder behind; its number is not used again.
        target = f"{self.path}/version={max(self._folders(), default=0) + 1}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)
