"""Prepare a document table for training: five stages, each written as Parquet and read by the next.

Documents without a recognisable or wanted language are dropped, one document of each group
of near duplicates stays, documents that hold benchmark passages are dropped,
secrets are masked, and what is left is encoded into vocabulary pieces.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import decontamination, jaccard_join, language_id, secrets, sentencepieces
from botsift.session import materialize, new_work_dir

# Documents are near duplicates when they share this part of their runs of so many words.
NEAR_WORDS = 5
NEAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str,
                         wanted: Sequence[str] | None = None) -> DataFrame:
    """Drop documents whose language cannot be told (no text, or no letters in it) or is not among ``wanted``.

    The predicted language decides, and fills in ``lang`` where that is NULL.  By default every
    language is wanted.  Without any labels to learn from, languages have no names, and texts
    with letters stay.
    """
    found = language_id.language(F.col("text"), language_id.fit(docs))

    def stays(found: Column) -> Column:
        known = ~found["lang"].eqNullSafe(language_id.UNKNOWN)
        return known if wanted is None else known & F.coalesce(found["lang"].isin(*wanted), F.lit(True))

    # As part of the explode, the test does not make the network read each text twice.
    rows = docs.select(whole_row(docs), F.explode(F.filter(F.array(found), stays)).alias("found"))
    return rows.select(*[F.coalesce("doc.lang", "found.lang").alias(c) if c == "lang" else F.col(f"doc.`{c}`")
                         for c in docs.columns])


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct, whose name hides theirs."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def numbered(docs: DataFrame) -> DataFrame:
    """(doc, row): each stored row as a struct, and a number that is the same each time the table is read.

    The number is made of the row's file and its place there.  A table that does not come
    straight from files is stored first.
    """
    try:
        places = docs.select(whole_row(docs), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return numbered(materialize(docs))
    paths = sorted(r.file for r in places.select("file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "number long, file string")
    return places.join(F.broadcast(files), "file").select("doc", (F.shiftleft("number", 40) + F.col("place")).alias("row"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of rows linked by nearly equal n-gram sets, keep the one with the smallest id.

    Rows are told apart by their place in the table: ids may be NULL or repeated.  A row
    with an id goes before one without.
    """
    rows = numbered(docs)
    texts = rows.select("row", "doc.text")
    groups = jaccard_join.similar_groups(texts, words=NEAR_WORDS, percent=NEAR_PERCENT, id_col="row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(first["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.filter(F.size(decontamination.leaks(items, F.col("text"))) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    masked = docs.withColumn("text", secrets.redacted(F.col("text"), secrets.fit(docs)))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL)
    return sentencepieces.encode(docs, sentencepieces.Pieces(model))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    work, docs = new_work_dir(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
