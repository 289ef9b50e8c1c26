"""Exact nearest neighbours by inner product, with a vector-approximation file.

The file holds one byte for each component: the cell of a grid that the component lies
in.  A scan of the cells bounds every candidate's score from both sides.  Candidates
whose upper bound lies below the k-th best lower bound cannot be in the result.  Of
the few others, exact vectors are read in the order of their upper bounds: the first k,
and then those that could still beat the k-th exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from botsift.llm import vector_blocks as vb
from botsift.session import materialize

SCALE = 1024
NEIGHBOURS = 10
CELLS = 256
# Queries whose bounds are worked out at once; bounds the working arrays of a task.
QUERIES_AT_ONCE = 256
FILE = "block int, width int, id binary, cells binary, low binary, step binary"
BOUNDS = "query_id long, id long, least double, most double"


def to_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell of each component, and for each dimension where cell 0 starts and how many whole numbers a cell holds."""
    low = vectors.min(axis=0)
    step = (vectors.max(axis=0) - low) // CELLS + 1
    return ((vectors - low) // step).astype(np.uint8), low, step


def bounds(queries: np.ndarray, cells: np.ndarray, low: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the inner product of each query with any vector in the cells.

    Returns a matrix (queries by rows of cells), and what to add to each of its rows for the
    least and for the greatest product.
    """
    asked = queries.astype(float)
    inner = (asked * step).astype(np.float32) @ cells.T.astype(np.float32)
    # Covers the rounding of single precision, and of very large products.
    slack = np.abs(asked) @ (2.0 ** -22 * (len(step) + 4) * step * CELLS + 1e-12 * np.abs(low))
    start = asked @ low
    return inner, start + np.minimum(asked, 0) @ (step - 1) - slack, start + np.maximum(asked, 0) @ (step - 1) + slack


def approximation_file(vectors: DataFrame) -> DataFrame:
    """Write the cells of all vectors (``id``, ``vector``) in blocks, without the vectors themselves."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = to_cells(vb.vectors_of(row).astype(np.int64))
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "width": row["width"], "id": row["id"],
                    **{name: values.tobytes() for name, values in zip(("cells", "low", "step"), found)}}],
                    pa.schema([("block", pa.int32()), ("width", pa.int32()), *(
                        (name, pa.binary()) for name in ("id", "cells", "low", "step"))]))

    blocks, _ = vb.pack(vectors, vb.BLOCK_ROWS)
    return materialize(blocks.mapInArrow(build, FILE))


def possible_neighbours(file: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, id, least, most): candidates that may be among the ``k`` best, with bounds of their scores."""

    def search(query: dict, candidates: list[dict]) -> Iterator[dict[str, np.ndarray]]:
        asked, every = vb.vectors_of(query), vb.integers(query["id"])
        certain = np.full(len(every), -np.inf)  # scores that k candidates reach for certain
        for candidate in candidates:
            ids = vb.integers(candidate["id"])
            cells = np.frombuffer(candidate["cells"], np.uint8).reshape(len(ids), -1)
            low, step = vb.integers(candidate["low"]), vb.integers(candidate["step"])
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                own = every[part]
                inner, least, most = bounds(asked[part], cells, low, step)
                itself = np.isin(ids, own)
                inner[:, itself] = np.where(own[:, None] == ids[itself], -np.inf, inner[:, itself])
                reached = vb.raised(vb.below(certain[part] - least), inner, k)
                certain[part] = np.maximum(certain[part], reached + least)
                q, c = np.nonzero(inner >= vb.below(certain[part] - most)[:, None])
                other = own[q] != ids[c]
                q, c = q[other], c[other]
                yield {"query_id": own[q], "id": ids[c], "least": inner[q, c] + least[q], "most": inner[q, c] + most[q]}

    asked, count = vb.pack(queries, vb.QUERY_ROWS)
    found = vb.compare(file, asked, count, search, BOUNDS)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("least"), "id")
    certain = F.min(F.when(F.col("place") == k, F.col("least"))).over(Window.partitionBy("query_id"))
    return (found.withColumn("place", F.row_number().over(ranked)).withColumn("certain", certain)
            .filter("certain is null or most >= certain").drop("place", "certain"))


def _scored(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Read the exact vectors of the pairs and multiply them."""
    return (pairs.join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
            .join(vectors, "id").select("query_id", "id", F.aggregate(
                F.zip_with("asked", "vector", lambda x, y: x * y), F.lit(0).cast("long"), lambda a, x: a + x).alias("score")))


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of greatest inner product for each query row, itself excepted.

    ``vectors`` has ``id`` and ``vector`` (array of integers whose products fit into 64 bits).  A
    row with a NULL id, vector or component, or an empty vector, takes no part; of several rows with one id,
    the one with the smallest vector does.  Vectors of different lengths do not meet.  Returns
    query_id, rank (from 1), id and score, ties to the smaller id.
    """
    whole = materialize(vb.one_row_per_id(vectors, ["vector"]))
    queries = whole.filter(is_query)
    # Of equal vectors only the smallest ids can be in a result: k of them, and the query itself.
    equal = Window.partitionBy("vector").orderBy("id")
    given = whole.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1).drop("copy")
    possible = possible_neighbours(approximation_file(given), queries, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("most"), "id")
    possible = materialize(possible.withColumn("place", F.row_number().over(order)))
    first = materialize(_scored(possible.filter(F.col("place") <= k), queries, whole))
    reached = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    open_ = possible.filter(F.col("place") > k).join(reached, "query_id").filter("most >= reached")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (first.union(_scored(open_, queries, whole)).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others of the highest inner product on a grid of 1/1024."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = rows.select(F.col("vec_id").cast("long").alias("id"), vb.on_grid(F.col("embedding"), SCALE).alias("vector"))
    return top_neighbours(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
