"""Vectors packed into blocks, and a set of queries compared with all rows block by block.

Queries and candidates are cut into blocks of bounded size.  Every block of queries
meets every block of candidates once, in a task that holds one block of queries and a
few of candidates, so neither side is ever gathered or broadcast whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors in one block of candidates, and in one block of queries.
BLOCK_ROWS, QUERY_ROWS = 8192, 32768
# Blocks of candidates that a task holds at most, on average.
GROUP_BLOCKS = 32


def on_grid(vector: Column, scale: int) -> Column:
    """Whole numbers of 1/``scale`` for each component; NULL if the vector is NULL, empty, or holds a NULL or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def one_row_per_id(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows without NULLs in id and ``columns``, vectors included; of several with one id, the one with the smallest values."""
    whole = rows.select("id", *columns).dropna().filter("size(vector) > 0 and not exists(vector, x -> x is null)")
    return whole.groupBy("id").agg(F.min(F.struct(*columns)).alias("row")).select("id", "row.*")


def pack(rows: DataFrame, size: int, integers: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` rows, and the number that they are numbered up to.

    ``rows`` has ``id``, ``vector`` (array of integers) and the columns ``integers``.  Each becomes
    one binary value of 64-bit integers, or for vectors of the smallest integers that hold them (see
    ``vectors_of``); vectors of different lengths go to different blocks.
    """
    count = rows.count() // size + 1
    names = ["id", *integers]

    def build(table: pa.Table) -> pa.Table:
        widths = pc.list_value_length(table["vector"]).to_numpy()
        packed = []
        for width in np.unique(widths):
            own = table.filter(pa.array(widths == width)).combine_chunks()
            packed.append({"block": table["block"][0].as_py(), "width": int(width),
                           "vector": _smallest(np.concatenate([c.flatten().to_numpy() for c in own["vector"].chunks])),
                           **{n: own[n].to_numpy().astype(np.int64).tobytes() for n in names}})
        return pa.Table.from_pylist(packed, pa.schema([("block", pa.int32()), ("width", pa.int32()), *(
            (n, pa.binary()) for n in ["vector", *names])]))

    schema = ", ".join(["block int", "width int", *(f"{n} binary" for n in ["vector", *names])])
    return (rows.select("vector", *names).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
            .groupBy("block").applyInArrow(build, schema), count)


def _copies(blocks: DataFrame, cells: Callable[[int], Iterable[int]]) -> DataFrame:
    """Each block once for every cell that ``cells`` names for its number, passed on one copy at a time."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                for cell in cells(row["block"][0].as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([cell], pa.int32()), *row.columns], ["cell", *row.schema.names])

    return blocks.mapInArrow(send, ", ".join(["cell int", *(f"{name} {kind}" for name, kind in blocks.dtypes)]))


def compare(candidates: DataFrame, queries: DataFrame, query_blocks: int,
            search: Callable[[dict, list[dict]], Iterator[dict[str, np.ndarray]]], schema: str) -> DataFrame:
    """Run ``search(query block, candidate blocks)`` so that all blocks with vectors of one length meet once.

    Candidates are dealt into groups, and each pair of a group and a query block is a cell with its
    own copy of both.  ``schema`` has long and double columns.  There are about as many cells as shuffle partitions, or more where groups
    would become too large for a task.
    """
    blocks = candidates.count()
    partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, min(blocks, -(-partitions // query_blocks)), -(-blocks // GROUP_BLOCKS))
    given = _copies(candidates, lambda block: range(block % groups * query_blocks, (block % groups + 1) * query_blocks))
    asked = _copies(queries, lambda block: range(block, groups * query_blocks, query_blocks))
    columns = {name: pa.float64() if kind == "double" else pa.int64() for name, kind in map(str.split, schema.split(", "))}

    def run(given: pa.Table, asked: pa.Table) -> pa.Table:
        held, found = given.to_pylist(), []
        for query in asked.to_pylist():
            found += search(query, [c for c in held if c["width"] == query["width"]])
        return pa.table({n: pa.array(np.concatenate([f[n] for f in found]) if found else [], t) for n, t in columns.items()})

    return given.groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(run, schema)


def integers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


def _smallest(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(min(int(values.min()), -1 - int(values.max())))).tobytes()


def vectors_of(block: dict) -> np.ndarray:
    """The vectors of a packed block, one in each row."""
    count = len(block["id"]) // 8
    return np.frombuffer(block["vector"], f"i{len(block['vector']) // (count * block['width'])}").reshape(count, -1)


def below(values: np.ndarray) -> np.ndarray:
    """Single-precision numbers that are not greater."""
    return np.nextafter(values.astype(np.float32), np.float32(-np.inf))


def raised(certain: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """For each row, the greater of ``certain`` and the k-th greatest value of ``least``."""
    rows = np.flatnonzero(np.count_nonzero(least > below(certain)[:, None], axis=1) >= k)
    certain = certain.copy()
    if len(rows):
        certain[rows] = np.maximum(certain[rows], np.partition(least[rows], -k, axis=1)[:, -k])
    return certain


def best_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, group))
    start = np.searchsorted(group[order], group[order], side="left")
    return order[np.arange(len(order)) - start < k]


def scores_between(queries: np.ndarray, vectors: np.ndarray, wanted: np.ndarray, bottom: np.ndarray, top: np.ndarray,
                   at_once: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and integer inner product of the ``wanted`` pairs that score from ``bottom`` to ``top`` of their query."""
    largest = queries.shape[1] * max(abs(int(queries.min())), int(queries.max())) * max(abs(int(vectors.min())), int(vectors.max()))
    if 16 * np.count_nonzero(wanted) > wanted.size and largest < 1 << 53:
        # For many of all pairs one matrix product is cheaper; floats hold these whole numbers exactly.
        kind = np.float32 if largest < 1 << 24 else np.float64
        scores = queries.astype(kind) @ vectors.T.astype(kind)
        q, v = np.nonzero(wanted & (scores >= np.ceil(bottom).astype(kind)[:, None]) & (scores <= np.floor(top).astype(kind)[:, None]))
        return q, v, scores[q, v].astype(np.int64)
    q, v = np.nonzero(wanted)
    parts = [np.einsum("ij,ij->i", queries[q[a:a + at_once]].astype(np.int64), vectors[v[a:a + at_once]].astype(np.int64))
             for a in range(0, len(q), at_once)]
    scores = np.concatenate(parts or [np.zeros(0, np.int64)])
    held = np.flatnonzero((scores >= bottom[q]) & (scores <= top[q]))
    return q[held], v[held], scores[held]
