"""Mine hard negatives: rows of other labels that score nearly as high as a true match.

Every vector is rotated by a fixed random rotation and kept as one bit for each
component, with its length and its alignment: the cosine between the vector and its
code.  A query is rotated too and cut into four bit planes, so its product with a code
is a few population counts.  The part of a vector that its code does not cover has a
known length and is orthogonal to the code; by the Cauchy-Schwarz inequality this
bounds the true score from both sides.  Only pairs whose interval reaches the scores
in question are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from botsift.llm import vector_blocks as vb
from botsift.session import materialize

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A hard negative scores between these percentages of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 50, 95
PLANES = 4
# Queries and candidates whose intervals are worked out at once, so that the working arrays stay in the processor's cache.
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 256, 1024
FOUND = "anchor_id long, other_id long, score long"
NEAR = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


class Codes(NamedTuple):
    """One-bit codes of a block of vectors."""

    bits: np.ndarray    # 64-bit words of each code
    length: np.ndarray  # of each vector
    align: np.ndarray   # cosine between vector and code


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, axis=1)
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def encode(vectors: np.ndarray) -> Codes:
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    align = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(vectors.shape[1])
    return Codes(_words(turned > 0), length, np.minimum(align, 1.0))


def intervals(queries: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with each coded vector."""
    width = queries.shape[1]
    root = np.sqrt(width)
    turned = queries @ rotation(width)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-300)
    level = np.rint((turned - low) / step).astype(np.uint8)
    missed = np.linalg.norm(turned - low - step * level, axis=1, keepdims=True)
    size = np.linalg.norm(turned, axis=1, keepdims=True)
    whole = np.uint16 if width << PLANES < 1 << 16 else np.uint32
    counts = np.zeros((len(queries), len(codes.length)), whole)
    both, common = np.empty(counts.shape, np.uint64), np.empty(counts.shape, np.uint8)
    for plane in reversed(range(PLANES)):
        bits = _words((level >> plane) & 1)
        counts <<= whole(1)
        for word in range(bits.shape[1]):
            np.bitwise_and(bits[:, word, None], codes.bits[:, word], out=both)
            counts += np.bitwise_count(both, out=common)
    ones = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)

    def single(values: np.ndarray) -> np.ndarray:
        return values.astype(np.float32)

    along = counts * single(2 * step / root)
    along += single(np.hstack([low, -step * level.sum(axis=1, keepdims=True)]) / root) @ single(
        np.stack([2 * ones - width, np.ones(len(ones))]))
    # How far single precision may be off, as a part of the query's length, and what that makes of the root below.
    off = 1e-6 * (8 + root)
    half = np.abs(along)
    half -= single(missed)
    np.maximum(half, 0, out=half)
    half *= half
    np.subtract(single(size ** 2), half, out=half)
    np.maximum(half, 0, out=half)
    np.sqrt(half, out=half)
    aside = codes.length * np.sqrt(1 - codes.align ** 2)
    half *= single(aside)
    half += single(np.hstack([missed, size, np.ones_like(size)])) @ single(np.stack([
        codes.length * codes.align, np.sqrt(2 * off) * aside + off * codes.length, np.full(len(aside), 1e-6)]))
    along *= single(codes.length * codes.align)
    return along - half, along + half


def _coded(blocks: DataFrame) -> DataFrame:
    """Add the codes to packed blocks and store both."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                codes = encode(vb.vectors_of(row.select(["id", "width", "vector"]).to_pylist()[0]).astype(float))
                for name, values in codes._asdict().items():
                    row = row.append_column(name, pa.array([values.tobytes()], pa.binary()))
                yield row

    extra = ", ".join(f"{name} binary" for name in Codes._fields)
    return materialize(blocks.mapInArrow(add, f"{blocks.schema.simpleString()[7:-1].replace(':', ' ')}, {extra}"))


class _Pair(NamedTuple):
    """Some queries of a block and some candidates, with the intervals of their scores."""

    part: np.ndarray  # positions in the block of queries
    q: dict[str, np.ndarray]
    c: dict[str, np.ndarray]
    least: np.ndarray
    most: np.ndarray

    def scored(self, fits: np.ndarray, bottom: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, candidate and score of those pairs in ``fits`` that score from ``bottom`` to ``top`` of their query."""
        reaches = fits & (self.most >= vb.below(bottom)[:, None]) & (self.least <= -vb.below(-top)[:, None])
        return vb.scores_between(self.q["vector"], self.c["vector"], reaches, bottom, top)


def _of_each(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Positions of each label."""
    order = np.argsort(labels, kind="stable")
    starts = np.flatnonzero(np.diff(labels[order], prepend=labels[order[:1]] - 1))
    return dict(zip(labels[order[starts]].tolist(), np.split(order, starts[1:])))


def _pairs(query: dict, candidates: list[dict], same_label: bool = False) -> Iterator[_Pair]:
    """All queries with all candidates, or only with those of their label."""
    asked = {"id": vb.integers(query["id"]), "label": vb.integers(query["label"]), "vector": vb.vectors_of(query)}
    asking = _of_each(asked["label"]) if same_label else {0: np.arange(len(asked["id"]))}
    for block in candidates:
        given = {"id": vb.integers(block["id"]), "label": vb.integers(block["label"]), "vector": vb.vectors_of(block)}
        codes = Codes(np.frombuffer(block["bits"], np.uint64).reshape(len(given["id"]), -1),
                      np.frombuffer(block["length"]), np.frombuffer(block["align"]))
        for label, held in (_of_each(given["label"]) if same_label else {0: np.arange(len(given["id"]))}).items():
            queries = asking.get(label, held[:0])
            for start in range(0, len(held) if len(queries) else 0, CANDIDATES_AT_ONCE):
                some = held[start:start + CANDIDATES_AT_ONCE]
                own, c = Codes(*(x[some] for x in codes)), {n: x[some] for n, x in given.items()}
                for at in range(0, len(queries), QUERIES_AT_ONCE):
                    part = queries[at:at + QUERIES_AT_ONCE]
                    q = {n: x[part] for n, x in asked.items()}
                    yield _Pair(part, q, c, *intervals(q["vector"].astype(float), own))


def _positives(k: int):
    def search(query: dict, candidates: list[dict]) -> Iterator[dict[str, np.ndarray]]:
        certain = np.full(len(query["id"]) // 8, -np.inf)  # scores that k candidates reach for certain
        for pair in _pairs(query, candidates, same_label=True):
            part, q, c = pair.part, pair.q, pair.c
            fits = q["id"][:, None] != c["id"]
            certain[part] = vb.raised(certain[part], np.where(fits, pair.least, np.float32(-np.inf)), k)
            a, b, score = pair.scored(fits, certain[part], np.full(len(fits), np.inf))
            best = vb.best_of_each(a, score, c["id"][b], k)
            certain[part] = _reached(certain[part], a[best], score[best], k)
            yield {"anchor_id": q["id"][a[best]], "other_id": c["id"][b[best]], "score": score[best]}

    return search


def _reached(certain: np.ndarray, query: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The greater of ``certain`` and the least of a query's scores, where it has ``k``."""
    least = np.full(len(certain), np.inf)
    np.minimum.at(least, query, score)
    return np.where(np.bincount(query, minlength=len(certain)) >= k, np.maximum(certain, least), certain)


def _negatives(positives: int, k: int, low: int, high: int):
    def search(query: dict, candidates: list[dict]) -> Iterator[dict[str, np.ndarray]]:
        matches = [(vb.integers(query[f"id{i}"]), vb.integers(query[f"score{i}"]), vb.integers(query[f"known{i}"]) > 0)
                   for i in range(positives)]
        # For each match, the score that k of its negatives reach, at first the least allowed; a margin covers rounding.
        certain = np.stack([np.where(known, score * (low / 100) - np.abs(score) * 1e-12 - 1, np.inf) for _, score, known in matches])
        top = np.max([np.where(known, score * (high / 100) + np.abs(score) * 1e-12 + 1, -np.inf) for _, score, known in matches], axis=0)
        for pair in _pairs(query, candidates):
            part, q, c = pair.part, pair.q, pair.c
            a, b, score = pair.scored(q["label"][:, None] != c["label"], certain[:, part].min(axis=0), top[part])
            for i, (ids, scores, known) in enumerate(matches):
                wanted = scores[part][a]
                held = np.flatnonzero(known[part][a] & (score >= certain[i, part][a]) & (low * wanted <= 100 * score)
                                      & (100 * score <= high * wanted))
                best = held[vb.best_of_each(a[held], score[held], c["id"][b[held]], k)]
                certain[i, part] = _reached(certain[i, part], a[best], score[best], k)
                yield {"anchor_id": q["id"][a[best]], "positive_id": ids[part][a[best]], "positive_score": wanted[best],
                       "negative_id": c["id"][b[best]], "negative_score": score[best]}

    return search


def _first_of_cell(search, keys: list[str], score: str, other: str, k: int):
    """``search``, with only the ``k`` first rows of each key for all candidates together."""

    def run(query: dict, candidates: list[dict]) -> Iterator[dict[str, np.ndarray]]:
        found = list(search(query, candidates))
        if found:
            rows = {n: np.concatenate([f[n] for f in found]) for n in found[0]}
            order, group = np.lexsort([rows[n] for n in keys]), np.zeros(len(rows[score]), np.int64)
            group[order[1:]] = np.cumsum(np.any([np.diff(rows[n][order]) != 0 for n in keys], axis=0))
            best = vb.best_of_each(group, rows[score], rows[other], k)
            yield {n: values[best] for n, values in rows.items()}

    return run


def _first(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW_PERCENT, high: int = HIGH_PERCENT) -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best rows of other labels in range.

    ``vectors`` has ``id``, ``label`` and ``vector`` (array of integers whose products fit
    into 64 bits).  A row with a NULL in any of them, a component included, or an empty vector takes no part; of
    several rows with one id, the one with the smallest label and vector does.  Vectors of
    different lengths do not meet.  Scores are inner products; a negative lies between
    ``low`` and ``high`` percent of the positive's score.  Higher scores come first, ties by
    the smaller id.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.
    """
    whole = materialize(vb.one_row_per_id(vectors, ["label", "vector"]))
    blocks, _ = vb.pack(whole, vb.BLOCK_ROWS, ["label"])
    coded, anchors = _coded(blocks), whole.filter(is_anchor)
    asked, count = vb.pack(anchors, vb.QUERY_ROWS, ["label"])
    order = (["anchor_id"], "score", "other_id", positives)
    best = _first(vb.compare(coded, asked, count, _first_of_cell(_positives(positives), *order), FOUND), *order)

    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("found"))
    columns = {f"{name}{i}": value for i in range(positives) for name, value in (
        ("id", F.get("found", F.lit(i))["other_id"]), ("score", F.get("found", F.lit(i))["score"]))}
    known = {f"known{i}": (F.size("found") > i).cast("long") for i in range(positives)}
    matched = materialize(anchors.join(listed, "id").select("id", "label", "vector", *[
        F.coalesce(v, F.lit(0)).alias(n) for n, v in (columns | known).items()]))
    asked, count = vb.pack(matched, vb.QUERY_ROWS, ["label", *columns, *known])
    order = (["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    found = vb.compare(coded, asked, count, _first_of_cell(_negatives(positives, negatives, low, high), *order), NEAR)
    return _first(found, *order).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding (vec_id, embedding, label), scored on a grid of 1/256."""
    vectors = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          vb.on_grid(F.col("embedding"), SCALE).alias("vector"))
    return hard_negatives(vectors, F.col("id") % 50 == 0)
