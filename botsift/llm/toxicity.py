"""Score texts for toxicity with logistic regression over hashed words, word pairs and skip pairs.

The weights are learned by FTRL-proximal: each weight has its own learning rate,
and an L1 penalty leaves most of them at exactly zero, so the model is a short
list of hashes and weights that goes to every task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.hashing import SPACES_AND_MARKS, RollingHash, mix, text_slices
from botsift.llm.sampling import bounded_sample, held_out

FEATURE_BITS = 20
SAMPLE_DOCS = 6_000
THRESHOLD = 0.3


class Settings(NamedTuple):
    """Of the FTRL-proximal steps."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 8


def features(roll: RollingHash, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of several texts, and the text each belongs to.

    Words are compared without case (A to Z) and ASCII punctuation.  A text has a
    feature for each word, each two neighbours, and each two words with one between.
    """
    words = roll.words(texts, lower=True, separators=SPACES_AND_MARKS)
    h, doc = words.hashes, np.repeat(np.arange(len(texts)), np.diff(words.first))
    found, of = [h], [doc]
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        found.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same])
        of.append(doc[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(of)


def train(examples: list[np.ndarray], labels: list[int], settings: Settings = Settings()) -> np.ndarray:
    """Weights by feature, the bias last; each example lists its distinct features."""
    bias = 1 << FEATURE_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zs = z[at]
        return -np.sign(zs) * np.maximum(np.abs(zs) - settings.l1, 0) / (
            (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], bias)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = grown
    return weights(slice(None))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
        size: int = SAMPLE_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Learn from about ``size`` labelled rows at most; returns the features with a weight, the bias last, and weights.

    Rows without a label are left out.  With no rows at all every score is one half.
    """

    def extract(batches):
        roll = RollingHash()
        for batch in batches:
            for lo, texts in text_slices(batch.column(0)):
                found, doc = features(roll, texts)
                pairs = np.unique(doc << FEATURE_BITS | found)
                cut = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(texts) + 1))
                own = (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "features": pa.array([own[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()),
                    "label": batch.column(1).slice(lo, len(texts)).cast(pa.int32())})

    sample = bounded_sample(labelled.filter(F.col(label_col).isNotNull()), [id_col, text_col], size).select(text_col, label_col)
    rows = sample.mapInArrow(extract, "features binary, label int").toArrow().sort_by(
        [("features", "ascending"), ("label", "ascending")])
    weights = train([np.frombuffer(x.as_py(), np.int32) for x in rows["features"]], rows["label"].to_pylist())
    at = np.union1d(np.flatnonzero(weights), [len(weights) - 1])
    return at, weights[at]


def toxicity(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Probability that a text is toxic; a NULL or empty text gets that of a text without known features."""

    def score(batches):
        at, known = model
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[at] = known
        roll = RollingHash()
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in text_slices(batch):
                found, doc = features(roll, texts)
                used = weights[found] != 0
                pairs = np.unique(doc[used] << FEATURE_BITS | found[used])
                total = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
                scores.append(1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30))))
            yield pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER)(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    sample = bounded_sample(labels.filter(~held_out() & F.col("toxic").isNotNull()), ["doc_id"], SAMPLE_DOCS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    score = toxicity(F.col("text"), fit(labelled))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
