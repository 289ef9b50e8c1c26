"""Find credentials in text: by fixed patterns, and by how random a string looks.

Three patterns find strings that are secrets by their form.  What they miss, a
pair of character Markov models finds: one knows random strings, the other
ordinary identifiers and words.  A string counts as a secret when the random model
explains it much better.  Both models are counts of character pairs, learned
from labelled samples.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.sampling import bounded_sample

# Kind, pattern, group whose length counts, least length; in the order in which kinds are reported.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
# Equal to the last pattern with its least length, and faster: a run of 16 begins where the run does.
LONG_HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
RANDOM = "random"
SAMPLE_DOCS = 10_000
# Natural log of how many times likelier the random model must make a string, for each character.
LEAST_RATIO = 0.7
# Weight of single characters against counted pairs.
FALLBACK = 10.0
SPANS = "array<struct<kind:string,start:int,stop:int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns, leftmost first for each kind; too short ones are dropped."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((kind, m.start(), m.end()))
    return found


def pairs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and second characters of all neighbouring pairs."""
    codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8).astype(np.int64)
    return codes[:-1], codes[1:]


class RandomnessModel:
    """Log-likelihood ratio of random strings to ordinary ones, by pairs of neighbouring characters."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts[secret, first, second]``: how often each pair stands in ordinary (0) and secret (1) samples."""
        # Pairs seen too seldom fall back on how common the second character is.
        single = (counts.sum(axis=1, keepdims=True) + 1) / (counts + 1 / 128).sum(axis=(1, 2), keepdims=True)
        chance = np.log((counts + FALLBACK * single) / (counts.sum(axis=2, keepdims=True) + FALLBACK))
        self.ratio = chance[1] - chance[0]

    def score(self, text: str) -> float:
        """Mean ratio for each pair of characters."""
        return float(self.ratio[pairs(text)].mean()) if len(text) > 1 else 0.0


def all_spans(text: str, model: RandomnessModel) -> list[tuple[str, int, int]]:
    """Pattern matches and random-looking strings that touch none of them, by start and kind."""
    found = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in found)
    starts = [a for a, _ in taken]
    reach = [0, *accumulate((b for _, b in taken), max)]  # where the first so many matches end at the latest
    for m in CANDIDATE.finditer(text):
        if reach[bisect_left(starts, m.end())] <= m.start() and model.score(m[0]) >= LEAST_RATIO:
            found.append((RANDOM, m.start(), m.end()))
    order = [kind for kind, *_ in PATTERNS] + [RANDOM]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def labelled_samples(text: str) -> tuple[list[str], list[str]]:
    """Strings of a text labelled by the fixed patterns: long words that are no secrets, and secrets."""
    secrets, ordinary, at = [], [], 0
    for _, a, b in sorted(pattern_spans(text), key=lambda s: s[1]):
        ordinary += WORD.findall(text[at:max(a, at)])
        secrets.append(re.split("[:=]", text[a:b], maxsplit=1)[-1].strip(" \"'"))
        at = max(at, b)
    return ordinary + WORD.findall(text[at:]), secrets


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SAMPLE_DOCS) -> RandomnessModel:
    """Learn both models from a sample of at most about ``size`` documents; only pair counts leave the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * 128 * 128, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for label, samples in enumerate(labelled_samples(text.as_py() or "")):
                    first, second = pairs("\n".join(samples))
                    counts += np.bincount((label * 128 + first) * 128 + second, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pair": at, "n": counts[at]})

    sample = bounded_sample(docs.select(id_col, text_col), [id_col, text_col], size).select(text_col)
    counts = np.zeros(2 * 128 * 128)
    for row in sample.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row.pair] = row.n
    counts = counts.reshape(2, 128, 128)
    counts[:, ord("\n")] = counts[:, :, ord("\n")] = 0  # stood between samples
    return RandomnessModel(counts)


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Array of (kind, start, stop) of the secrets in a text, in code points, stop exclusive; empty for NULL."""

    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "stop"), s)) for s in all_spans(t.as_py() or "", model)]
                         for t in texts], kind)

    return F.arrow_udf(find, SPANS, F.ArrowUDFType.SCALAR)(text)


def redacted(text: Column, model: RandomnessModel, mark: str = "[SECRET]") -> Column:
    """The text with each secret replaced by a mark; NULL stays NULL."""

    def replace(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            old, new, at = t.as_py(), [], 0
            for _, a, b in all_spans(old or "", model):
                if b > at:
                    new += [old[at:max(a, at)], mark if a >= at else ""]
                    at = b
            out.append(old if old is None else "".join(new) + old[at:])
        return pa.array(out, pa.string())

    return F.arrow_udf(replace, "string", F.ArrowUDFType.SCALAR)(text)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = docs.select("doc_id", secret_spans(F.col("text"), fit(docs)).alias("found"))
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in PATTERNS],
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != RANDOM)).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))
