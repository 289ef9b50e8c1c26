"""Sentiment: model inference, softmax and label choice.

Two sources of logits are supported:

* a model run as distributed batch inference (:func:`sentiment_logits`): an
  iterator Pandas UDF that loads the model once per Python worker and feeds it
  mini-batches of at most ``batch_size`` texts, truncated to ``max_tokens``;
* the word-count stand-in scorer, evaluated in the JVM, used where no model is
  deployed and in tests.

Softmax and argmax always run as JVM higher-order functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.functions import sentiment as st
from botsift.functions.text import normalize_text
from botsift.operators.common import broadcast_if_small

TextScorer = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class CallableBackend:
    """A caller's model: ``factory()`` returns a function from texts to an (n, k) logit array.

    The factory runs once per Python worker; its function is reused for every batch.
    """

    factory: Callable[[], TextScorer]
    name: str = "callable"


@dataclass(frozen=True)
class OnnxBackend:
    """An exported classifier (``model.onnx``) with its ``tokenizer.json``.

    Inputs are named ``input_ids`` and ``attention_mask``; the first output is
    the (batch, labels) logit matrix.
    """

    model_path: str
    tokenizer_path: str
    threads: int = 1
    name: str = field(default="onnx")
    shipped: bool = False

    @classmethod
    def shipped_with(cls, spark, model_path: str, tokenizer_path: str, threads: int = 1) -> "OnnxBackend":
        """Distribute both files to every executor with ``addFile``; workers load their local copies."""
        import os

        spark.sparkContext.addFile(model_path)
        spark.sparkContext.addFile(tokenizer_path)
        return cls(os.path.basename(model_path), os.path.basename(tokenizer_path), threads, shipped=True)

    def local_paths(self) -> tuple[str, str]:
        """Paths of the model and tokenizer as seen by the current process."""
        if not self.shipped:
            return self.model_path, self.tokenizer_path
        from pyspark import SparkFiles

        return SparkFiles.get(self.model_path), SparkFiles.get(self.tokenizer_path)


def _worker_models() -> dict:
    """Loaded models of this Python worker process, kept across tasks.

    Library code is shipped to workers by value, so module globals are fresh
    for every task; the cache therefore lives in a process-wide holder module.
    """
    import sys
    import types

    holder = sys.modules.get("botsift_worker_models")
    if holder is None:
        holder = types.ModuleType("botsift_worker_models")
        holder.models = {}
        sys.modules["botsift_worker_models"] = holder
    return holder.models


def _load_onnx(backend: OnnxBackend, max_tokens: int) -> TextScorer:
    import onnxruntime as ort
    from tokenizers import Tokenizer

    model_path, tokenizer_path = backend.local_paths()
    tok = Tokenizer.from_file(tokenizer_path)
    tok.enable_truncation(max_length=max_tokens)
    tok.enable_padding()
    opts = ort.SessionOptions()
    opts.intra_op_num_threads = backend.threads
    opts.inter_op_num_threads = 1
    session = ort.InferenceSession(model_path, sess_options=opts)
    names = {i.name for i in session.get_inputs()}

    def score(texts: list[str]) -> np.ndarray:
        enc = tok.encode_batch(texts)
        feed = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64)}
        if "attention_mask" in names:
            feed["attention_mask"] = np.array([e.attention_mask for e in enc], dtype=np.int64)
        return np.asarray(session.run(None, feed)[0], dtype=np.float64)

    return score


def _worker_scorer(backend, max_tokens: int) -> TextScorer:
    models = _worker_models()
    key = (backend, max_tokens)
    scorer = models.get(key)
    if scorer is None:
        if isinstance(backend, OnnxBackend):
            scorer = _load_onnx(backend, max_tokens)
        elif isinstance(backend, CallableBackend):
            scorer = backend.factory()
        else:
            raise TypeError(f"unknown sentiment backend {backend!r}")
        models[key] = scorer
    return scorer


def logits_udf(backend, n_labels: int = 3, max_tokens: int = 512, batch_size: int = 32):
    """An iterator Pandas UDF from text to ``array<double>`` logits."""
    if backend is None:
        raise ValueError("a sentiment backend is required: no model is loaded implicitly")

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _worker_scorer(backend, max_tokens)
        for texts in batches:
            values = texts.fillna("").tolist()
            out: list[list[float]] = []
            for start in range(0, len(values), batch_size):
                chunk = values[start:start + batch_size]
                logits = np.asarray(scorer(chunk), dtype=np.float64)
                if logits.shape != (len(chunk), n_labels):
                    raise ValueError(
                        f"model returned logits of shape {logits.shape}, "
                        f"expected ({len(chunk)}, {n_labels})"
                    )
                out.extend(logits.tolist())
            yield pd.Series(out, dtype=object)

    return infer


def sentiment_logits(
    df: DataFrame,
    backend,
    text: str = "processed_text",
    out: str = "logits",
    max_tokens: int = 512,
    batch_size: int = 32,
) -> DataFrame:
    """Add model logits for ``text`` (normalized first if the column is missing)."""
    if text not in df.columns:
        df = df.withColumn(text, normalize_text("text"))
    return df.withColumn(out, logits_udf(backend, max_tokens=max_tokens, batch_size=batch_size)(F.col(text)))


def with_prediction(df: DataFrame, logits: str = "logits", labels: Column | None = None) -> DataFrame:
    """Add ``sentiment_scores``, ``predicted_sentiment`` and ``confidence`` from logits."""
    labels = labels if labels is not None else st.labels_literal()
    probs = st.softmax(F.col(logits))
    return (
        df.withColumn("_p", probs)
        .withColumns({
            "sentiment_scores": st.scores_map(labels, F.col("_p")),
            "predicted_sentiment": st.top_label(F.col("_p"), labels),
            "confidence": F.array_max(F.col("_p")),
        })
        .drop("_p")
    )


def analyze_sentiment(df: DataFrame, backend=None, text: str = "text") -> DataFrame:
    """Normalize each post and add its five-field sentiment prediction.

    With no backend the stand-in word-count scorer runs in the JVM; otherwise
    the backend's model runs once per post through :func:`sentiment_logits`.
    """
    df = df.withColumn("processed_text", normalize_text(text))
    if backend is None:
        df = df.withColumn("_logits", st.standin_logits(F.col("processed_text")))
    else:
        df = sentiment_logits(df, backend, out="_logits")
    return with_prediction(df, "_logits").drop("_logits")


def label_stored_logits(logits: DataFrame, models: DataFrame) -> DataFrame:
    """Label stored model outputs in each model's own label order.

    Keeps only rows whose model is registered; adds ``valid`` and, for valid
    rows, ``sentiment_scores``, ``predicted_sentiment`` and ``confidence``
    (NULL otherwise).
    """
    registry = broadcast_if_small(models.select("model_id", "label_order"))
    joined = logits.join(registry, "model_id", "inner")
    valid = st.usable_logits(F.col("logits"), F.size("label_order"))
    probs = F.when(valid, st.softmax(F.col("logits")))
    return (
        joined.withColumn("valid", valid)
        .withColumn("_p", probs)
        .withColumns({
            "sentiment_scores": F.when(F.col("valid"), st.scores_map(F.col("label_order"), F.col("_p"))),
            "predicted_sentiment": F.when(F.col("valid"), st.top_label(F.col("_p"), F.col("label_order"))),
            "confidence": F.when(F.col("valid"), F.array_max(F.col("_p"))),
        })
        .drop("_p")
    )


def standin_scorer_factory(max_words: int | None = None) -> TextScorer:
    """A Python twin of the stand-in scorer, for running it through the inference UDF.

    It counts the same case-sensitive words, in the whole text or its first ``max_words``.
    """
    import re

    neg = re.compile(st.STANDIN_NEGATIVE_PATTERN)
    pos = re.compile(st.STANDIN_POSITIVE_PATTERN)

    def score(texts: list[str]) -> np.ndarray:
        rows = []
        for t in texts:
            t = t if max_words is None else " ".join(t.split(" ")[:max_words])
            rows.append([len(neg.findall(t)), st.STANDIN_NEUTRAL_LOGIT, len(pos.findall(t))])
        return np.array(rows, dtype=np.float64).reshape(len(texts), 3)

    return score
