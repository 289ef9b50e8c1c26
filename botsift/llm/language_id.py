"""Name the language of a text with a small recurrent network over its bytes.

A gated recurrent network reads each stretch of bytes forwards and another one
backwards.  From both states every position gets a probability for each language,
and a text gets the mean over its positions.  The network is trained in numpy by
backpropagation through time, on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.hashing import text_slices
from botsift.llm.sampling import held_out, sample_of_each

UNKNOWN = "und"
# Letters, and a few number signs such as fractions that must be told apart.
LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
# Bytes read in one go: a state starts at zero at the ends of each stretch.
STRETCH = 64
STATE = 8
# Stretches computed side by side.
LANES = 1024
SAMPLE_DOCS = 4_000
LEAST_OF_EACH = 100
STEPS = 160
BATCH = 128
RATE = 0.03


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in LETTER_OR_NUMBER.finditer(text))


def squash(x: np.ndarray) -> np.ndarray:
    """Maps to -1..1 like the hyperbolic tangent, at a fifth of its cost; the slope is (1 - |result|) squared."""
    return x / (1 + np.abs(x))


def gate_slope(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


class Reader:
    """One direction of the network.  Arrays are laid out (units, lanes).

    ``wx`` gives each byte's input to the update gate, the reset gate and the new
    state; ``wh`` is the same for the previous state; ``out`` leads to the languages.
    """

    def __init__(self, wx: np.ndarray, wh: np.ndarray, out: np.ndarray) -> None:
        self.wx, self.wh, self.out = wx, wh, out

    @classmethod
    def fresh(cls, languages: int, rng: np.random.Generator) -> Reader:
        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        return cls(draw(3 * STATE, 256), draw(3 * STATE, STATE), draw(languages, STATE))

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs, past = np.empty((3 * STATE, len(x)), np.float32), self.wh @ h
        np.take(self.wx, x, axis=1, out=inputs, mode="clip")
        gates = 0.5 + 0.5 * squash(inputs[:2 * STATE] + past[:2 * STATE])
        update, reset = gates[:STATE], gates[STATE:]
        new = squash(inputs[2 * STATE:] + reset * past[2 * STATE:])
        return new + update * (h - new), update, reset, new, past[2 * STATE:]

    def states(self, x: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Everything that each step computed, for stretches ``x`` of shape (positions, lanes)."""
        h, steps = np.zeros((STATE, x.shape[1]), np.float32), []
        for row in x.astype(np.int64):
            steps.append(self.step(row, h))
            h = steps[-1][0]
        return steps

    def hidden(self, x: np.ndarray) -> np.ndarray:
        """States only, (positions, units, lanes): the same as ``states`` computes, in reused memory."""
        found = np.empty((len(x), STATE, x.shape[1]), np.float32)
        inputs, past = np.empty((2, 3 * STATE, x.shape[1]), np.float32)
        gates, size, new = inputs[:2 * STATE], past[:2 * STATE], past[2 * STATE:]
        h = np.zeros((STATE, x.shape[1]), np.float32)
        for t, row in enumerate(x.astype(np.int64)):
            np.take(self.wx, row, axis=1, out=inputs, mode="clip")
            np.matmul(self.wh, h, out=past)
            gates += size
            np.abs(gates, out=size)
            size += 1
            gates /= size
            gates *= 0.5
            gates += 0.5
            new *= gates[STATE:]
            new += inputs[2 * STATE:]
            size = np.abs(new, out=inputs[2 * STATE:])
            size += 1
            new /= size
            size = past[:2 * STATE]
            h = np.subtract(h, new, out=found[t])
            h *= gates[:STATE]
            h += new
        return found

    def slopes(self, x: np.ndarray, steps: list[tuple[np.ndarray, ...]], errors: list[np.ndarray]) -> list[np.ndarray]:
        """Backpropagation through time: slopes of the loss by ``wx``, ``wh`` and ``out``."""
        wx, wh, out = np.zeros_like(self.wx.T), np.zeros_like(self.wh), np.zeros_like(self.out)
        carried = np.zeros_like(steps[0][0])
        for t in range(len(x) - 1, -1, -1):
            h, update, reset, new, past = steps[t]
            before = steps[t - 1][0] if t else np.zeros_like(h)
            out += errors[t] @ h.T
            dh = carried + self.out.T @ errors[t]
            dnew = dh * (1 - update) * (1 - np.abs(new)) ** 2
            dgates = np.concatenate([dh * (before - new) * gate_slope(update), dnew * past * gate_slope(reset)])
            wh += np.concatenate([dgates, dnew * reset]) @ before.T
            np.add.at(wx, x[t], np.concatenate([dgates, dnew]).T)
            carried = dh * update + self.wh.T @ np.concatenate([dgates, dnew * reset])
        return [wx.T, wh, out]


class Network(NamedTuple):
    """Both readers, and the languages they tell apart."""

    languages: list[str]
    forward: Reader
    backward: Reader

    def probabilities(self, x: np.ndarray) -> list[np.ndarray]:
        """Per position, (languages, lanes)."""
        return self.labels(self.forward.hidden(x), self.backward.hidden(x[::-1])[::-1])

    def labels(self, ahead: Iterable[np.ndarray], back: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Probabilities from the states of both readers at each position."""
        found = []
        for a, b in zip(ahead, back):
            odds = np.exp(np.clip(self.forward.out @ a + self.backward.out @ b, -30, 30))
            found.append(odds / odds.sum(axis=0))
        return found

    def text_probabilities(self, texts: pa.Array) -> np.ndarray:
        """(texts, languages): the mean over all positions of each text, however long."""
        raw = [np.frombuffer(t.as_buffer(), np.uint8) for t in texts]
        stretches, of = cut(raw)
        total = np.zeros((len(raw), len(self.languages)))
        for lo in range(0, len(of), LANES):
            x, lanes = stretches[lo:lo + LANES].T, of[lo:lo + LANES]
            filled = np.minimum(STRETCH, np.array([len(raw[d]) for d in lanes]) - _offsets(of, lo, len(lanes)))
            summed, shortest = np.zeros((len(self.languages), len(lanes)), np.float32), filled.min()
            for t, p in enumerate(self.probabilities(x)):
                summed += p if t < shortest else p * (t < filled)
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(lanes, summed[k], len(raw))
        return total / np.maximum(1, [len(r) for r in raw])[:, None]


def _offsets(of: np.ndarray, lo: int, n: int) -> np.ndarray:
    """Byte offset of stretches ``lo`` to ``lo + n`` in their texts."""
    at = np.arange(lo, lo + n)
    return (at - np.searchsorted(of, of[lo:lo + n])) * STRETCH


def cut(raw: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All stretches of several texts, the last of each filled up with spaces, and the text of each."""
    counts = np.array([-(-len(r) // STRETCH) for r in raw], np.int64)
    out = np.full((int(counts.sum()), STRETCH), 32, np.uint8)
    flat, at = out.reshape(-1), 0
    for r, n in zip(raw, counts):
        flat[at:at + len(r)] = r
        at += n * STRETCH
    return out, np.repeat(np.arange(len(raw)), counts)


def train(texts: list[str | bytes], languages: list[str], steps: int = STEPS) -> Network:
    """Learn to give every position the language of its text; each text weighs the same."""
    names = sorted(set(languages))
    rng = np.random.default_rng(7)
    network = Network(names, Reader.fresh(len(names), rng), Reader.fresh(len(names), rng))
    parts = [(cut([np.frombuffer(t.encode() if isinstance(t, str) else t, np.uint8)])[0], names.index(k))
             for t, k in zip(texts, languages) if t]
    weights = [w for r in network[1:] for w in (r.wx, r.wh, r.out)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if parts and len(names) > 1 else 1):
        picked = [parts[i] for i in rng.integers(len(parts), size=BATCH)]
        x = np.stack([p[rng.integers(len(p))] for p, _ in picked]).T
        wanted = np.eye(len(names), dtype=np.float32)[[k for _, k in picked]].T
        ahead, back = network.forward.states(x), network.backward.states(x[::-1])
        errors = [(p - wanted) / (BATCH * STRETCH) for p in network.labels(
            [s[0] for s in ahead], [s[0] for s in reversed(back)])]
        slopes = network.forward.slopes(x, ahead, errors) + network.backward.slopes(x[::-1], back, errors[::-1])
        for w, g, m, s in zip(weights, slopes, mean, square):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= RATE * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def drawn_stretches(text: Column, count: int) -> Column:
    """``count`` stretches from anywhere in each text, end to end; all of them, if a text has fewer."""

    def draw(batches):
        for texts in batches:
            found = []
            for t in texts:
                raw = np.frombuffer(t.as_buffer(), np.uint8)
                stretches, _ = cut([raw])
                rng = np.random.default_rng(zlib.crc32(raw))
                few = len(stretches) <= count
                found.append((stretches if few else rng.choice(stretches, count, replace=False)).tobytes())
            yield pa.array(found, pa.binary())

    return F.arrow_udf(draw, "binary", F.ArrowUDFType.SCALAR_ITER)(text)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        size: int = SAMPLE_DOCS) -> Network:
    """Train on about ``size`` rows with a language and a text, rare languages included; others are left out.

    Training reads random stretches, so each task draws them from its whole texts and passes on only those.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(id_col, text_col, lang_col)
    sample = sample_of_each(rows, lang_col, [id_col, text_col], size, LEAST_OF_EACH)
    # Twice as many as training reads of a text on average; a few more even out chance.
    count = 2 * STEPS * BATCH // max(1, min(size, rows.count())) + 16
    got = sorted(map(tuple, sample.select(drawn_stretches(F.col(text_col), count), lang_col).distinct().collect()))
    return train([t for t, _ in got], [k for _, k in got])


def language(text: Column, network: Network) -> Column:
    """Struct of the likeliest language and its probability; ``und`` and 0 for a NULL text or one without letters.

    A network that learned no language gives NULL and 0 for texts with letters.
    """

    def predict(batches):
        for batch in batches:
            names, scores = [], []
            for _, texts in text_slices(batch, 1 << 22):
                found = network.text_probabilities(texts)
                for t, p in zip(texts, found):
                    letters = has_letter(t.as_py())
                    likeliest = network.languages[int(p.argmax())] if len(p) else None
                    names.append(likeliest if letters else UNKNOWN)
                    scores.append(float(p.max()) if letters and len(p) else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return F.arrow_udf(predict, "struct<lang:string,score:double>", F.ArrowUDFType.SCALAR_ITER)(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = fit(docs.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
