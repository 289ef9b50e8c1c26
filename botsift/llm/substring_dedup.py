"""Remove passages that repeat word for word from an earlier document.

A passage counts when at least ``window`` consecutive words also stand in a
document with a smaller id.  Blocks of half a window, laid end to end through
every document, serve as anchors: any window holds one whole block of its
document.  Every rolling window of block length in the corpus is looked up among
the anchors.  Only around hits are full windows compared, by a 96-bit hash, and
overlapping matches together make up the maximal repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import exchange as ex
from botsift.llm.exchange import Part
from botsift.llm.hashing import Words, mix

WINDOW_WORDS = 50
OUTPUT = "id long, n_words long, n_removed long, kept_text string"


def _anchors(part: Part, block: int, buckets: int) -> tuple[np.ndarray, ex.Distinct, np.ndarray]:
    """Rolling blocks of a part: first words, distinct hashes, and what to send for each of these."""
    at, hashes = part.roll.windows(_all_words(part), block)
    sent, value = ex.distinct(hashes, buckets, short=True)
    doc = part.doc_of(at)
    anchor = ((at - part.first[doc]) % block == 0)[sent.order]
    if not len(at):
        return at, sent, np.zeros(0, np.uint32)
    last = np.append(sent.start[1:], len(at)) - 1
    several = part.ids[doc[sent.order][sent.start]] != part.ids[doc[sent.order][last]]
    marks = 2 * np.logical_or.reduceat(anchor, sent.start) + several
    return at, sent, (value * np.uint64(4) + marks.astype(np.uint64)).astype(np.uint32)


def _all_words(part: Part) -> Words:
    none = np.zeros(0, np.int64)
    return Words(part.hashes, part.first, none, none, none)


def _near_anchors(part: Part, replies: pa.Table, window: int, buckets: int) -> np.ndarray:
    """First words of the full windows that hold a shared anchor."""
    block = (window + 1) // 2
    at, sent, _ = _anchors(part, block, buckets)
    hit = np.zeros(len(part.hashes) + 1, np.int64)
    hit[at[sent.spread(ex.read_replies(replies, sent))] + 1] = 1
    hits = np.cumsum(hit)
    start = np.flatnonzero(np.arange(len(part.hashes)) + window <= np.repeat(part.first[1:], np.diff(part.first)))
    return start[hits[start + window - block + 1] > hits[start]]


def _windows(part: Part, start: np.ndarray, window: int, buckets: int):
    """Both hashes of the windows at ``start``: the distinct first ones to send, and all second ones."""
    sent, value = ex.distinct(part.roll.ranges(part.hashes, start, start + window), buckets, short=False)
    second = part.roll.ranges(mix(part.hashes ^ np.uint64(window)), start, start + window) >> np.uint64(32)
    return sent, value, second.astype(np.uint32)


def _kept_text(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words of each document joined by one space, and each document's length."""
    n = np.diff(words.first)
    doc = np.repeat(np.arange(len(n)), n)[keep]
    start, size = words.start[keep], (words.end - words.start)[keep] + 1
    if not len(doc):
        return np.zeros(0, np.uint8), np.zeros(len(n), np.int64)
    ends = np.cumsum(size)
    taken = np.append(words.data, np.uint8(32))[np.arange(ends[-1]) - np.repeat(ends - size - start, size)]
    taken[ends - 1] = 32
    final = np.append(doc[1:] != doc[:-1], True)
    lengths = np.bincount(doc, size, len(n)).astype(np.int64)
    lengths[doc[final]] -= 1
    return np.delete(taken, ends[final] - 1), lengths


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left.  Returns the id column,
    ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one space),
    one row for each input row; other columns are ignored.  A NULL or blank text
    has no words and gives an empty text.  Ids are integers: rows of equal id never
    cut each other, and a NULL id counts as larger than all others.
    """
    parts, buckets = ex.counts(docs)
    dealt = ex.deal(docs, id_col, text_col, parts)

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        _, sent, packed = _anchors(ex.read_part(table), (window + 1) // 2, buckets)
        return ex.question_rows(key[0].as_py(), sent, packed)

    def ask_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        part = ex.read_part(table)
        start = _near_anchors(part, replies, window, buckets)
        sent, value, second = _windows(part, start, window, buckets)
        picked = sent.order[sent.start]  # the sort is stable, so this is the smallest id
        near = np.zeros(len(part.hashes), bool)
        near[start] = True
        return pa.concat_tables([
            ex.question_rows(key[0].as_py(), sent, value, second[picked], part.ids[part.doc_of(start[picked])]),
            ex.note_to_self(key[0].as_py(), near)])

    def cut(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        part = ex.read_part(table)
        start = np.flatnonzero(ex.read_note(replies, len(part.hashes)))
        sent, _, _ = _windows(part, start, window, buckets)
        owner = part.ids[part.doc_of(start)]
        repeated = sent.spread(ex.read_replies(replies, sent))
        if len(start):
            least = np.zeros(len(start), np.int64)
            least[sent.order] = owner[sent.order[sent.start]][sent.run]
            repeated |= least < owner
        edges = np.zeros(len(part.hashes) + 1, np.int64)
        np.add.at(edges, start[repeated], 1)
        np.add.at(edges, start[repeated] + window, -1)
        gone = np.cumsum(edges)[:-1] > 0
        data, lengths, at = [], [np.zeros(1, np.int64)], 0
        for words in part.slices:
            text, length = _kept_text(words, ~gone[at:at + len(words.hashes)])
            data.append(text)
            lengths.append(length)
            at += len(words.hashes)
        offsets = np.cumsum(np.concatenate(lengths)).astype(np.int64)
        text = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(data or [np.zeros(0, np.uint8)])))
        removed = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({"id": table["id"].take(pa.array(part.order)),
                         "n_words": pa.array(np.diff(part.first)),
                         "n_removed": pa.array(removed[part.first[1:]] - removed[part.first[:-1]]),
                         "kept_text": text.cast(pa.string())})

    anchors = ex.shared_hashes(dealt.groupBy("part").applyInArrow(ask_anchors, ex.QUESTION))
    windows = ex.earlier_owner(
        dealt.groupBy("part").cogroup(anchors.groupBy("part")).applyInArrow(ask_windows, ex.QUESTION))
    return (dealt.groupBy("part").cogroup(windows.groupBy("part")).applyInArrow(cut, OUTPUT)
            .withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: how many words repeat earlier documents, and a digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
