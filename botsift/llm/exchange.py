"""Ask, over a whole corpus, which hashes several documents share, without moving one row per hash.

Documents are dealt into parts by a hash.  Each part sorts its distinct hashes,
cuts them into buckets by value and sends each bucket one packed array; a
bucket sees the arrays of all parts and replies with one bit per hash, in the
order sent.  A hash that a third of all documents hold is sent once per part, so
no task gathers more than one entry for each hash and part.  The part then
computes its hashes anew and reads the replies by position.  The numbers of parts
and buckets follow ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.hashing import RollingHash, Words, text_slices

QUESTION = "part int, bucket int, first binary, second binary, owner binary"
REPLY = "part int, bucket int, bits binary"
# Hash bits sent for a first look; what they let through by chance is checked afterwards.
SHORT_BITS = 30


def counts(docs: DataFrame) -> tuple[int, int]:
    """Parts to deal a corpus into, two per shuffle partition, and buckets, one per shuffle partition."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 2 * partitions, partitions


def deal(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """(part, id, text): whole documents, each in one part."""
    return docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).cast("int").alias("part"),
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


class Part(NamedTuple):
    """One part's documents by ascending id, and their words as hashes."""

    ids: np.ndarray     # NULL ids stand last, as the largest number
    order: np.ndarray   # position of each document in the table
    hashes: np.ndarray
    first: np.ndarray   # index of each document's first word; one more entry at the end
    slices: list[Words]
    roll: RollingHash

    def doc_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, words, side="right") - 1


def read_part(table: pa.Table, lower: bool = False) -> Part:
    ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    order = np.argsort(ids, kind="stable")
    roll = RollingHash()
    slices = [roll.words(texts, lower) for _, texts in text_slices(table["text"].take(pa.array(order)))]
    counts = np.concatenate([np.diff(w.first) for w in slices] or [np.zeros(0, np.int64)])
    return Part(ids[order], order, np.concatenate([w.hashes for w in slices] or [np.zeros(0, np.uint64)]),
                np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), slices, roll)


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of equal values, and the run each entry is in."""
    new = np.ones(len(sorted_values), bool)
    new[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


class Distinct(NamedTuple):
    """Distinct hashes of a part, sorted by bucket and value."""

    buckets: np.ndarray
    start: np.ndarray   # of each distinct hash's run in ``order``
    run: np.ndarray
    order: np.ndarray

    def spread(self, flags: np.ndarray) -> np.ndarray:
        """Flags of the distinct hashes, for every hash in its original position."""
        out = np.zeros(len(self.order), bool)
        out[self.order] = flags[self.run]
        return out


def distinct(hashes: np.ndarray, buckets: int, short: bool, bits: int = SHORT_BITS) -> tuple[Distinct, np.ndarray]:
    """Sort hashes for sending; returns them with each distinct value (cut to ``bits`` when short)."""
    bucket = hashes % np.uint64(buckets)
    if short:
        value = (hashes // np.uint64(buckets)) & np.uint64((1 << bits) - 1)
        order = np.argsort((bucket << np.uint64(bits)) | value, kind="stable")
        start, run = runs(((bucket << np.uint64(bits)) | value)[order])
    else:
        value = hashes
        order = np.lexsort((value, bucket))
        start, run = runs(value[order])
    return Distinct(bucket[order][start].astype(np.int64), start, run, order), value[order][start]


def question_rows(part: int, sent: Distinct, first: np.ndarray, second: np.ndarray | None = None,
                  owner: np.ndarray | None = None) -> pa.Table:
    """One row per bucket with the packed arrays sent to it."""
    starts, _ = runs(sent.buckets)
    ends = np.append(starts[1:], len(sent.buckets))

    def packed(values: np.ndarray | None) -> pa.Array:
        return pa.array([None if values is None else values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())

    return pa.table({"part": pa.array(np.full(len(starts), part), pa.int32()),
                     "bucket": pa.array(sent.buckets[starts], pa.int32()),
                     "first": packed(first), "second": packed(second), "owner": packed(owner)})


def note_to_self(part: int, flags: np.ndarray) -> pa.Table:
    """A row that comes back unchanged with the replies, so that a part need not work out ``flags`` again."""
    return pa.table({"part": pa.array([part], pa.int32()), "bucket": pa.array([-1 - part], pa.int32()),
                     "first": pa.array([np.packbits(flags).tobytes()], pa.binary()),
                     "second": pa.array([None], pa.binary()), "owner": pa.array([None], pa.binary())})


def read_note(replies: pa.Table, size: int) -> np.ndarray:
    for row in replies.to_pylist():
        if row["bucket"] < 0:
            return unpack(row["bits"], size)
    return np.zeros(size, bool)


def unpack(bits: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)


def read_replies(replies: pa.Table, sent: Distinct) -> np.ndarray:
    """One flag per distinct hash, from the replies of all buckets."""
    flags = np.zeros(len(sent.buckets), bool)
    for row in replies.to_pylist():
        if row["bucket"] >= 0:
            lo, hi = np.searchsorted(sent.buckets, [row["bucket"], row["bucket"] + 1])
            flags[lo:hi] = unpack(row["bits"], hi - lo)
    return flags


def _reply(table: pa.Table, flags: np.ndarray, lengths: list[int]) -> pa.Table:
    ends = np.cumsum(lengths)
    return pa.table({
        "part": table["part"].cast(pa.int32()),
        "bucket": table["bucket"].cast(pa.int32()),
        "bits": pa.array([np.packbits(flags[b - n:b]).tobytes() for b, n in zip(ends, lengths)], pa.binary())})


def cut_bytes(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest ``size`` bytes of 64-bit integers, one row for each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size])


def shared_hashes(questions: DataFrame, size: int = 4) -> DataFrame:
    """Reply which short hashes stand in two documents or more, one of which holds it as an anchor.

    ``first`` packs ``hash * 4 + 2 * anchor + several`` as integers of ``size`` bytes, where
    ``several`` says that two documents of the part hold the hash.
    """

    def answer(table: pa.Table) -> pa.Table:
        arrays = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, size) for x in table["first"]]
        whole = np.zeros((sum(map(len, arrays)), 8), np.uint8)
        whole[:, :size] = np.concatenate(arrays)
        sent = whole.view("<u8").ravel()
        order = np.argsort(sent >> 2, kind="stable")
        start, run = runs((sent >> 2)[order])
        marks = np.bitwise_or.reduceat(sent[order] & 3, start)
        held = np.diff(np.append(start, len(sent)))
        flags = np.zeros(len(sent), bool)
        flags[order] = (((marks & 2) > 0) & (((marks & 1) > 0) | (held > 1)))[run]
        return _reply(table, flags, [len(a) for a in arrays])

    return questions.groupBy("bucket").applyInArrow(answer, REPLY)


def earlier_owner(questions: DataFrame) -> DataFrame:
    """Reply which long hashes (``first`` and ``second``) some part holds in a document of a smaller id (``owner``)."""

    def answer(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(["part", "bucket", "first"]).rename_columns(["part", "bucket", "bits"])
        arrays = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["first"]]
        first = np.concatenate(arrays)
        second = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["second"]])
        owner = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["owner"]])
        order = np.lexsort((owner, second, first))
        a, b = first[order], second[order]
        new = np.ones(len(order), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        least = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        flags = np.zeros(len(order), bool)
        flags[order] = least < owner[order]
        return _reply(table, flags, [len(x) for x in arrays])

    return questions.groupBy("bucket").applyInArrow(answer, REPLY)
