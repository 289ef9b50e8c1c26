"""Group documents whose sets of word n-grams overlap by a stated share, exactly.

Two sets with a Jaccard similarity of at least ``share`` differ in at most H
elements, where H follows from their sizes.  The universe of n-grams is dealt by
hash into segments.  Fewer than H + 1 differences cannot touch H + 1 segments, so
a linked pair agrees on at least one segment.  A segment indexed together with its
one-deletion neighbourhood tolerates one difference and counts twice.  Sizes are
cut into bands, and each band spends its budget of H + 1 where it costs least
(see ``allocate``).  Documents that agree on a segment are candidates; every link
is confirmed on the full sets.

Full sets take more room than the texts, and most documents that share a segment
share little else.  So documents first pass on short sketches of their sets, which
rule out most pairs, and only the texts of the remaining pairs are read again.

The links inside a group of near copies are not all listed: members are first
compared with two centres for each segment, and then only pairs that are still in
different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import exchange as ex
from botsift.llm.hashing import RollingHash, mix, text_slices
from botsift.operators.components import connected_components
from botsift.session import materialize_lean

NGRAM_WORDS = 3
SHARE_PERCENT = 90
SKETCH_WORDS = 8
# From this many tolerated differences on, segments are many and mostly non-empty.
MANY_DIFFERENCES = 16
# Bytes of a key that are sent to look for others like it, two bits of marks included.  With fewer, so many keys of a
# large corpus look alike by chance that a third of all documents would pass on their sets for nothing.
KEY_BYTES = 5
ROWS = ("id long, mark long, n_shingles long, node binary, keys array<long>, sketch array<long>, "
        "long_sketch array<long>")


class Allocation(NamedTuple):
    """How a band of set sizes spends its budget."""

    segments: int
    deletions: int   # the first so many segments are indexed with their one-deletion neighbourhood
    may_skip: bool   # a document may leave out empty segments (see ``segment_keys``)


def allocate(differences: int, empty: int = 0) -> Allocation:
    """Cheapest way to catch every pair of sets with at most ``differences`` differences.

    A small set has few elements for each segment, so it takes half as many segments
    and lists one-deletion neighbourhoods.  A large set would pay one key for each
    element that way; it takes plain segments instead.  An empty segment would match
    every document that is empty there; two more segments, and ``empty`` for as many as
    are likely to be empty, let documents do without them.
    """
    if differences < MANY_DIFFERENCES:
        segments = differences // 2 + 1
        return Allocation(segments, differences + 1 - segments, False)
    return Allocation(differences + 3 + empty, 0, True)


class Bands:
    """Bands of set sizes such that partners lie in the same or the next band."""

    def __init__(self, percent: int, largest: int) -> None:
        self.percent, starts = percent, [1]
        while starts[-1] <= largest:
            starts.append(starts[-1] * 100 // percent + 1)
        self.starts = np.array(starts)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def differences(self, band: int) -> int:
        """Most differences of a linked pair whose smaller set is in the band."""
        small = int(self.starts[band + 1]) - 1
        total = small + small * 100 // self.percent
        return total * (100 - self.percent) // (100 + self.percent)

    def empty(self, band: int) -> int:
        """Three times the plain segments that hold nothing of the band's smallest set, on average."""
        segments = self.differences(band) + 3
        return int(3 * segments * np.exp(-self.starts[band] / segments))


def segment_keys(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """Keys of one set: those of its own band, and those under which smaller partners look for it.

    If more segments hold something than a linked pair has differences, one of these is
    the same in the partner, who lists it too; the empty ones are then left out.
    """
    scattered, own, keys = mix(shingles ^ np.uint64(0x5E6)), bands.of(len(shingles)), []
    for band in range(max(0, own - 1), own + 1):
        differences = bands.differences(band)
        plan = allocate(differences, bands.empty(band))
        segment = (scattered % np.uint64(plan.segments)).astype(np.int64)
        held = np.bincount(segment, minlength=plan.segments)
        sums = np.zeros(plan.segments, np.uint64)
        np.add.at(sums, segment, scattered)
        used = np.arange(plan.segments)
        if plan.may_skip and np.count_nonzero(held) > differences:
            used = np.flatnonzero(held)
        salt = np.uint64(band << 32)
        keys.append(mix(sums[used] ^ mix(salt + used.astype(np.uint64))))
        near = segment < plan.deletions
        keys.append(mix((sums[segment] - scattered)[near] ^ mix(salt + segment[near].astype(np.uint64))))
    return np.unique(np.concatenate(keys))


def _sketch(shingles: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Parity of the elements that fall on each of 64 * ``words`` bits: two sketches differ in no more bits than the sets."""
    bits = np.bincount((shingles % np.uint64(words * 64)).astype(np.int64), minlength=words * 64) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _long_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch with a bit for each element at least; its number of words is a power of two."""
    return _sketch(shingles, max(SKETCH_WORDS, 1 << ((len(shingles) - 1) // 64).bit_length()))


def _sets_of(texts: pa.ChunkedArray | pa.Array, words: int) -> Iterator[list[np.ndarray]]:
    """The n-gram sets of texts, slice by slice."""
    roll = RollingHash()
    for _, part in text_slices(texts):
        found = roll.words(part, lower=True)
        at, hashes = roll.windows(found, words)
        cut = np.searchsorted(at, found.first)
        own = [np.unique(hashes[a:b]) for a, b in zip(cut[:-1], cut[1:])]
        n = np.diff(found.first)
        for i in np.flatnonzero((n > 0) & (n < words)):
            own[i] = roll.ranges(found.hashes, found.first[i:i + 1], found.first[i + 1:i + 2])
        yield own


def _read_sets(table: pa.Table, words: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The n-gram sets of a part's documents by ascending id, and the position of each document in the table.

    Texts are read slice by slice, so that only the sets of a part are held at once.
    """
    order = np.argsort(table["id"].fill_null(np.iinfo(np.int64).max).to_numpy(), kind="stable")
    return order, [s for own in _sets_of(table["text"].take(pa.array(order)), words) for s in own]


def _part_keys(sets: list[np.ndarray], percent: int, buckets: int):
    bands = Bands(percent, max(map(len, sets), default=1))
    keys = [segment_keys(s, bands) if len(s) else np.zeros(0, np.uint64) for s in sets]
    every = np.concatenate(keys or [np.zeros(0, np.uint64)])
    row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    sent, value = ex.distinct(every, buckets, short=True, bits=8 * KEY_BYTES - 2)
    return every, row, sent, value


def _dealt(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(part, id, text, mark): whole documents, each in one part; the mark is a hash of the text."""
    return ex.deal(docs, id_col, text_col, ex.counts(docs)[0]).withColumn("mark", F.xxhash64("text"))


def _candidate_sets(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """One row per document; keys and sketches of its set are given only where another document shares a key."""
    dealt, buckets = _dealt(docs, id_col, text_col), ex.counts(docs)[1]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        _, sets = _read_sets(table, words)
        every, row, sent, value = _part_keys(sets, percent, buckets)
        if not len(every):
            return ex.question_rows(key[0].as_py(), sent, np.zeros((0, KEY_BYTES), np.uint8))
        last = np.append(sent.start[1:], len(every)) - 1
        several = row[sent.order[sent.start]] != row[sent.order[last]]
        marked = value * np.uint64(4) + np.uint64(2) + several.astype(np.uint64)
        return ex.question_rows(key[0].as_py(), sent, ex.cut_bytes(marked, KEY_BYTES))

    def answer(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        order, sets = _read_sets(table, words)
        every, row, sent, _ = _part_keys(sets, percent, buckets)
        shared = sent.spread(ex.read_replies(replies, sent))
        nodes, seen, keys, sketches, long_sketches = [], set(), [], [], []
        cut = np.searchsorted(row, np.arange(len(sets) + 1))
        for i, s in enumerate(sets):
            whole = np.array([len(s)], np.uint64)
            nodes.append(np.concatenate([mix(whole + s.sum(dtype=np.uint64)), mix(whole ^ mix(s).sum(dtype=np.uint64))])
                         .tobytes() if len(s) else None)
            own = every[cut[i]:cut[i + 1]][shared[cut[i]:cut[i + 1]]]
            known = nodes[-1] in seen or not len(own)  # equal sets of a part are passed on once
            seen.add(nodes[-1])
            keys.append(None if known else own.view(np.int64))
            sketches.append(None if known else _sketch(s))
            long_sketches.append(None if known else _long_sketch(s))
        return pa.table({
            "id": table["id"].take(pa.array(order)), "mark": table["mark"].take(pa.array(order)),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array(nodes, pa.binary()),
            "keys": pa.array(keys, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.list_(pa.int64())),
            "long_sketch": pa.array(long_sketches, pa.list_(pa.int64()))})

    shared = ex.shared_hashes(dealt.groupBy("part").applyInArrow(ask, ex.QUESTION), KEY_BYTES)
    return dealt.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(answer, ROWS)


def _sets_again(dealt: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the wanted documents (id, mark, node), from their texts."""
    def place(rows: DataFrame, *others: str) -> DataFrame:
        return rows.select(F.coalesce("id", F.lit(0)).alias("id"), "mark", *others)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for own in _sets_of(batch["text"], words):
                yield pa.record_batch({"node": batch["node"].slice(at, len(own)).cast(pa.binary()),
                                       "shingles": pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))})
                at += len(own)

    # Rows of the same id and text have the same set; one is enough.
    texts = place(dealt, "text").join(place(wanted, "node"), ["id", "mark"]).groupBy("id", "mark").agg(
        F.first("node").alias("node"), F.first("text").alias("text"))
    return texts.select("node", "text").mapInArrow(read, "node binary, shingles array<long>")


def _linked(dealt: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes whose sets really overlap by the share."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize_lean(_sets_again(dealt, nodes.select("id", "mark", "node").join(ends, "node"), words))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return materialize_lean(
        pairs.join(left, "a").join(right, "b")
        .filter(common * 100 >= (F.size("left") + F.size("right") - common) * percent).select("a", "b"))


def _fitting(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes without those whose sizes or long sketches prove too many differences."""
    def end(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"{name}_size"),
                            F.col("long_sketch").alias(f"{name}_sketch"))

    a, b = F.col("a_sketch"), F.col("b_sketch")
    width = F.least(F.size(a), F.size(b))

    def differ(total: Column, i: Column) -> Column:
        """The longer sketch may have twice the words: its second half is folded onto the first."""
        second = F.coalesce(F.get(a, i + width), F.get(b, i + width), F.lit(0))
        return total + F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i)).bitwiseXOR(second))

    comparable = F.greatest(F.size(a), F.size(b)) <= 2 * width
    differences = F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), differ)
    return (pairs.join(end("a"), "a").join(end("b"), "b")
            .filter(F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent)
            .filter(~comparable | (differences * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)))
            .select("a", "b"))


def _sketches_fit(percent: int) -> Column:
    """False only for pairs whose sketches prove too many differences."""
    differ = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)),
                 F.lit(0))
    return differ * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)


def similar_groups(docs: DataFrame, words: int = NGRAM_WORDS, percent: int = SHARE_PERCENT, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each document's component under "the n-gram sets overlap by at least ``percent`` percent".

    Words are lower-cased (A to Z).  A text of fewer than ``words`` words has its whole
    word sequence as its only element; a NULL or blank text has none and links with
    nothing.  Returns the id column, ``n_shingles`` and ``component_id`` (the smallest id
    reachable by links), one row for each input row.  A NULL id links and groups like
    others but never names a component that has another id.  ``docs`` is read several
    times and has to give the same rows each time.
    """
    dealt = _dealt(docs, id_col, text_col)
    rows = materialize_lean(_candidate_sets(docs, id_col, text_col, words, percent))
    nodes = materialize_lean(rows.filter("keys is not null").dropDuplicates(["node"]))
    members = nodes.select("node", F.explode("keys").alias("key"))

    centres = members.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least != most")
    near = (members.join(centres, "key").select("node", F.explode(F.array("least", "most")).alias("centre"))
            .filter("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")))
    compared = materialize_lean(_fitting(nodes, near.distinct(), percent))
    links = _linked(dealt, nodes, compared, words, percent)
    labels = connected_components(links, "a", "b")

    labelled = (nodes.select("node", "keys").join(labels, "node", "left")
                .select("node", F.coalesce("component", "node").alias("component"), F.explode("keys").alias("key")))
    # Among three nodes, the two centres have left no pair out.
    split = (labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("n"))
             .filter("n > 3 and x != y"))
    rest = labelled.join(split.select("key"), "key").join(
        nodes.select("node", "sketch", F.col("n_shingles").alias("size")), "node")
    a = rest.select("key", *[F.col(c).alias(f"a_{c}") for c in ("node", "component", "sketch", "size")])
    b = rest.select("key", *[F.col(c).alias(f"b_{c}") for c in ("node", "component", "sketch", "size")])
    pairs = (a.join(b, (a["key"] == b["key"]) & (F.col("a_component") < F.col("b_component")) & _sketches_fit(percent))
             .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct())
    apart = materialize_lean(_fitting(nodes, pairs.join(compared, ["a", "b"], "left_anti"), percent))
    labels = connected_components(links.union(_linked(dealt, nodes, apart, words, percent)), "a", "b")

    named = rows.select("id", "n_shingles", "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.filter("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return named.join(least, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of corpus documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
