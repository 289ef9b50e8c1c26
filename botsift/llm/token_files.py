"""Write a corpus as one long array of token ids, with compact document boundaries, and read it back.

Documents are laid end to end in the order of their ids.  A shard holds the ids
of consecutive documents as little-endian integers, and the end offset of each
document in Elias-Fano code: the low bits of an offset are packed, the high bits
are written in unary, and a sample of the positions of ones lets a reader find any
document's offset at once.  That takes about two bits and the low bits for each
document instead of 64.  Shards are rows of a Parquet table, so Spark's own commit
protocol writes them and any store that Spark reads can hold them.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from botsift.llm.hashing import RollingHash, Words, text_slices
from botsift.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 1
SHARD_TOKENS = 4_000_000
WORDS_AT_ONCE = 500
# Words whose ids a worker remembers; bounds its memory.
KNOWN_WORDS = 1 << 20
SEPARATOR = "\n\x01\n"
# Every so many ones, the position of one is stored.
SAMPLE_ONES = 256
# A shard is known by the range of ids it belongs to, and its number there.
SHARD = ("part int, number int, first_id long, n_docs long, n_tokens long, id_bytes int, doc_ids binary, token_ids binary, "
         "low_bits int, low binary, high binary, ones binary")


class EliasFano(NamedTuple):
    """A non-decreasing list of integers in near-minimal space."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    ones: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(bits)) & 1
        at = (values >> bits) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        high[at] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(),
                   at[::SAMPLE_ONES].astype("<u4").tobytes())

    def _low(self, lo: int, hi: int) -> np.ndarray:
        first = lo * self.low_bits
        raw = np.frombuffer(self.low, np.uint8)[first // 8:-(-hi * self.low_bits // 8)]
        bits = np.unpackbits(raw)[first % 8:first % 8 + (hi - lo) * self.low_bits].astype(np.int64)
        return bits.reshape(hi - lo, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The value at position ``i``, reading only the stretch of code that holds it."""
        ones = np.frombuffer(self.ones, "<u4")
        start = int(ones[i // SAMPLE_ONES])
        stop = int(ones[i // SAMPLE_ONES + 1]) if i // SAMPLE_ONES + 1 < len(ones) else len(self.high) * 8
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[start // 8:-(-stop // 8)])[start % 8:]
        at = start + int(np.flatnonzero(bits)[i % SAMPLE_ONES])
        return (at - i) << self.low_bits | int(self._low(i, i + 1)[0])

    def all(self) -> np.ndarray:
        at = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        return (at - np.arange(self.count)) << self.low_bits | self._low(0, self.count)


class WordEncoder:
    """Token ids of whole texts; ids of words are remembered from text to text, up to ``KNOWN_WORDS`` words.

    Holds for tokenizers that treat text between white space on its own, and a
    full stop or comma between a letter and white space too.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # A control character on its own line keeps words apart, so that many words take one call.
        kept_apart = self._batch([f"a{SEPARATOR}b", "a", "b"])
        only = kept_apart[0][len(kept_apart[1]):len(kept_apart[0]) - len(kept_apart[2])]
        self.separator_id = only[0] if len(only) == 1 and kept_apart[0] == kept_apart[1] + only + kept_apart[2] else -1
        self.roll = RollingHash()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of known words, ascending
        self.entry = np.zeros(0, np.int64)   # where the ids of each are
        self.ids = np.zeros(0, np.uint32)
        self.end = np.zeros(1, np.int64)

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``at`` end to end, and the number of each."""
        joined = words.joined(at, SEPARATOR.encode())
        ids = np.array(self._batch([joined])[0] if self.separator_id >= 0 else [], np.uint32)
        cuts = np.flatnonzero(ids == self.separator_id)
        if len(cuts) == len(at):
            return np.delete(ids, cuts), np.diff(cuts, prepend=-1) - 1
        own = self._batch([words.text(k) for k in at])  # some word gives the separator's id itself
        return np.array([i for x in own for i in x], np.uint32), np.array([len(x) for x in own], np.int64)

    def _learn(self, words: Words, at: np.ndarray) -> None:
        """Add the words at ``at``, which are new and ascend by hash."""
        found = [self._ids(words, at[lo:lo + WORDS_AT_ONCE]) for lo in range(0, len(at), WORDS_AT_ONCE)]
        place = np.searchsorted(self.known, words.hashes[at])
        self.entry = np.insert(self.entry, place, np.arange(len(self.known), len(self.known) + len(at)))
        self.known = np.insert(self.known, place, words.hashes[at])
        self.end = np.concatenate([self.end, self.end[-1] + np.cumsum(np.concatenate([n for _, n in found]))])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of each."""
        words = self.roll.words(texts, part_stops=True)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            self._learn(words, first[new])
            place = np.searchsorted(self.known, distinct)
        entry = self.entry[place][which]
        size = self.end[entry + 1] - self.end[entry]
        stop = np.cumsum(size)
        taken = self.ids[np.arange(stop[-1] if len(stop) else 0) + np.repeat(self.end[entry] - stop + size, size)]
        before = np.concatenate([[0], stop])
        return taken, before[words.first[1:]] - before[words.first[:-1]]


@lru_cache(maxsize=1)
def _encoder(path: str, changed: int) -> WordEncoder:
    return WordEncoder(path)


def shared_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by a worker from task to task for as long as the file stays the same."""
    return _encoder(path, os.stat(path).st_mtime_ns)


def _shard(part: int, number: int, doc_ids: list[np.ndarray], ids: list[np.ndarray], counts: list[np.ndarray],
           width: int) -> pa.RecordBatch:
    docs, tokens = np.concatenate(doc_ids), np.concatenate(ids)
    if len(tokens) and tokens.max() >= 1 << (8 * width):
        raise ValueError(f"token id {tokens.max()} does not fit into {width} bytes")
    code = EliasFano.encode(np.cumsum(np.concatenate(counts)))
    row = {"part": part, "number": number, "first_id": int(docs[0]), "n_docs": len(docs), "n_tokens": len(tokens), "id_bytes": width,
           "doc_ids": docs.astype("<i8").tobytes(), "token_ids": tokens.astype(f"<u{width}").tobytes(),
           "low_bits": code.low_bits, "low": code.low, "high": code.high, "ones": code.ones}
    kinds = {int: pa.int64(), bytes: pa.binary()}
    return pa.RecordBatch.from_pydict({
        k: pa.array([v], pa.int32() if k in ("part", "number", "id_bytes", "low_bits") else kinds[type(v)]) for k, v in row.items()})


def write_tokens(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int = END_OF_TEXT, id_bytes: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, end each with ``end_id``, and write the shards to ``out_dir``.

    Shards follow ascending document ids; rows without an id come first, as the
    smallest number.  A NULL or empty text is its end id alone.  ``id_bytes`` is 2 for
    vocabularies of up to 65,536 ids, else 4.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches):
        encoder, held = shared_encoder(tokenizer_path), ([], [], [])
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, texts in text_slices(batch.column(1)):
                ids, counts = encoder.encode(texts)
                held[0].append(batch.column(0).slice(lo, len(texts)).to_numpy())
                held[1].append(np.insert(ids, np.cumsum(counts), end_id))
                held[2].append(counts + 1)
                if sum(map(len, held[1])) >= SHARD_TOKENS:
                    yield _shard(part, number, *held, id_bytes)
                    held, number = ([], [], []), number + 1
        if held[0]:
            yield _shard(part, number, *held, id_bytes)

    # The hash lets rows with one id, or none, lie in several ranges.
    (docs.repartitionByRange(partitions, "id", F.xxhash64("text")).sortWithinPartitions("id").mapInArrow(encode, SHARD)
     .write.option("compression", "zstd").parquet(out_dir))


def read_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per document of the written files: id, offset of its first token id, count, and a checksum of its ids."""
    shards = spark.read.parquet(out_dir)

    def open_shards(batches):
        for batch in batches:
            for s in batch.to_pylist():
                ends = EliasFano(s["n_docs"], s["low_bits"], s["low"], s["high"], s["ones"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(s["token_ids"], f"<u{s['id_bytes']}").astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(ends), s["part"], np.int32), "number": np.full(len(ends), s["number"], np.int32),
                    "doc_id": np.frombuffer(s["doc_ids"], "<i8"), "inside": starts, "n_tokens": ends - starts,
                    "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], np.int64)})

    def total_before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sizes = shards.select("part", "number", "n_tokens")
    # One row for each range of ids, however many shards there are: few enough for a window over all.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", total_before(Window.orderBy("part")).alias("before_part"))
    offsets = sizes.select("part", "number", total_before(Window.partitionBy("part").orderBy("number")).alias("before")
                           ).join(parts, "part")
    found = shards.mapInArrow(
        open_shards, "part int, number int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(offsets, ["part", "number"]).select(
        "doc_id", (F.col("before_part") + F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, out_dir: str, doc_id: int | None) -> DataFrame:
    """Token ids of one document, by looking up its two offsets; a row for each time the id was written."""
    wanted = -(1 << 63) if doc_id is None else doc_id
    shards = spark.read.parquet(out_dir)
    # Ids ascend over the shards, so of those that start below the id only the last can hold it.
    last = shards.filter(F.col("first_id") < wanted).agg(F.max("first_id")).first()[0]
    near = shards.filter(F.col("first_id").isin([wanted] if last is None else [wanted, last]))

    def look_up(batches):
        for batch in batches:
            for s in batch.to_pylist():
                code = EliasFano(s["n_docs"], s["low_bits"], s["low"], s["high"], s["ones"])
                ids = np.frombuffer(s["token_ids"], f"<u{s['id_bytes']}")
                docs = np.frombuffer(s["doc_ids"], "<i8")
                lo, hi = np.searchsorted(docs, wanted), np.searchsorted(docs, wanted, "right")
                found = [ids[code.select(i - 1) if i else 0:code.select(i)].astype(np.int64) for i in range(lo, hi)]
                yield pa.RecordBatch.from_pydict({"token_ids": pa.array(found, pa.list_(pa.int64()))})

    return near.mapInArrow(look_up, "token_ids array<long>")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return what they hold of every document."""
    out = f"{new_work_dir(spark, 'tokens')}/shards"
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), out,
                 os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_documents(spark, out)
