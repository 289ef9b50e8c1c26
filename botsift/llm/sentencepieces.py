"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

No piece has a space after another character, so a text is the sequence of its words,
each with the spaces before it, and every distinct word of a stretch of text is encoded
once.  Many words are encoded side by side, character by character: all substrings that
end at a character are looked up among the pieces by their hashes, and of the paths that
reach it the one with the highest total score is kept (Viterbi).  Characters that no piece
covers are written as bytes.  Each task encodes the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.hashing import BASE, RollingHash, mix, text_slices

MODEL = "piece_bpe_32k.model"
# How much worse than the worst piece a character written as bytes scores.
BYTES_PENALTY = 10.0
# Words encoded side by side, and their characters at most (or one longer word).
WORDS_AT_ONCE, CHARS_AT_ONCE = 4096, 1 << 17
# Bits of a hash that choose its place in the table of pieces.
SLOT_BITS = 20
# Documents decoded together.
DECODED_DOCS = 256


class Pieces:
    """The pieces of a model file: text (with real spaces), score, and the ids that stand for single bytes."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte_ids = [i for i in ids if model.is_byte(i)]
        self.texts = {i: model.id_to_piece(i).replace("▁", " ") for i in ids
                      if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.scores = {i: float(model.get_score(i)) for i in self.texts}
        self.longest = max(map(len, self.texts.values()))
        self.size = len(ids)


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class PieceFinder:
    """Finds the pieces of many words at once."""

    def __init__(self, pieces: Pieces) -> None:
        best: dict[str, tuple[float, int]] = {}
        for i, text in pieces.texts.items():
            best[text] = max(best.get(text, (-np.inf, -1)), (pieces.scores[i], i))
        self.longest = pieces.longest
        self.worst = min(pieces.scores.values()) - BYTES_PENALTY
        self.byte_ids = np.array(pieces.byte_ids, np.int32)
        # The last entry stands for no piece.
        self.scores = np.array([score for score, _ in best.values()] + [-np.inf])
        self.ids = np.array([i for _, i in best.values()] + [-1], np.int32)
        self.hashes = np.zeros(len(self.ids), np.uint64)
        sizes = np.array([len(text) for text in best])
        values, start = mix(_characters("".join(best)).astype(np.uint64) + np.uint64(1)), np.cumsum(sizes) - sizes
        for n in range(self.longest):
            longer = np.flatnonzero(sizes > n)
            self.hashes[longer] = self.hashes[longer] * np.uint64(BASE) + values[start[longer] + n]

    def prepare(self) -> PieceFinder:
        """Lay out the table of pieces; done where it is used, as it is larger than what it is made of."""
        none, slot = len(self.ids) - 1, self.hashes[:-1] >> np.uint64(64 - SLOT_BITS)
        self.slots = np.full(1 << SLOT_BITS, none, np.int32)
        self.slots[slot] = np.arange(none)
        crowded_out = np.flatnonzero(self.slots[slot] != np.arange(none))
        self.others = crowded_out[np.argsort(self.hashes[crowded_out])]
        return self

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of the piece with each hash."""
        none, flat = len(self.ids) - 1, hashes.reshape(-1)
        found = self.slots.take((flat >> np.uint64(64 - SLOT_BITS)).view(np.int64))
        held = np.flatnonzero(found != none)
        wrong = held[self.hashes.take(found[held]) != flat[held]]
        found[wrong] = none
        if len(self.others):
            sought = flat[wrong]
            other = self.others[np.minimum(np.searchsorted(self.hashes[self.others], sought), len(self.others) - 1)]
            found[wrong] = np.where(self.hashes[other] == sought, other, none)
        return found.reshape(hashes.shape)

    def _paths(self, chars: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best entries of words of similar length end to end, and their number for each word.

        A character without a piece gives -1 - its code point.
        """
        none, width, every = len(self.ids) - 1, int(sizes.max()), np.arange(len(start))
        # What stands behind a shorter word is read too, but no path leads back from there.
        letters = chars[np.minimum(start + np.arange(width)[:, None], len(chars) - 1)]
        # Of the substrings that end at a character, by length: their hashes, and the best totals before them.
        hashes = np.zeros((self.longest, len(start)), np.uint64)
        before = np.full((self.longest, len(start)), -np.inf)
        before[0] = 0
        length, taken = np.empty((width, len(start)), np.int32), np.empty((width, len(start)), np.int64)
        for at, letter in enumerate(letters):
            value = mix(letter.astype(np.uint64) + np.uint64(1))
            hashes[1:] = hashes[:-1] * np.uint64(BASE) + value
            hashes[0] = value
            reach = min(at + 1, self.longest)
            found = self.look_up(hashes[:reach])
            totals = self.scores.take(found)
            totals[0, found[0] == none] = self.worst
            totals += before[:reach]
            # Of equal totals, the shortest last piece.
            chosen = totals.argmax(axis=0)
            entry = found[chosen, every]
            length[at], taken[at] = chosen + 1, np.where(entry == none, -1 - letter.astype(np.int64), entry)
            before[1:] = before[:-1]
            before[0] = totals[chosen, every]
        at, path = sizes - 1, []
        while (at >= 0).any():
            path.append(np.where(at >= 0, taken[at, every], none))
            at = np.where(at >= 0, at - length[at, every], -1)
        backwards = np.stack(path[::-1], axis=1)
        return backwards[backwards != none], np.count_nonzero(backwards != none, axis=1)

    def words(self, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of non-empty words that stand end to end, in some order; where those of each word begin, and their number."""
        chars, start = _characters(text), np.cumsum(sizes) - sizes
        order = np.argsort(sizes, kind="stable")
        entries, counts, lo = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while lo < len(order):
            area = sizes[order[lo:lo + WORDS_AT_ONCE]] * np.arange(1, len(order[lo:lo + WORDS_AT_ONCE]) + 1)
            some = order[lo:lo + max(1, int(np.searchsorted(area, CHARS_AT_ONCE, side="right")))]
            for total, part in zip((entries, counts), self._paths(chars, start[some], sizes[some])):
                total.append(part)
            lo += len(some)
        entry, count = np.concatenate(entries), np.concatenate(counts)
        as_bytes = entry < 0
        code = -1 - entry[as_bytes]
        width = np.ones(len(entry), np.int64)
        width[as_bytes] += (code >= 0x80).astype(int) + (code >= 0x800) + (code >= 0x10000)
        ids = np.repeat(self.ids[np.maximum(entry, 0)], width)
        ids[np.repeat(as_bytes, width)] = self.byte_ids[np.frombuffer("".join(map(chr, code)).encode(), np.uint8)]
        ends = np.append(0, np.cumsum(width))[np.append(0, np.cumsum(count))]
        first, number = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        first[order], number[order] = ends[:-1], np.diff(ends)
        return ids, first, number

    def texts(self, texts: pa.Array, roll: RollingHash) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of whole texts (a large_string array without NULLs) end to end, and the end of each text's."""
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(
            pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        offsets = np.append(0, np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False)))
        data = np.frombuffer(b"".join(spaced.cast(pa.large_binary()).to_pylist()), np.uint8)
        space, line = data == 32, data == 10
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        cut[:-1] |= line
        cut[1:] |= line
        cut[1:-1] |= space[1:] & ~space[:-1]
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        _, one, which = np.unique(roll.of_bytes(data, start, end), return_index=True, return_inverse=True)
        size = end[one] - start[one]
        letters = data[np.arange(size.sum()) + np.repeat(start[one] - np.cumsum(size) + size, size)]
        begins = np.append(0, np.cumsum((letters & 0xC0) != 0x80))  # bytes that begin a character
        ids, first, number = self.words(letters.tobytes().decode(), np.diff(begins[np.append(0, np.cumsum(size))]))
        number = number[which]
        ends = np.append(0, np.cumsum(number))
        return ids[np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], number)], ends[np.searchsorted(start, offsets)]


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, ids) for non-empty words."""
    finder = PieceFinder(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder.prepare()
        for batch in batches:
            texts = batch["word"].to_pylist()
            ids, first, number = finder.words("".join(texts), np.array([len(t) for t in texts], np.int64))
            yield pa.RecordBatch.from_pydict({"word": batch["word"], "ids": pa.array(
                [ids[a:a + n] for a, n in zip(first, number)], pa.list_(pa.int32()))})

    return words.select("word").mapInArrow(run, "word string, ids array<int>")


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text: the id column and ``piece_ids``, one row for each input row.

    A space before the text is part of the encoding, as the vocabulary expects.  A NULL
    text gives NULL, an empty one no pieces.
    """
    finder = PieceFinder(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder.prepare()
        roll = RollingHash()
        for batch in batches:
            for lo, texts in text_slices(batch["text"]):
                own = batch.slice(lo, len(texts))
                ids, ends = finder.texts(texts, roll)
                yield pa.RecordBatch.from_pydict({"id": own["id"], "piece_ids": pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(ids, pa.int32()), mask=own["text"].is_null())})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, piece_ids array<int>").withColumnRenamed("id", id_col)


def decode(piece_ids: Column, pieces: Pieces) -> Column:
    """The text of a list of piece ids; NULL for NULL.  Bytes that form no character become U+FFFD."""
    raw = {i: t.encode() for i, t in pieces.texts.items()} | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
    table = pa.array([raw.get(i, b"") for i in range(pieces.size)], pa.binary())

    def texts(lists: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(lists.flatten()),
                                                         mask=lists.is_null()), b"")
        try:
            whole = joined.cast(pa.string())
        except pa.ArrowInvalid:
            whole = pa.array([t if t is None else t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(whole, 1)  # without the space that encoding puts first

    def join(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *(
            texts(lists.slice(lo, DECODED_DOCS)) for lo in range(0, len(lists), DECODED_DOCS))])

    return F.arrow_udf(join, "string", F.ArrowUDFType.SCALAR)(piece_ids)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and a digest of the text they decode to."""
    pieces = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    found = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), pieces)
    return found.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                        F.sha2(decode(F.col("piece_ids"), pieces).cast("binary"), 256).alias("decoded_sha256"))
