"""Find benchmark passages in documents, with a stated share of edits allowed.

A passage that stands in a text with at most k edits, cut into k + 1 pieces, has
at least one piece there unchanged.  One Aho-Corasick automaton finds all pieces
of all items in a single pass over each text; around each hit Myers' bit-parallel
algorithm computes the edit distance of the whole item.  Short items have to stand
in a text unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EDIT_SHARE = 0.05
# Shorter items allow no edits: a changed one is often just another phrase.
LEAST_CHARS = 40
# Thai to Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Items searched for in one pass; larger sets take several passes.
BLOCK_CHARS = 8_000_000
LEAKS = "array<struct<item_id:bigint,distance:int,start:int,stop:int>>"


def normalized(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def pieces(text: str, edits: int) -> Iterator[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length, each with its offset."""
    for i in range(edits + 1):
        a, b = i * len(text) // (edits + 1), (i + 1) * len(text) // (edits + 1)
        yield a, text[a:b]


def best_match(pattern: str, text: str, from_start: bool = False) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    With ``from_start``, only parts that begin where the text does count.
    """
    last, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    plus, minus, distance = full, 0, len(pattern)
    best, end = distance, 0
    for i, c in enumerate(text, 1):
        same = at.get(c, 0)
        vertical = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        up, down = minus | (full & ~(across | plus)), plus & across
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up, down = (up << 1 | from_start) & full, down << 1 & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if distance < best:
            best, end = distance, i
    return best, end


def inside_word(text: str, at: int) -> bool:
    """Whether the characters before and at ``at`` belong to one word."""
    pair = text[max(0, at - 1):at + 1]
    return 0 < at < len(text) and pair[0].isalnum() and pair[1].isalnum() and not UNSPACED.search(pair)


class Matcher:
    """Searches texts for a set of items."""

    def __init__(self, items: list[tuple[int, str]], share: float, least_chars: int = LEAST_CHARS) -> None:
        import ahocorasick

        self.least_chars = least_chars
        self.items = [(i, text, int(len(text) * share) if len(text) >= least_chars else 0) for i, text in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                found.setdefault(piece, []).append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str | None) -> list[dict]:
        """The best occurrence of each item in the text, by offsets in the normalized text.

        Of equally good ones, the one that ends first, and of those the shortest.
        """
        text, best, tried = normalized(text), {}, set()
        for end, (length, places) in self.automaton.iter(text):
            for n, offset in places:
                begin = end + 1 - length - offset
                item, pattern, edits = self.items[n]
                if len(pattern) < self.least_chars:
                    if n not in best and not inside_word(text, begin) and not inside_word(text, end + 1):
                        best[n] = {"item_id": item, "distance": 0, "start": begin, "stop": end + 1}
                    continue
                if (n, begin) in tried:
                    continue
                tried.add((n, begin))
                lo = max(0, begin - edits)
                distance, stop = best_match(pattern, text[lo:begin + len(pattern) + edits])
                stop += lo
                if distance <= edits and (n not in best or (distance, stop) < (best[n]["distance"], best[n]["stop"])):
                    # Read backwards from its end, the passage stops where it starts.
                    _, length = best_match(pattern[::-1], text[lo:stop][::-1], from_start=True)
                    best[n] = {"item_id": item, "distance": distance, "start": stop - length, "stop": stop}
        return [best[n] for n in sorted(best)]


def _searcher(items, share: float, least_chars: int):
    """A column function that searches for the (broadcast) items."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(items.value, share, least_chars) if items.value else None
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int32()),
                                   ("stop", pa.int32())]))
        for texts in batches:
            yield pa.array([matcher.search(t.as_py()) if matcher else [] for t in texts], kind)

    return F.arrow_udf(search, LEAKS, F.ArrowUDFType.SCALAR_ITER)


def leaks(items: DataFrame, text: Column, share: float = EDIT_SHARE, least_chars: int = LEAST_CHARS) -> Column:
    """Array of the benchmark items that a text holds: item id, edit distance, and where.

    ``items`` has ``item_id`` and ``text``.  They go to every task in blocks of at most
    ``BLOCK_CHARS`` characters, one search for each block.  Items of fewer than
    ``least_chars`` characters are found only unchanged and as whole words, NULL and blank
    ones nowhere.  Equal items are each reported.  A NULL or empty text gives an empty array.
    Texts are compared in lower case with white space collapsed, and offsets refer to that form.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        kept = sorted({(r.item_id, normalized(r.text)) for r in rows if normalized(r.text)},
                      key=lambda r: (r[0] is None, r))
        found.append(_searcher(items.sparkSession.sparkContext.broadcast(kept), share, least_chars)(text))
    return F.concat(*found)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark: one row per document and item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.select("doc_id", F.explode(leaks(items, F.col("text"))).alias("leak")).select("doc_id", "leak.*")
