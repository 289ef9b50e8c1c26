"""Corpus operators against brute force on small tables that hold copies, ties, blanks and NULLs."""

import hashlib
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from botsift.llm.decontamination import LEAST_CHARS, Matcher, best_match, leaks
from botsift.llm.jaccard_join import Bands, _candidate_sets, _fitting, _long_sketch, allocate, segment_keys, similar_groups
from botsift.llm.substring_dedup import remove_repeats
from botsift.llm import vector_blocks as vb
from botsift.llm.vector_search import approximation_file, possible_neighbours, top_neighbours
from botsift.session import checkpoint_root
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: shared passages at odd offsets, near copies, a third of exact copies, odd rows."""
    rng = np.random.default_rng(5)
    draw = lambda n: [f"w{i}" for i in rng.integers(400, size=n)]
    passage, rows = draw(70), []
    for i in range(40):
        own = draw(int(rng.integers(0, 160)))
        rows.append(own[:i] + passage + own[i:] if i % 4 == 0 else own)
    base = draw(220)
    rows += [base[:k * 9] + ["changed"] + base[k * 9 + 1:] for k in range(12)] + [base] * 26
    rows += [["Two", "words"], ["two", "WORDS"], ["one"]]
    return list(enumerate(map(" ".join, rows))) + [(900, None), (901, ""), (902, " \t\n"), (903, "w " * 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, part string, id int")


def test_repeated_passages_equal_brute_force(docs, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    first = {}
    for i, text in texts:
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        assert got.pop(i) == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert not got


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(docs, texts, words, percent):
    sets, root = {}, {i: i for i, _ in texts}
    for i, text in texts:
        w = WORDS.findall((text or "").lower())
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, words, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


def test_every_band_spends_enough_to_catch_all_linked_pairs():
    bands = Bands(90, 5000)
    for band in range(len(bands.starts) - 2):
        plan = allocate(bands.differences(band))
        spent = plan.segments + plan.deletions - 2 * plan.may_skip
        assert plan.deletions <= plan.segments and spent >= bands.differences(band) + 1
        largest = int(bands.starts[band + 1]) - 1
        assert bands.of(largest * 100 // 90) <= band + 1


def test_unrelated_sets_share_no_keys_and_linked_ones_do():
    rng = np.random.default_rng(4)
    bands, draw = Bands(80, 1000), lambda n: rng.integers(1 << 63, size=n, dtype=np.uint64)
    sets = [draw(n) for n in rng.integers(150, 500, 300)]
    keys = np.concatenate([segment_keys(s, bands) for s in sets])
    assert len(keys) - len(np.unique(keys)) < 0.001 * len(keys)
    for s in sets:
        cut = len(s) // 9  # eight of nine parts in common, of ten in all: 80 %
        other = np.concatenate([s[cut:], draw(cut)])
        assert len(np.intersect1d(segment_keys(s, bands), segment_keys(other, bands)))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert remove_repeats(none).count() == 0
    assert similar_groups(none).count() == 0


def test_edit_distance_equals_the_plain_table():
    rng = np.random.default_rng(3)
    for _ in range(60):
        pattern, text = ("".join(rng.choice(list("abc"), n)) for n in rng.integers(1, 30, 2))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            last, row = row, [i]
            for j, c in enumerate(text, 1):
                row.append(min(last[j - 1] + (p != c), last[j] + 1, row[-1] + 1))
        assert best_match(pattern, text)[0] == min(row)


def test_leaks_are_found_with_edits_and_clean_texts_are_left_alone(spark):
    item = "which of the seven small rivers of the invented valley reaches the harbour town first in spring"
    edited = item.replace("seven", "sevn").replace("town", "towns")
    rows = [(1, f"before {item.upper()} after"), (2, f"x {edited}\n"), (3, item[:50]), (4, None), (5, "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "of the"), (7, item)], "item_id long, text string")
    assert len("of the") < LEAST_CHARS
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", leaks(items, F.col("text")).alias("l"))
    assert {r.doc_id: [(x.item_id, x.distance) for x in r.l] for r in found.collect()} == {
        1: [(7, 0), (9, 0)], 2: [(7, 2), (9, 0)], 3: [(9, 0)], 4: [], 5: []}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, p in enumerate(a, 1):
        last, row = row, [i]
        for j, c in enumerate(b, 1):
            row.append(min(last[j - 1] + (p != c), last[j] + 1, row[-1] + 1))
    return row[-1]


def test_positions_of_leaks_equal_all_alignments():
    rng = np.random.default_rng(8)
    found = 0
    for _ in range(40):
        item = "".join(rng.choice(list("abcdef"), 20))
        changed = list(item)
        for _ in range(rng.integers(0, 4)):
            at = rng.integers(len(changed))
            changed[at:at + rng.integers(2)] = rng.choice(list("abcdef"), rng.integers(2))
        text = "xyz" + "".join(changed) + "xx" + "".join(rng.choice(list("abcdef"), 6))
        distance, stop, length = min((edit_distance(item, text[a:b]), b, b - a)
                                     for b in range(len(text) + 1) for a in range(max(0, b - 23), b))
        expected = [{"item_id": 1, "distance": distance, "start": stop - length, "stop": stop}] if distance <= 2 else []
        assert Matcher([(1, item)], 0.1, least_chars=10).search(text) == expected
        found += len(expected)
    assert 10 < found


def test_short_items_are_found_as_whole_words_only(spark):
    items = spark.createDataFrame([(1, "Who  wrote it?"), (2, "art"), (3, "你好"), (4, " ")], "item_id long, text string")
    rows = [(1, "q: who wrote\nit? a: nobody"), (2, "who wrote it"), (3, "a party, then art."), (4, "parts"), (5, "说你好吗")]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", leaks(items, F.col("text")).alias("l"))
    assert {r.doc_id: [(x.item_id, x.distance, x.start, x.stop) for x in r.l] for r in found.collect()} == {
        1: [(1, 0, 3, 16)], 2: [], 3: [(2, 0, 14, 17)], 4: [], 5: [(3, 0, 1, 3)]}


def test_neighbours_equal_brute_force_with_ties(spark, monkeypatch):
    """A third of the vectors are equal; some rows stand there twice, some have no usable vector."""
    monkeypatch.setattr(vb, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vb, "QUERY_ROWS", 5)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(200)] + [(i, [1, 2, 0, -3, 1]) for i in range(200, 300)]
    odd = [(320, None), (340, [1, None]), (360, []), (None, [1] * 5), (302, [5, 5])]
    given = spark.createDataFrame(rows + odd + rows[:41], "id long, vector array<long>")
    got = top_neighbours(given, F.col("id") % 20 == 0, k=4)
    expected = []
    for q, v in rows:
        if q % 20 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:4]
            expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert top_neighbours(given.limit(0), F.col("id") % 20 == 0).collect() == []


def test_few_exact_vectors_are_read(spark):
    rng = np.random.default_rng(6)
    rows = spark.createDataFrame([(i, rng.integers(-300, 300, 32).tolist()) for i in range(2000)], "id long, vector array<long>")
    assert 10 * 10 <= possible_neighbours(approximation_file(rows), rows.filter("id < 10"), 10).count() < 10 * 40


def test_digest_of_kept_words(spark):
    row = remove_repeats(spark.createDataFrame([(1, " a  b\tc ")], "doc_id long, text string")).first()
    assert hashlib.sha256(row.kept_text.encode()).hexdigest() == hashlib.sha256(b"a b c").hexdigest()


def test_unrelated_documents_do_not_pass_on_their_sets(spark):
    words = np.random.default_rng(9).integers(10**9, size=(2000, 800))
    rows = spark.createDataFrame([(i, " ".join(map(str, w))) for i, w in enumerate(words)], "doc_id long, text string")
    assert _candidate_sets(rows, "doc_id", "text", 5, 80).filter("keys is not null").count() == 0


def test_documents_alike_in_part_take_less_room_than_their_texts(spark):
    """Their n-gram sets, of eight bytes for each word, would take more."""
    words = np.random.default_rng(3).integers(10**4, size=(300, 2000)).astype(str)
    words[1::2, :1200] = words[::2, :1200]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id long, text string")
    shared = _candidate_sets(rows, "doc_id", "text", 5, 80).filter("keys is not null").count()
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def stored():
        return sum(f.stat().st_size for f in root.rglob("*part-*") if f.is_file())

    before = stored()
    groups = similar_groups(rows, 5, 80)
    assert shared > 200 and groups.filter("component_id = doc_id").count() == 300
    assert stored() - before < sum(len(" ".join(w)) for w in words)


def test_long_sketches_drop_unrelated_pairs_and_keep_linked_ones(spark):
    """Sizes around a power of two, so that sketches of both widths are compared."""
    rng = np.random.default_rng(6)
    draw, sets, linked = lambda n: rng.integers(1 << 63, size=n, dtype=np.uint64), [], set()
    for size in (3, 60, 500, 1000, 2040, 4090):
        s = draw(size)
        sets += [s, np.concatenate([s, draw(size // 9)]), np.concatenate([s[size // 20:], draw(size // 20)]), draw(size)]
        linked |= {(len(sets) - 4, len(sets) - 3), (len(sets) - 4, len(sets) - 2)}
    nodes = spark.createDataFrame([(i, len(s), _long_sketch(s).tolist()) for i, s in enumerate(sets)],
                                  "node long, n_shingles long, long_sketch array<long>")
    pairs = spark.createDataFrame(list(combinations(range(len(sets)), 2)), "a long, b long")
    left = {tuple(r) for r in _fitting(nodes, pairs, 90).collect()}
    assert linked <= left
    assert not [p for p in left if p[0] % 4 == 3 or p[1] % 4 == 3]
