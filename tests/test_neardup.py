"""MinHash LSH finds near-duplicate posts that differ by a word or two."""

from __future__ import annotations

import random

import pytest

from botsift.operators.neardup import near_duplicate_pairs
from botsift.sources.posts import POST_SCHEMA

# Made-up vocabulary and posts for the test.
VOCAB = [f"w{i}" for i in range(400)]


def _posts(spark):
    rng = random.Random(3)
    rows, texts = [], {}
    for base in range(12):
        words = [rng.choice(VOCAB) for _ in range(40)]
        texts[f"{base:03d}-0"] = words
        for v in range(1, 4):
            changed = list(words)
            for _ in range(v):
                changed[rng.randrange(len(changed))] = rng.choice(VOCAB)
            texts[f"{base:03d}-{v}"] = changed
    for k in range(40):
        texts[f"x{k:03d}"] = [rng.choice(VOCAB) for _ in range(rng.randint(3, 30))]
    texts["dup-a"] = texts["dup-b"] = ["same"] * 3 + VOCAB[:20]
    texts["nullid"] = VOCAB[:20]
    for i, (pid, words) in enumerate(sorted(texts.items())):
        rows.append((i, None if pid == "nullid" else pid, 1, None, None, None, " ".join(words), None))
    return spark.createDataFrame(rows, POST_SCHEMA), texts


def _truth(texts):
    sets = {}
    for pid, words in texts.items():
        if pid != "nullid" and len(words) >= 8:
            ws = [w.lower() for w in words]
            sets[pid] = {" ".join(ws[i:i + 3]) for i in range(len(ws) - 2)}
    ids = sorted(sets)
    out = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.7:
                out[(a, b)] = j
    return out


def test_lsh_recall_and_exact_similarity(spark):
    posts, texts = _posts(spark)
    truth = _truth(texts)
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in near_duplicate_pairs(posts).collect()}
    assert ("dup-a", "dup-b") in got and got[("dup-a", "dup-b")] == 1.0
    for pair, j in got.items():
        assert pair in truth and j == pytest.approx(truth[pair], abs=1e-12)
    high = [p for p, j in truth.items() if j >= 0.9]
    assert high and sum(1 for p in high if p in got) >= 0.95 * len(high)
    assert any(j < 0.9 for j in got.values())
