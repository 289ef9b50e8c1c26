"""Quality counts against a plain version, and verdicts on texts unlike their language."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.llm.quality import SYMBOLS, assess, fit, with_verdict

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def draw(rng, n: int, common: list[str]) -> str:
    """Made-up prose: a third common words, the rest rare ones."""
    words = [common[rng.integers(len(common))] if rng.random() < 0.35 else "".join(rng.choice(list("abcdeo"), 6)) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]).capitalize() + "." for i in range(0, n, 12))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(2)
    prose = [(lang, draw(rng, int(rng.integers(60, 500)), common)) for _ in range(60)
             for lang, common in (("en", ["the", "of", "and", "to"]), ("es", ["el", "que", "con", "los"]))]
    odd = [None, "", " \t\n\x0b ", "one", "a b c a b c a", "a a a a a", "x\n\nx\n x\nx", "#$% <b> & | *", "é ß 漢字 \U0001F600 " * 30,
           "same line here\n" * 40, "w " * 20_000]
    unlike = [" | ".join("".join(rng.choice(list("abcdeo"), 8)) for _ in range(200)), draw(rng, 300, ["the", "of"]).upper() + "!!"]
    return prose + [(None, t) for t in odd + unlike]


@pytest.fixture(scope="module")
def found(spark, texts):
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id int, lang string, text string")
    rows = with_verdict(docs.select("id", assess(F.col("text"), fit(docs)).alias("f")).select("id", "f.*")).collect()
    return {r.id: r for r in rows}


def test_counts_equal_a_plain_version(found, texts):
    for i, (_, text) in enumerate(texts):
        text = text or ""
        words = WORDS.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        count = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if count[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert tuple(found[i])[1:6] == (len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text),
                                        len(lines) - len(set(lines)), len(inside))
        assert found[i].base_failed == (len(words) < 50 or 2 * len(inside) > len(words))


def test_prose_is_kept_and_texts_unlike_any_language_are_not(found, texts):
    assert all(found[i].kept for i in range(120))
    for i in (len(texts) - 2, len(texts) - 1):
        assert not found[i].base_failed and not found[i].kept


def test_distance_equals_its_definition(found, texts):
    def classes(text):
        left, sizes = text, []
        for keep in (str.islower, str.isspace, str.isupper, lambda c: c == "."):
            sizes.append(sum(map(keep, left)))
        return np.array(sizes) / len(text)

    total = {lang: np.array(classes("".join(t or "" for x, t in texts if x == lang))) for lang in ("en", "es")}
    i = next(i for i, (lang, _) in enumerate(texts) if lang == "es")
    own, theirs = classes(texts[i][1]), total["es"]
    middle = (own + theirs) / 2
    expected = sum(x * np.log2(x / m) / 2 for p in (own, theirs) for x, m in zip(p, middle) if x)
    assert found[i].character_distance == pytest.approx(np.sqrt(expected), abs=0.05)


def test_without_labelled_languages_the_base_rules_decide(spark, texts):
    docs = spark.createDataFrame([(t, None) for _, t in texts[:5]], "text string, lang string")
    rows = with_verdict(docs.select(assess(F.col("text"), fit(docs)).alias("f")).select("f.*")).collect()
    assert all(r.kept and r.word_distance is None for r in rows)
