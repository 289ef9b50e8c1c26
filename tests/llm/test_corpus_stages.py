"""Stages that prepare documents for training, on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from botsift.llm.language_id import has_letter
from botsift.llm.sampling import bounded_sample
from corpus_pipeline import STAGES, keep_known_languages, keep_one_of_each_group


def stored(spark, tmp_path, rows, schema="doc_id long, text string, lang string"):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def words(start, n):
    return [f"w{i}" for i in range(start, start + n)]


def test_a_copy_with_a_longer_added_passage_goes(spark, tmp_path):
    base = words(0, 104)  # 100 runs of five words; the copy has 20 more, so they share 100 of 120
    rows = [(1, " ".join(base), "en"), (2, " ".join(base + words(500, 20)), "en"),
            (3, " ".join(base[:52] + words(900, 52)), "en")]
    kept = keep_one_of_each_group(spark, stored(spark, tmp_path, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_rows_without_an_id_stay_and_repeated_rows_go(spark, tmp_path):
    a, b, c, d = (" ".join(words(k, 30)) for k in (0, 100, 200, 300))
    rows = [(None, a, "en"), (None, b, "en"), (None, b, "en"), (1, c, "en"), (1, c, "en"), (1, d, "en"), (None, d, "de"),
            (2, None, "en"), (None, None, "en")]
    expected = sorted([(None, a), (None, b), (1, c), (1, d), (2, None), (None, None)], key=str)
    docs = stored(spark, tmp_path, rows)
    for table in (docs, spark.createDataFrame(rows, docs.schema)):
        kept = keep_one_of_each_group(spark, table, "")
        assert kept.columns == docs.columns
        assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == expected


def test_texts_with_letters_stay_when_no_language_is_labelled(spark, tmp_path):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "", None), (5, "é", None)]
    kept = keep_known_languages(spark, stored(spark, tmp_path, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]


def test_predicted_language_decides_and_fills_gaps(spark, tmp_path):
    # Invented words: one language writes only b and a, the other only k and o.
    rng = np.random.default_rng(1)
    rows = [(i, "".join(rng.choice(list("ba " if i % 2 else "ko "), 200)), "ba" if i % 2 else "ko") for i in range(60)]
    rows += [(100, "abab baab " * 9, None), (101, "okok kook " * 9, None), (102, "kokko ok " * 9, "ba"), (103, "7", "ba")]
    docs = stored(spark, tmp_path, [(*r, "extra") for r in rows], "doc_id long, text string, lang string, found string")
    every = keep_known_languages(spark, docs, "")
    assert every.columns == docs.columns
    assert {r.doc_id: r.lang for r in every.filter("doc_id >= 100").collect()} == {100: "ba", 101: "ko", 102: "ba"}
    kept = keep_known_languages(spark, docs, "", wanted=["ba"])
    assert sorted(r.doc_id for r in kept.collect()) == [*range(1, 60, 2), 100]


def test_stages_of_an_empty_table(spark, tmp_path):
    docs = stored(spark, tmp_path, [], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == [], name


def test_extra_columns_of_any_name_stay(spark, tmp_path):
    extra = "row string, file int, place string, number int, component_id int, doc string"
    rows = [(1, "one two", "en", "r", 1, "p", 2, 3, "d"), (2, "one two", "en", "s", 4, "q", 5, 6, "e")]
    docs = stored(spark, tmp_path, rows, "doc_id long, text string, lang string, " + extra)
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == rows[:1]


def test_sample_of_a_table_without_ids(spark):
    rows = spark.range(2000).select(F.lit(None).cast("long").alias("id"), F.col("id").cast("string").alias("text"))
    assert 300 < bounded_sample(rows, ["id", "text"], 500).count() < 700


def test_fractions_and_circled_numbers_are_no_letters():
    assert [has_letter(t) for t in ("½ ² ① 7_", "½a", "漢", "")] == [False, True, True, False]
