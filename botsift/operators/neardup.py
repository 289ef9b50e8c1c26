"""Near-duplicate posts by word-trigram Jaccard similarity, with MinHash LSH.

1. Each post becomes the set of its word trigrams (lower-cased normalized
   text split on spaces).  Posts with identical sets are grouped under one
   set key, and only distinct sets take part in the search.
2. Each distinct set gets a MinHash signature of ``bands * rows`` values:
   minima of seeded 64-bit hashes over its shingles.
3. Sets sharing all ``rows`` values of some band become candidate pairs;
   with 10 bands of 4 rows a pair of similarity 0.9 is a candidate with
   probability 0.99998 and a pair of 0.7 with about 0.94.
4. Every candidate's Jaccard similarity is computed exactly from the two
   sets, and pairs below the threshold are dropped.
5. Set pairs are expanded to post-id pairs; posts with identical sets pair
   with similarity 1.

Candidates come only from posts that share a whole band, so the work follows
the number of similar pairs, which is the size of the answer.  The post sets
and the distinct sets are each used several times and are checkpointed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions.text import normalize_text
from botsift.session import cut_lineage

MIN_WORDS = 8
BANDS = 10
ROWS = 4
THRESHOLD = 0.7


def trigram_set(processed_text: Column) -> Column:
    """Distinct word trigrams of the lower-cased text, as strings.

    Built from the word array zipped with itself shifted by one and two
    words, so no lambda reads the outer array (which would re-evaluate it for
    every element).
    """
    words = F.split(F.lower(processed_text), " ")
    zipped = F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 30).alias("b"),
                          F.slice(words, 3, 1 << 30).alias("c"))
    complete = F.filter(zipped, lambda z: z["c"].isNotNull())
    trigrams = F.transform(complete, lambda z: F.concat_ws(" ", z["a"], z["b"], z["c"]))
    return F.array_sort(F.array_distinct(trigrams))


def post_sets(posts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, set_key, shingles) for posts with an id and at least ``min_words`` words."""
    text = F.lower(normalize_text("text"))
    rows = posts.filter(F.col("id").isNotNull()).select("id", text.alias("_t")) \
        .filter(F.size(F.split("_t", " ")) >= min_words)
    shingles = trigram_set(F.col("_t"))
    return rows.select("id", shingles.alias("shingles")).withColumn(
        "set_key", F.sha2(F.array_join("shingles", "\n"), 256))


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(set_key, band, bucket): one row per band of each set's MinHash signature.

    Shingles are exploded and hashed once; the ``bands * rows`` seeded hashes
    and their minima are plain aggregate expressions, so the signature is
    computed in generated code with map-side partial aggregation (a set's
    shingles sit in one partition, so each set leaves a task as one row).
    """
    hashed = sets.select("set_key", F.explode("shingles").alias("_s")).select(
        "set_key", F.xxhash64("_s").alias("_h"))
    sig = hashed.groupBy("set_key").agg(
        *[F.min(F.xxhash64(F.col("_h"), F.lit(i))).alias(f"_m{i}") for i in range(bands * rows)])
    band_keys = [
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"_m{i}") for i in range(b * rows, (b + 1) * rows)]).alias("bucket"))
        for b in range(bands)
    ]
    return sig.select("set_key", F.inline(F.array(*band_keys)))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two distinct-element arrays."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(posts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs (id_a < id_b) of different posts with trigram Jaccard similarity >= ``threshold``."""
    members = cut_lineage(post_sets(posts))
    distinct_sets = cut_lineage(members.groupBy("set_key").agg(F.first("shingles").alias("shingles")))
    buckets = minhash_bands(distinct_sets)
    candidates = (
        buckets.alias("a").join(buckets.alias("b"), ["band", "bucket"])
        .filter(F.col("a.set_key") < F.col("b.set_key"))
        .select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb"))
        .distinct()
    )
    sa = distinct_sets.select(F.col("set_key").alias("ka"), F.col("shingles").alias("sa"))
    sb = distinct_sets.select(F.col("set_key").alias("kb"), F.col("shingles").alias("sb"))
    similar = (
        candidates.join(sa, "ka").join(sb, "kb")
        .select("ka", "kb", jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
        .filter(F.col("jaccard") >= threshold)
    )
    ma = members.select(F.col("set_key").alias("ka"), F.col("id").alias("ia"))
    mb = members.select(F.col("set_key").alias("kb"), F.col("id").alias("ib"))
    across = similar.join(ma, "ka").join(mb, "kb").select("ia", "ib", "jaccard")
    same = (
        members.select(F.col("set_key").alias("k"), F.col("id").alias("ia"))
        .join(members.select(F.col("set_key").alias("k"), F.col("id").alias("ib")), "k")
        .filter(F.col("ia") < F.col("ib"))
        .select("ia", "ib", F.lit(1.0).alias("jaccard"))
    )
    pairs = across.unionByName(same).filter(F.col("ia") != F.col("ib"))
    return pairs.select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "jaccard")
