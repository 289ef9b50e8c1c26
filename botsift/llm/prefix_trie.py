"""Find what conversations have in common from their first turn on: a trie of their prefixes.

Equal conversations are first collapsed into one sequence with a weight.  Every prefix
of a sequence is named by a digest chained over its turns, so the trie is a table of
digests; texts are read once and never shuffled.  Sequences that are proper prefixes
of others fall out by an anti-join; what stays are the leaves.

The sum over a subtree needs no walk through it.  Every node belongs to the first leaf
below it, which cuts the trie into chains, one for each leaf.  A node's subtree is the
rest of its own chain and the whole chains of the other leaves below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from botsift.session import materialize

PREFIX = "conv_id long, depth int, node binary, parent binary, chars long, is_end boolean"
# Consecutive ids that are written out together before a list of ids is hashed.
IDS_AT_ONCE = 4096
ROOT = b""


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each prefix of each conversation, from turns in order; the empty one comes first."""
    conv, depth, node, held = None, 0, ROOT, None
    for batch in batches:
        out = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != conv:
                if held:
                    out.append((*held, True))
                conv, depth, node = row[0], 0, ROOT
                held = (conv, 0, ROOT, None, 0)
            if row[1] is not None:
                out.append((*held, False))
                above, depth = node, depth + 1
                node = hashlib.sha256(above + row[1]).digest()
                held = (conv, depth, node, above, row[2])
        yield _batch(out)
    if held:
        yield _batch([(*held, True)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                      ["conv_id", "depth", "node", "parent", "chars", "is_end"])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's pieces of text, joined by commas, from rows in order."""
    node = state = None
    for batch in batches:
        done = []
        for at, piece in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if at != node:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256(piece.encode())
            else:
                state.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                          pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas."""
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(_hash_lists, "node binary, ends_sha256 string"))


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, position, role and text.  Turns count by ascending position, ties by
    role and text; a NULL role or text is empty.  A row without a position adds no turn but
    makes its conversation known, so that one without turns counts too.  Rows without conv_id
    are left out.  Returns for each beginning:

    * conv_id, the smallest conversation that starts with it, depth (its turns) and parent_conv_id
      (conv_id of the beginning one turn shorter)
    * n_convs, the conversations that start with it, and n_children, its continuations by one turn
    * n_leaves, the beginnings under it (or itself) that nothing continues
    * saved_tokens, the characters saved under it if every beginning is stored once
    * ends_sha256, of the ids of the conversations that end there
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.sha2(F.concat_ws(":", F.char_length(role), role, text).cast("binary"), 256))
    ordered = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.when(F.col("position").isNotNull(), turn).alias("turn"),
        F.char_length(text).cast("long").alias("chars"), "position", F.xxhash64(role, text).alias("tie"))
    prefixes = materialize(
        ordered.repartition("conv_id").sortWithinPartitions("conv_id", "position", "tie").select("conv_id", "turn", "chars")
        .mapInArrow(_prefixes, PREFIX))

    ends = prefixes.filter("is_end").select("conv_id", "node")
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    lines = materialize(prefixes.join(sequences.select("conv_id", "weight"), "conv_id"))
    nodes = lines.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), ((F.sum("weight") - 1) * F.min("chars")).alias("saved"))
    continued = lines.filter("not is_end").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id")
    paths = materialize(lines.join(leaves, "conv_id").select(F.col("conv_id").alias("leaf"), "node"))

    owned = materialize(nodes.join(paths.groupBy("node").agg(F.min("leaf").alias("leaf")), "node"))
    chains = owned.groupBy("leaf").agg(F.sum("saved").alias("chain"))
    below = paths.join(chains, "leaf").groupBy("node").agg(F.count(F.lit(1)).alias("n_leaves"), F.sum("chain").alias("chains"))
    rest = Window.partitionBy("leaf").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("leaf")
    children = owned.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    found = (owned.withColumn("part", F.sum("saved").over(rest) - F.sum("saved").over(whole)).join(below, "node")
             .join(children, "node", "left").join(_end_digests(ends), "node", "left"))
    above = owned.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(above, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("chains") + F.col("part")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(ROOT), 256)).alias("ends_sha256"))
