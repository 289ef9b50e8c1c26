"""Turn trees of chat messages into training conversations, one for each chosen branch.

Each message names the one it replies to.  A path from the first message to a leaf
is one possible conversation; branches are ranked by the mean score of their
messages.  Paths are found by self-joins whose reach doubles every time, so a
thread of a thousand turns takes ten joins.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from botsift.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates; inside a message they must stay ordinary text.
CONTROL = [OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"]
_STRINGS = "|".join(f"(?<={re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in CONTROL)
_ESCAPED = re.compile(_STRINGS.replace("(\\\\*)", "\\\\(\\\\*)"))
_PLAIN = re.compile(_STRINGS)
_TURN = re.compile(re.escape(OPEN) + r"(.*)\n(?s:(.*?))" + re.escape(CLOSE) + r"\n")
ASSISTANT = "assistant"
FORMATTED = "struct<text:string,loss:array<struct<start:int,stop:int>>>"
TURNS = "array<struct<role:string,text:string,trained:boolean>>"


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character; those already broken get one more."""
    return _PLAIN.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][1:], text)


def _one_line(role: str) -> str:
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def _role(line: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Text of a conversation, and the spans of the assistant's messages, which a model is trained on."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = f"{OPEN}{_one_line(role)}\n"
        body = escape(text)
        if role == ASSISTANT:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, CLOSE, "\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(out), spans


def read_turns(text: str, spans: list[tuple[int, int]]) -> list[tuple[str, str, bool]]:
    """The turns of a formatted conversation, and whether the spans cover each."""
    inside = set(spans)
    return [(_role(m[1]), unescape(m[2]), m.span(2) in inside) for m in _TURN.finditer(text)]


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The turns of the ``branches`` best root-to-leaf paths of every conversation.

    ``messages`` has conv_id, node (unique in a conversation), parent, role, text and
    score.  A message whose parent is NULL or missing starts a thread; a NULL score
    counts as 0; ties go to the smaller leaf.  Messages that reply to each other in a
    circle have no start and are left out.  Returns conv_id, leaf, position (from 0),
    role and text.
    """
    nodes = messages.select(F.struct("conv_id", "node").alias("at"), F.struct("conv_id", "parent").alias("up"),
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).alias("depth"))
    known = nodes.select(F.col("at").alias("up"), F.lit(True).alias("known"))
    start = materialize(nodes.join(known, "up", "left").withColumn("up", F.when(F.col("known"), F.col("up"))).drop("known"))
    # jumps[n] leads from each message to the one 2**n above it; those that have reached their first message are done.
    done, jumps, limit = start.filter("up is null"), [start.filter("up is not null")], 2 * start.count()
    while 1 << len(jumps) <= limit and not jumps[-1].isEmpty():
        above = done.unionByName(jumps[-1]).select(F.col("at").alias("up"), F.col("up").alias("next"),
                                                   F.col("total").alias("more"), F.col("depth").alias("further"))
        moved = materialize(jumps[-1].join(above, "up").select(
            "at", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("further")).alias("depth")))
        done = done.unionByName(moved.filter("up is null"))
        jumps.append(moved.filter("up is not null"))
    parents = jumps[0].select(F.col("up").alias("at")).distinct()
    ranked = Window.partitionBy("at.conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "at.node")
    path = (done.join(parents, "at", "left_anti")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= branches)
            .select(F.col("at").alias("leaf"), "at", (F.col("depth") - 1).alias("position")))
    for level in range(len(jumps) - 1, -1, -1):
        path = materialize(path)  # used twice below: unstored, the plan would double at every level
        path = path.union(path.join(jumps[level].select("at", "up"), "at").select(
            "leaf", F.col("up").alias("at"), F.col("position") - (1 << level)))
    texts = messages.select(F.struct("conv_id", "node").alias("at"), "role", "text")
    return path.join(texts, "at").select("leaf.conv_id", F.col("leaf.node").alias("leaf"), "position", "role", "text")


def format_branches(turns: DataFrame) -> DataFrame:
    """One formatted conversation for each branch: conv_id, leaf, and ``chat`` (text and loss spans in code points).

    NULL roles and texts count as empty.
    """

    def build(chats: pa.Array) -> pa.Array:
        made = [format_turns([(t["role"] or "", t["text"] or "") for t in c.as_py()]) for c in chats]
        return pa.array([{"text": t, "loss": [{"start": a, "stop": b} for a, b in s]} for t, s in made], pa.struct([
            ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))

    ordered = F.array_sort(F.collect_list(F.struct("position", "role", "text")))
    return turns.groupBy("conv_id", "leaf").agg(ordered.alias("turns")).select(
        "conv_id", "leaf", F.arrow_udf(build, FORMATTED, F.ArrowUDFType.SCALAR)("turns").alias("chat"))


def turns_of(chat: Column) -> Column:
    """Read a formatted conversation back: array of (role, text, trained)."""

    def read(chats: pa.Array) -> pa.Array:
        found = [read_turns(c["text"], [(s["start"], s["stop"]) for s in c["loss"]]) for c in chats.to_pylist()]
        return pa.array([[dict(zip(("role", "text", "trained"), t)) for t in turns] for turns in found], pa.list_(
            pa.struct([("role", pa.string()), ("text", pa.string()), ("trained", pa.bool_())])))

    return F.arrow_udf(read, TURNS, F.ArrowUDFType.SCALAR)(chat)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format stored conversations (conv_id, turn, role, text), read them back, and digest what was read.

    Every row replies to the one before it in its conversation, by turn, then role and text;
    repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = rows.withColumn("node", F.row_number().over(order)).select(
        "conv_id", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
    found = format_branches(best_branches(messages)).select("conv_id", "chat", turns_of(F.col("chat")).alias("turns"))
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
               .cast("binary"), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("chat.text").cast("long").alias("formatted_chars"))
