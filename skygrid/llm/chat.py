"""Conversations out of reply trees, formatted for training.

Self-joins double the known ancestors of every message per round, so all root-to-leaf paths
are found in as many rounds as the depth has binary digits.  Branches are ranked by the mean
score of their messages, and each chosen branch becomes one formatted conversation.  Control
strings inside messages are escaped, so that the text can be read back exactly.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygrid.llm.common import saved, ship

TURN, END = "<|turn|>", "<|end|>"
# Control strings of this and other chat templates, without their first character.
CONTROL = r"(\|turn\|>|\|end\|>|/?s>|/?INST\]|</?SYS>>|\|im_start\|>|\|im_end\|>|\|endoftext\|>)"
ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)
PARSE = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.DOTALL)
FORMATTED = "formatted string, loss_spans array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    """One backslash more inside every control string, escaped or not."""
    return ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation, and the assistant texts' places in it in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{_escape_role(role)}\n", escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns back from a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in PARSE.findall(formatted)]


def paths(messages: DataFrame) -> DataFrame:
    """``leaf, node_id, up`` for every message on the way from a leaf to its root.

    ``messages`` has unique ``node_id`` and ``parent_id``; a parent that does not exist
    makes its reply a root.  Messages whose ancestors form a circle are on no path."""
    ids = messages.select("node_id", "parent_id")
    known = ids.select(F.col("node_id").alias("parent_id"))
    links = saved(ids.join(known, "parent_id").select("node_id", F.col("parent_id").alias("above")), "reply-links")
    total, jumps = links.count(), []
    while links.limit(1).count() and 1 << len(jumps) <= total:
        jumps.append(links)
        upper = links.select(F.col("node_id").alias("above"), F.col("above").alias("next"))
        links = saved(links.join(upper, "above").select("node_id", F.col("next").alias("above")), "reply-links")
    leaves = ids.select("node_id").join(ids.select(F.col("parent_id").alias("node_id")), "node_id", "left_anti")
    leaves = leaves.join(links.select("node_id"), "node_id", "left_anti")
    found = leaves.select(F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("up"))
    for k in reversed(range(len(jumps))):
        higher = found.join(jumps[k], "node_id").select("leaf", F.col("above").alias("node_id"), (F.col("up") + (1 << k)).alias("up"))
        found = saved(found.unionByName(higher), "reply-paths")
    return found


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each tree as formatted conversations.

    ``messages`` has tree_id, node_id (unique in the table), parent_id, role, text, score.
    Branches rank by mean score, then by leaf id; a null score counts as 0, a null role or
    text as empty.  Returns ``tree_id, rank, formatted, loss_spans``; the spans hold the
    assistant texts and are in code points.  No messages give no rows."""
    spark = messages.sparkSession
    ship(spark)
    steps = paths(messages)
    narrow = messages.select("node_id", "tree_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    scores = steps.join(narrow, "node_id").groupBy("leaf").agg(F.avg("score").alias("score"), F.min("tree_id").alias("tree_id"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    chosen = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    texts = messages.select("node_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = steps.join(chosen.select("leaf", "tree_id", "rank"), "leaf").join(texts, "node_id")
    turn = F.struct((-F.col("up")).alias("depth"), "role", "text")
    whole = turns.groupBy("leaf", "tree_id", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select("tree_id", "rank", "turns")

    def run(batches):
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in row.as_py()]) for row in batch.column("turns")]
            spans = pa.array([x[1] for x in made], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("tree_id"), batch.column("rank"), pa.array([x[0] for x in made], pa.string()), spans], ["tree_id", "rank", "formatted", "loss_spans"])

    return whole.mapInArrow(run, f"tree_id {messages.schema['tree_id'].dataType.simpleString()}, rank int, {FORMATTED}")


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees of one branch.

    Rows reply to each other by turn, a null turn first; rows of the same turn follow by role
    and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("place", place)
    return rows.select(
        F.col("conv_id").alias("tree_id"), F.concat_ws("/", "conv_id", "place").alias("node_id"),
        F.when(F.col("place") > 1, F.concat_ws("/", "conv_id", F.col("place") - 1)).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of turns and loss text, parsed from formatted conversations alone."""
    import hashlib

    spark = formatted.sparkSession
    ship(spark)

    def digests(text: str, spans: list[dict]) -> dict:
        turns = parse_turns(text)
        loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
        whole = "".join(f"{role}\n{body}\n" for role, body in turns)
        return {"n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)}

    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches):
        for batch in batches:
            made = [digests(t.as_py(), s.as_py()) for t, s in zip(batch.column("formatted"), batch.column("loss_spans"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("tree_id"), *pa.array(made, kind).flatten()], ["conv_id", *(f.name for f in kind)])

    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(run, f"conv_id {formatted.schema['tree_id'].dataType.simpleString()}, {fields}")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training and checked by reading it back."""
    return read_back(saved(format_trees(saved(reply_chains(conversations), "reply-messages")), "formatted-conversations"))
