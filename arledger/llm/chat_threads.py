"""Conversations for training, from trees of replies.

Every path from a first message to a reply without replies of its own is a
branch.  Ancestors are found by self-joins that double their reach each time, so
a thread of a thousand turns takes ten of them.  The best branch, or several,
of each tree is written as one conversation with marked turns.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.llm.frames import saved

BEGIN, END, LOSS_ROLE = "<|im_start|>", "<|im_end|>\n", "assistant"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
CHAT = "text string, loss array<struct<start:int,stop:int>>"


def escaped(text: str) -> str:
    """The text without control strings: ``<|`` becomes ``<||``, and ``<||`` gets a third bar."""
    return re.sub(r"<(\|+)", r"<\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\|+)\|", r"<\1", text)


def _escaped_role(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(role))


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation as one text, and where the assistant's words stand in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{BEGIN}{_escaped_role(role)}\n", escaped(text)
        if role == LOSS_ROLE:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def parsed(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(_unescaped_role(turn[1]), unescaped(turn[2])) for turn in TURN.finditer(text)]


def format_turns(turns: Column) -> Column:
    """Struct ``text, loss`` of an ordered array of ``role, text`` structs."""

    @F.arrow_udf(CHAT)
    def write(column: pa.Array) -> pa.Array:
        rows = []
        for turns in column:
            text, loss = formatted([(turn["role"].as_py(), turn["text"].as_py()) for turn in turns.values])
            rows.append({"text": text, "loss": [{"start": a, "stop": b} for a, b in loss]})
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        return pa.array(rows, pa.struct([("text", pa.string()), ("loss", pa.list_(span))]))

    return write.asNondeterministic()(turns)


def replies_in_order(messages: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Plain conversations as trees without branches: each message replies to the one before it.

    Adds ``node`` (unique) and ``parent`` (null for a first message).  Messages are
    ordered across the cluster, so one long conversation takes no single task.
    Nulls come first in every column of ``order``; rows alike in all of them each stay.
    """
    keys = [conversation, *order]
    placed = saved(
        messages.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", F.monotonically_increasing_id().alias("node"), F.spark_partition_id().alias("part"))
    )
    # A row per part: where it begins, and the last message before it.
    parts = placed.groupBy("part").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    parts = parts.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("last_before"))
    firsts = placed.groupBy(F.col(conversation).alias("of")).agg(F.min("node").alias("opening"))
    joined = placed.join(F.broadcast(parts), "part").join(firsts, F.col(conversation).eqNullSafe(F.col("of")))
    before = F.when(F.col("node") == F.col("first"), F.col("last_before")).otherwise(F.col("node") - 1)
    return joined.select(*messages.columns, "node", F.when(F.col("node") != F.col("opening"), before).alias("parent"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the best branches of every tree: ``thread, node, depth``.

    ``messages`` has ``node`` (unique), ``parent`` and ``score``.  A branch's score is
    the sum over its messages (null counts as 0); of equals, the one with the
    smaller last node wins.  ``thread`` is the branch's last node.  A message whose parent is
    missing opens a tree of its own.  Messages that reply to each other in a
    circle have no first message and belong to no branch.
    """
    links = messages.select("node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = links.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    links = links.join(known, "parent", "left").select(
        "node", F.when(F.col("known"), F.col("parent")).alias("above"), "total", F.col("node").alias("top")
    )
    # After k joins, "above" is the 2^k-th ancestor; "total" and "top" cover the messages below it.
    reach = [saved(links)]
    most = reach[0].count()
    while 1 << (len(reach) - 1) <= most and not reach[-1].where("above IS NOT NULL").isEmpty():
        low = reach[-1]
        high = low.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("total").alias("more"), F.col("top").alias("peak"))
        # Messages that have reached their first one are done, and only the others are joined.
        done = low.where("above IS NULL")
        moved = low.where("above IS NOT NULL").join(high, "above").select(
            "node", F.col("next").alias("above"), (F.col("total") + F.col("more")).alias("total"), F.col("peak").alias("top")
        )
        reach.append(saved(done.union(moved)))
    parents = reach[0].where("above IS NOT NULL").select(F.col("above").alias("node")).distinct()
    leaves = reach[-1].where("above IS NULL").join(parents, "node", "left_anti")
    rank = F.row_number().over(Window.partitionBy("top").orderBy(F.desc("total"), "node"))
    chosen = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
    path = chosen.select(F.col("node").alias("thread"), "node", F.lit(0).cast("long").alias("back"))
    for power in reversed(range(len(reach) - 1)):
        jumps = reach[power].where("above IS NOT NULL").select("node", "above")
        further = path.join(jumps, "node").select("thread", F.col("above").alias("node"), F.col("back") + (1 << power))
        path = saved(path.union(further))
    return path.select("thread", "node", (-F.col("back")).alias("depth"))


def chat_conversations(messages: DataFrame, keep: str, branches: int = 1) -> DataFrame:
    """The best branches as formatted conversations: ``keep``, ``text, loss``.

    ``messages`` has ``node, parent, score, role, text`` and a column ``keep`` that
    names the tree.  A null role or text is empty.  ``loss`` lists the places of
    the assistant's escaped words, start included and stop excluded.
    """
    turn = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = messages.select("node", F.col(keep), turn.alias("turn"))
    turns = best_branches(messages, branches).join(said, "node")
    ordered = F.array_sort(F.collect_list(F.struct("depth", "node", "turn"))).getField("turn")
    threads = turns.groupBy("thread", keep).agg(ordered.alias("turns"))
    return threads.select(keep, format_turns(F.col("turns")).alias("chat")).select(keep, "chat.*")
