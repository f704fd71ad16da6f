"""Chat formatting: the best branches of reply trees, each as one training conversation.

Messages form trees by their parent ids.  Self-joins that double their reach
each round find the ancestors of every leaf, so a thread of a thousand
replies takes ten joins.  The branches of a tree are ranked by the sum of
their messages' scores.

A turn is written as ``<|turn:role|>``, a line break, the text, ``<|end|>``
and a line break.  Inside a text, ``<|`` gets a backslash between its two
characters (and one more where there are some already), so no text can open a
marker and every text can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.ranking import top_k
from tastegraph.llm.stages import bound, written

END = "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_name(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def _named_role(name: Column) -> Column:
    return F.replace(F.replace(name, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))


def branch_paths(links: DataFrame) -> DataFrame:
    """``tree_id, leaf, message_id, height`` for every message on the way from each leaf to its root.

    ``links`` has ``tree_id, message_id, parent_id`` with unique ids; a
    message whose parent is null or missing is a root.  The leaf itself has
    height 0.  Raises ``ValueError`` if replies form a circle.
    """
    parents = links.select("tree_id", F.col("message_id").alias("up"))
    up = links.select("tree_id", "message_id", F.col("parent_id").alias("up")).join(parents, ["tree_id", "up"])
    up = written(up.select("tree_id", "message_id", "up"), "chat-parents")
    answered = up.select("tree_id", F.col("up").alias("message_id"))
    leaves = links.join(answered, ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("height"))
    largest = links.groupBy("tree_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    for k in range(int(largest).bit_length()):
        if up.isEmpty():
            return paths
        higher = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("up").alias("message_id"), (F.col("height") + (1 << k)).alias("height")
        )
        paths = written(paths.union(higher), "chat-paths")
        further = up.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        up = written(
            up.join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("top").alias("up")), "chat-ancestors"
        )
    if not up.isEmpty():
        raise ValueError("a message is its own ancestor")
    return paths


def format_trees(messages: DataFrame, branches: int = 1, trained_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """The best ``branches`` of every tree, each formatted as one conversation.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``.
    Returns ``tree_id, leaf, rank, n_turns, conversation`` and
    ``loss_spans``, the ``start`` and ``length`` in characters of each text
    that a model should learn to write.  Null texts and roles count as
    empty, null scores as 0; ties go to the smaller leaf.  Of rows that
    repeat an id one is used; rows without a tree or message id are in no
    tree.
    """
    fields = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score")
    nodes = (
        messages.where("tree_id is not null and message_id is not null")
        .groupBy("tree_id", "message_id")
        .agg(F.min(fields).alias("m"))
        .select("tree_id", "message_id", "m.*")
    )
    nodes = written(nodes, "chat-messages")
    paths = branch_paths(nodes.select("tree_id", "message_id", "parent_id"))
    scored = paths.join(nodes.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
    totals = scored.groupBy("tree_id", "leaf").agg(F.sum(F.coalesce("score", F.lit(0))).alias("total"))
    best = top_k(totals, ["tree_id"], [F.desc("total"), F.asc("leaf")], branches).drop("total")
    turns = (
        paths.join(best, ["tree_id", "leaf"])
        .join(nodes.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf", "rank")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("depth"), "role", "text"))).alias("turns"))
    )
    written_turns = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit("<|turn:"), _role_name(t["role"]), F.lit("|>\n")).alias("head"),
            escaped(t["text"]).alias("body"),
            t["role"].isin(*trained_roles).alias("trained"),
        ),
    )
    span = "struct<start:int,length:int>"

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(turn["head"])
        length = F.char_length(turn["body"])
        found = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(turn["trained"], F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"),
        )

    begin = F.from_json(F.lit('{"at":0,"spans":[]}'), f"at int, spans array<{span}>")
    shown = bound(
        written_turns,
        lambda turns: F.struct(
            F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("conversation"),
            F.aggregate(turns, begin, step, lambda state: state["spans"]).alias("loss_spans"),
        ),
    )
    return turns.select("tree_id", "leaf", "rank", F.size("turns").alias("n_turns"), shown.alias("shown")).select(
        "tree_id", "leaf", "rank", "n_turns", "shown.*"
    )


def read_turns(conversation: Column) -> Column:
    """The ``role, text`` of every turn of a formatted conversation, as they were before formatting."""
    head = r"^<\|turn:([^|]*)\|>\n"
    parts = F.split(conversation, r"<\|end\|>\n")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            _named_role(F.regexp_extract(part, head, 1)).alias("role"),
            unescaped(F.regexp_replace(part, head, "")).alias("text"),
        ),
    )


def read_loss_texts(conversation: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(conversation, s["start"] + 1, s["length"])))
