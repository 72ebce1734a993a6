"""Reply trees as training conversations.

Messages point to the message they answer. Self-joins that double their reach
give every message its root, the score of its whole branch and its ancestors,
so a tree of any depth takes a logarithmic number of joins, and messages that
have reached their root drop out of the later ones. The best branches of each
tree are then written as one conversation each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import store_table

#: What starts a turn, parts its role from its text, and ends it. All begin with MARK, which no escaped text holds.
MARK, ROLE, TEXT, END = "<|", "<|role|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur; null becomes empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit(MARK), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def with_safe_key(messages: DataFrame) -> DataFrame:
    """Put ``tree_id`` into a struct, which joins on null ids as on any others."""
    return messages.withColumn("tree_id", F.struct("tree_id"))


def best_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The messages on the ``keep`` best root-to-leaf paths of each tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``.
    A branch's score is the sum over its messages (null: 0); ties go to the
    smaller leaf id. Returns ``tree_id``, ``branch`` (1 is best), ``message_id``
    and ``height`` (0 for the leaf). A missing parent makes a root; messages
    whose parents form a circle belong to no branch. Ids are unique in a tree.
    Messages with a null ``tree_id`` are one tree of their own.
    """
    key = ["tree_id", "message_id"]
    nodes = store_table(with_safe_key(messages).select(*key, "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    reach = store_table(nodes.join(known.withColumn("up", F.col("parent_id")), ["tree_id", "parent_id"], "left")
                        .select(*key, "up", "score"), "replies")
    answered = nodes.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = nodes.select(*key).join(answered, key, "left_anti")
    rooted, climbing = reach.where("up IS NULL"), reach.where("up IS NOT NULL")
    steps, most = [], nodes.count()
    while not climbing.isEmpty() and 1 << len(steps) <= most:
        steps.append(climbing.select(*key, "up"))
        further = rooted.unionByName(climbing).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        reach = store_table(climbing.join(further, ["tree_id", "up"]).select(
            *key, F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")), "replies")
        rooted, climbing = rooted.unionByName(reach.where("up IS NULL")), reach.where("up IS NOT NULL")
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id")
    path = (leaves.join(rooted, key).withColumn("branch", F.row_number().over(order))
            .where(F.col("branch") <= keep).select(*key, "branch", F.lit(0).cast("long").alias("height")))
    path = store_table(path, "branches")
    for k in reversed(range(len(steps))):
        higher = path.join(steps[k], key).select(
            "tree_id", F.col("up").alias("message_id"), "branch", (F.col("height") + (1 << k)).alias("height"))
        path = store_table(path.unionByName(higher), "branches")
    return path.withColumn("tree_id", F.col("tree_id.tree_id"))


def format_branches(messages: DataFrame, keep: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row for each of the ``keep`` best branches of each reply tree, as training text.

    ``messages`` also has ``role`` and ``text``. Returns ``tree_id``,
    ``branch``, ``conversation`` and ``loss_spans``: where the texts of
    ``trained_role`` stand, as [first, end) in characters. Null roles and texts
    are written as empty. Messages with a null ``tree_id`` are one tree.
    """
    path = with_safe_key(best_branches(messages, keep))
    turn = F.concat(F.lit(ROLE), escaped(F.col("role")), F.lit(TEXT), escaped(F.col("text")), F.lit(END))
    turns = path.join(with_safe_key(messages).select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]).select(
        "tree_id", "branch", "height", (F.col("role") == trained_role).alias("trained"), turn.alias("turn"),
        F.length(escaped(F.col("text"))).cast("long").alias("n"))
    so_far = F.sum(F.length("turn")).over(Window.partitionBy("tree_id", "branch").orderBy(F.desc("height")))
    end = so_far - len(END)
    placed = turns.withColumn("span", F.when(F.col("trained"), F.struct((end - F.col("n")).alias("first"), end.alias("end"))))
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("place"), "turn", "span")))
    return placed.groupBy("tree_id", "branch").agg(in_order.alias("turns")).select(
        "tree_id.tree_id", "branch", F.array_join("turns.turn", "").alias("conversation"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(conversation: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    parts = F.split(conversation, r"<\|end\|>")

    def turn(part):
        at = F.locate(TEXT, part)
        return F.struct(unescaped(F.substring(part, F.lit(len(ROLE) + 1), at - 1 - len(ROLE))).alias("role"),
                        unescaped(F.substring(part, at + len(TEXT), F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss(conversation: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting, one after another."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(conversation, (s["first"] + 1).cast("int"), (s["end"] - s["first"]).cast("int")))), "")


def as_reply_tree(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees: each row answers the one before it by turn.

    Equal turns go by role and text; null turns come first. Repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return store_table(conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score")), "conversation-rows")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return digests of its turns and of its trained text.

    Rows with a null ``conv_id`` are one conversation of their own.
    """
    formatted = format_branches(as_reply_tree(conversations)).withColumns({
        "turns": read_turns(F.col("conversation")), "loss": read_loss(F.col("conversation"), F.col("loss_spans"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("conversation").cast("long").alias("formatted_chars"))
