"""Conversations from reply trees, formatted for training.

Messages name the message that they reply to.  Self-joins that double their reach in
each round collect, for every leaf, the path from the root; paths of one tree are ranked
by the mean score of their messages, and the chosen ones become conversations.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break.  Text that looks like such a control string gets a backslash before its
bar, which :func:`unescape` takes away again.  A line break in a role is written as a
backslash and an n, and a backslash there as two.  Only columns and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, also into those that already have some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _one_line(role: Column) -> Column:
    """A role without line breaks."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    """Undo :func:`_one_line`."""
    between = F.split(line, r"\\\\")
    return F.array_join(F.transform(between, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def root_paths(messages: DataFrame) -> DataFrame:
    """For every leaf of the reply trees, the messages from the root to it.

    ``messages`` has ``tree, message, parent``; returns ``tree, leaf, message, steps``,
    where ``steps`` counts replies from the message down to the leaf.  A message whose
    parent is null or absent is a root.  Messages that reply to each other in a circle
    have no path, and neither have those below them.
    """
    nodes = messages.select("tree", "message", "parent")
    known = nodes.select("tree", F.col("message").alias("parent"))
    jumps = nodes.join(known, ["tree", "parent"], "left_semi").select("tree", "message", F.col("parent").alias("up")).checkpoint()
    replied = jumps.select("tree", F.col("up").alias("message"))
    paths = nodes.join(replied, ["tree", "message"], "left_anti").select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("steps"))
    replies, reach = jumps, 1
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while reach <= longest and not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"), (F.col("steps") + reach).alias("steps"))
        paths = paths.union(further).checkpoint()
        onward = jumps.select("tree", F.col("message").alias("up"), F.col("up").alias("far"))
        jumps = jumps.join(onward, ["tree", "up"]).select("tree", "message", F.col("far").alias("up")).checkpoint()
        reach *= 2
    if jumps.isEmpty():
        return paths
    # No path is longer than its tree, so what still leads upwards runs in a circle.
    roots = nodes.join(replies, ["tree", "message"], "left_anti").select("tree", "message")
    rooted = paths.join(roots, ["tree", "message"], "left_semi").select("tree", "leaf").distinct()
    return paths.join(rooted, ["tree", "leaf"], "left_semi").select(*paths.columns)


def format_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The best paths of every reply tree as formatted conversations.

    ``messages`` has ``tree, message, parent, role, text, score`` with one row per
    message; null roles and texts count as empty and null scores as 0.  Paths of equal
    score rank by their leaf.  Returns ``tree, path, formatted, loss_spans``: the spans
    are offsets (from 0) and lengths, in characters, of the assistant's texts.
    """
    paths = root_paths(messages)
    turns = paths.join(
        messages.select(
            "tree",
            "message",
            F.coalesce("role", F.lit("")).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        ),
        ["tree", "message"],
    )
    ranked = turns.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    ranked = ranked.withColumn("path", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    chosen = turns.drop("score").join(ranked.where(F.col("path") <= paths_per_tree).drop("score"), ["tree", "leaf"])

    head = F.concat(F.lit(START), escape(_one_line(F.col("role"))), F.lit("\n"))
    written = chosen.withColumn("turn", F.concat(head, "text", F.lit(END)))
    so_far = Window.partitionBy("tree", "path").orderBy(F.desc("steps"))
    written = written.withColumn("text_end", F.sum(F.length("turn")).over(so_far) - len(END))
    span = F.struct((F.col("text_end") - F.length("text")).alias("start"), F.length("text").cast("long").alias("length"))
    rows = written.select("tree", "path", F.struct((-F.col("steps")).alias("place"), "turn", "role", span.alias("span")).alias("row"))
    return (
        rows.groupBy("tree", "path")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select(
            "tree",
            "path",
            F.array_join("rows.turn", "").alias("formatted"),
            F.transform(F.filter("rows", lambda r: r["role"] == "assistant"), lambda r: r["span"]).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text`` as they were.

    A null stays null, and a text without turns gives an empty array.
    """
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.greatest(F.lit(0), F.size(F.split(formatted, r"<\|im_start\|>")) - 1))
    cut = lambda t: F.struct(
        _role(unescape(F.substring_index(t, "\n", 1))).alias("role"),
        unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t) - F.instr(t, "\n") - len(END))).alias("text"),
    )
    return F.transform(turns, cut)


def messages_of(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as reply trees of one path.

    Rows follow one another by turn, those without one last, and those with the same
    turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("message"), "role", "text")
    return numbered.withColumn("parent", F.nullif(F.col("message") - 1, F.lit(0))).withColumn("score", F.lit(0.0))
