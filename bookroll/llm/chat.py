"""Turns reply trees into training conversations.

A tree of messages holds many conversations, one for each way from the first
message to a reply that nobody answered. Self-joins that double their reach
find every message's ancestors: after ``k`` of them each message knows the one
``2**k`` steps up, so a thread of a thousand replies takes ten. The branches of a
tree are ranked by the score of their messages, and each chosen one is written
as one text with marked turns and the places of the assistant's words, which
alone count in training.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookroll.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a control string.

    One backslash is put into each ``<|``, and one more where there are some
    already, so that :func:`unescaped` gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _jumps(messages: DataFrame) -> list[DataFrame]:
    """Tables of the ancestor 1, 2, 4, ... steps above each message that has one."""
    ids = messages.select("tree_id", F.col("message_id").alias("parent_id"))
    up = messages.select("tree_id", "message_id", "parent_id").join(ids, ["tree_id", "parent_id"])
    up = up.select("tree_id", "message_id", F.col("parent_id").alias("up")).checkpoint()
    largest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    tables, steps = [], 1
    while steps < largest and not up.isEmpty():
        tables.append(up)
        further = up.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("further"))
        up = up.join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("further").alias("up")).checkpoint()
        steps *= 2
    return [*tables, up]


def branches(messages: DataFrame) -> DataFrame:
    """The messages of each way from a first message to an unanswered reply.

    ``messages`` has ``tree_id``, ``message_id`` and ``parent_id``; a message
    without parent, or whose parent is missing, is a first one. Ways that come
    from a circle of replies have no first message and are left out. Returns
    ``tree_id``, ``leaf_id``, ``message_id`` and ``above`` (steps above the leaf).
    """
    *jumps, endless = _jumps(messages)
    key = ["tree_id", "message_id"]
    answered = messages.select("tree_id", F.col("parent_id").alias("message_id")).where(F.col("message_id").isNotNull())
    leaves = messages.select(key).join(answered, key, "left_anti").join(endless, key, "left_anti")
    found = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above"))
    # The longest jumps come first, so that short threads stay one row until the end.
    for k, up in reversed(list(enumerate(jumps))):
        here = F.struct("message_id", "above")
        there = F.struct(F.col("up").alias("message_id"), (F.col("above") + 2**k).alias("above"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        found = found.join(up, key, "left").select("tree_id", "leaf_id", F.explode(both).alias("m")).select("tree_id", "leaf_id", "m.*")
    return found


def format_trees(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Writes the best ``per_tree`` branches of each tree (all, if None) as conversations.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``; other columns are ignored. Of rows that repeat an id
    the smallest by (role, text) counts. Null roles, texts and scores count as
    empty and 0. Branches rank by their mean score, then by the smaller leaf id.
    Returns ``tree_id``, ``leaf_id``, ``rank``, ``formatted`` and ``trained``: start
    (from 0) and length of the assistant's words in characters.
    """
    checkpoint_root(messages.sparkSession)
    said = F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), F.col("parent_id").alias("parent_id"),
    )
    known = messages.where(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
    unique = known.groupBy("tree_id", "message_id").agg(F.min(said).alias("m")).select("tree_id", "message_id", "m.*").checkpoint()

    way = ["tree_id", "leaf_id"]
    members = branches(unique).join(unique.drop("parent_id"), ["tree_id", "message_id"])
    ranked = members
    if per_tree is not None:
        best = Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id")
        chosen = members.groupBy(way).agg(F.avg("score").alias("mean")).withColumn("rank", F.row_number().over(best))
        ranked = members.join(chosen.where(F.col("rank") <= per_tree).drop("mean"), way)
    else:
        ranked = members.withColumn("rank", F.lit(None).cast("int"))
    role = F.regexp_replace(escaped(F.col("role")), r"[\r\n]+", " ")
    opening = F.concat(F.lit(START), role, F.lit("\n"))
    turns = ranked.select(
        *way, "rank", "above", opening.alias("opening"), escaped(F.col("text")).alias("words"), (F.col("role") == TRAINED_ROLE).alias("trained")
    ).withColumn("turn", F.concat("opening", "words", F.lit(END + "\n")))
    before = Window.partitionBy(way).orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("opening")
    place = F.when(F.col("trained"), F.struct(start.cast("long").alias("start"), F.length("words").cast("long").alias("length")))
    placed = turns.select(*way, "rank", F.struct((-F.col("above")).alias("order"), "turn", place.alias("place")).alias("t"))
    whole = placed.groupBy(way).agg(F.first("rank").alias("rank"), F.array_sort(F.collect_list("t")).alias("turns"))
    return whole.select(
        *way, "rank",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["place"]), lambda p: p.isNotNull()).alias("trained"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation."""
    turns = F.split(formatted, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(START) + 1))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(body, F.length(role) + 2)).alias("text"))

    return F.transform(F.filter(turns, lambda part: part != ""), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats linear conversations and sums up what reading them back gives.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each row
    replies to the one before it, by turn, then role and text. Returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and text, both
    closed by a line break), ``loss_chars`` and ``loss_sha256`` (of the words that
    count in training) and ``formatted_chars``.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )
    formatted = format_trees(messages)
    words = F.transform("trained", lambda p: unescaped(F.substr("formatted", (p["start"] + 1).cast("int"), p["length"].cast("int"))))
    read = formatted.select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(words, "").alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
