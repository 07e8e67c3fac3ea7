"""Reply trees as chat-formatted conversations with a loss mask.

Root-to-leaf paths of message trees are enumerated with self-joins that
double the distance they climb each time, ranked by score, and each chosen
path becomes one conversation in a turn template:

    <|im_start|>role
    text<|im_end|>

Texts may hold the template's own control strings.  Wherever a text has ``<``,
any number of backslashes and ``|``, one more backslash is put in, so no text
can open or close a turn, and taking one out again restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.storage import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    # The role ends at the line's end, so its own line ends are spelled out.
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.array_join(
        F.transform(F.split(unescape(role), r"\\\\"), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\"
    )


def thread_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as trees without branches.

    Rows follow each other by turn, equal turns by role and text; every row is
    a message, repeated rows too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    n = F.row_number().over(order).cast("long")
    numbered = turns.select("conv_id", n.alias("message_id"), "role", "text")
    return numbered.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn(
        "score", F.lit(0.0)
    )


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """``leaf, node, steps`` for every message on the way from a leaf up to its root.

    ``messages`` has ``node`` and ``parent`` (null at a root), nodes unique.  A
    parent that does not exist makes its child a root.  Messages whose parents
    run in a circle have no root and are left out.  The k-th self-join climbs
    2^k messages, so its rounds grow with the logarithm of the longest path.
    """
    tree = messages.select("node", "parent")
    climb = tree.join(tree.select(F.col("node").alias("parent")), "parent").select("node", F.col("parent").alias("up"))
    climbs, left, total = [stored(climb, "climb")], None, tree.count()
    while left := climbs[-1].count():
        if 2 ** (len(climbs) - 1) > total:
            break
        last = climbs[-1]
        again = last.select(F.col("node").alias("up"), F.col("up").alias("further"))
        climbs.append(stored(last.join(again, "up").select("node", F.col("further").alias("up")), "climb"))
    parents = climbs[0].select(F.col("up").alias("node"))
    leaves = tree.join(parents, "node", "left_anti")
    if left:
        leaves = leaves.join(climbs[-1], "node", "left_anti")
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("steps"))
    for k, climb in enumerate(climbs[: None if left else -1] or []):
        higher = paths.join(climb, "node").select("leaf", F.col("up").alias("node"), F.col("steps") + 2**k)
        paths = stored(paths.union(higher), "paths")
    return paths


def format_reply_trees(messages: DataFrame, best: int | None = None, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One formatted conversation per chosen root-to-leaf path.

    ``messages``: ``conv_id, message_id, parent_id, role, text, score``; other
    columns are ignored.  Paths of a conversation are ranked by the sum of
    their scores, equal sums by the smaller leaf id; the ``best`` first are
    formatted, all when it is None.  Null roles and texts count as empty, null
    scores as 0, null conversation ids as one conversation.  Of rows that share
    an id in a conversation the smallest (by parent, role, text, score) stands.

    Returns ``conv_id, leaf_id, rank, n_messages, conversation, loss_spans``;
    ``loss_spans`` are the ``start`` and ``length`` in code points of the
    texts of ``trained_role``, the mask under which a model is trained.
    """
    node = lambda i: F.struct("conv_id", F.col(i).alias("id"))
    rows = messages.groupBy(node("message_id").alias("node")).agg(
        F.min(
            F.struct(
                F.when(F.col("parent_id").isNotNull(), node("parent_id")).alias("parent"),
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
                F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
            )
        ).alias("m")
    )
    rows = stored(rows.select("node", "m.*"), "messages")
    paths = root_to_leaf_paths(rows).join(rows.drop("parent"), "node")
    if best is None:
        ranked = paths
    else:
        sums = paths.groupBy("leaf").agg(F.sum("score").alias("total"))
        place = Window.partitionBy("leaf.conv_id").orderBy(F.desc("total"), "leaf.id")
        ranked = paths.join(sums.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best), "leaf")
    rank = F.first("rank") if best is not None else F.lit(None).cast("int")
    turn = F.struct(
        (-F.col("steps")).alias("at"),
        F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("text"),
        (F.col("role") == trained_role).alias("trained"),
    )
    chats = ranked.groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"), rank.alias("rank"))

    def add_turn(done: Column, t: Column) -> Column:
        start = done["chars"] + F.length(t["head"])
        span = F.struct(start.alias("start"), F.length(t["text"]).alias("length"))
        spans = F.when(t["trained"], F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((start + F.length(t["text"]) + len(TURN_END)).alias("chars"), spans.alias("spans"))

    nothing = F.struct(
        F.lit(0).alias("chars"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")
    )
    written = F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END)))
    return chats.select(
        "leaf.conv_id",
        F.col("leaf.id").alias("leaf_id"),
        "rank",
        F.size("turns").cast("long").alias("n_messages"),
        F.array_join(written, "").alias("conversation"),
        F.aggregate("turns", nothing, add_turn)["spans"].alias("loss_spans"),
    )


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(conversation, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(TURN_START) + 1))
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            _unescape_role(role).alias("role"), unescape(F.substr(body, F.length(role) + 2)).alias("text")
        )

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def trained_text(conversation: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(conversation, s["start"] + 1, s["length"]))), ""
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their text.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_chars`` and ``loss_sha256`` the text a model is trained on.
    """
    turns = F.transform(read_turns(F.col("conversation")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = trained_text(F.col("conversation"), F.col("loss_spans"))
    return chats.select("conv_id", "conversation", turns.alias("turns"), trained.alias("trained")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"),
    )
