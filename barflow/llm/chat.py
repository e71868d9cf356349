"""Turning reply trees into training conversations, with built-in functions only.

Self-joins that double their reach in each round list the path from every leaf up to its root, on ids and scores
alone. The branches of a conversation are ranked by mean score, and the texts of the best are put into the template
``<|im_start|>role\\ntext<|im_end|>\\n``. Texts are shuffled once, by conversation. Those of a very large tree are spread
over all tasks instead, and only the ones on its chosen paths are gathered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.frames import evaluate_once, null_to_empty, settle
from barflow.operators.skew import detect_hot_keys, lookup_join
from barflow.session import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# What is replaced, in this order, so that no text can open a control string and no role can end its line.
_TEXT_ESCAPES = (("<\\", "<\\\\"), ("<|", "<\\|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "<\\n"))
# The columns that name a chosen path.
_PATH_KEYS = ("conv_id", "rank")


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda so_far, pair: F.replace(so_far, F.lit(pair[0]), F.lit(pair[1])),
        escapes,
        text,
    )


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, plain) for plain, escaped in reversed(escapes)])


def _node_key(message_id: str) -> Column:
    """A message's identity across conversations. Unlike its parts, a struct joins even where they are null."""
    return F.struct("conv_id", F.col(message_id).alias("message_id"))


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Messages for rows of ``conv_id``, ``turn``, ``role`` and ``text``, each of which answers the row before it.

    Every row stays. Null roles and texts are empty, null turns come last, and rows of one turn go by role and text.
    """
    filled = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return filled.select(
        "conv_id", "role", "text", F.row_number().over(in_order).alias("message_id")
    ).withColumns(
        {
            "parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)),
            "score": F.lit(None).cast("double"),
        }
    )


def _build_tree_nodes(messages: DataFrame) -> DataFrame:
    """Each distinct ``node`` with its ``parent``, ``score``, ``is_root``, ``is_leaf`` and its tree's ``size``."""
    best = F.max(F.struct(F.col("score").cast("double").alias("score"), "parent_id"))
    parent = F.when(F.isnotnull("parent_id"), _node_key("parent_id"))
    nodes = materialize(
        messages.groupBy("conv_id", "message_id")
        .agg(best["score"].alias("score"), best["parent_id"].alias("parent_id"))
        .select(
            _node_key("message_id").alias("node"),
            parent.alias("parent"),
            "score",
            F.struct("conv_id").alias("tree"),
        )
    )
    known = nodes.select(F.col("node").alias("parent"), F.lit(False).alias("is_root"))
    answered = nodes.select(
        F.col("parent").alias("node"), F.lit(False).alias("is_leaf")
    ).distinct()
    return (
        lookup_join(
            nodes, nodes.groupBy("tree").agg(F.count("*").alias("size")), ["tree"]
        )
        .join(known, "parent", "left")
        .join(answered, "node", "left")
        .fillna(True, ["is_root", "is_leaf"])
    )


def _find_leaf_paths(nodes: DataFrame) -> DataFrame:
    """For each leaf as ``origin``, every ``node`` above it with its ``distance``, ``score`` and ``is_root``.

    A step leads from an origin up to a node. In round ``k`` every node has a *jump* of ``2 ** k`` places. Following
    it from the steps of a path doubles that path, and following it from a jump gives the next round's jump.
    """
    reached = ["node", "score", "is_root", "size"]
    leaves = nodes.filter("is_leaf").select(
        F.col("node").alias("origin"), F.lit(0).alias("distance"), *reached
    )
    replies = nodes.select(
        F.col("node").alias("origin"),
        F.lit(1).alias("distance"),
        F.col("parent").alias("node"),
    )
    jumps = materialize(
        replies.join(nodes, "node").select("origin", "distance", *reached)
    )
    found, climbing = [leaves], leaves
    while not jumps.isEmpty():
        steps = climbing.withColumn("on_path", F.lit(True)).unionByName(
            jumps.withColumn("on_path", F.lit(False))
        )
        distance = F.col("step.distance") + F.col("jump.distance")
        hops = materialize(
            steps.select(
                F.col("node").alias("via"),
                "on_path",
                F.struct(*leaves.columns).alias("step"),
            )
            .join(
                jumps.select(F.col("origin").alias("via"), F.struct("*").alias("jump")),
                "via",
            )
            # Only a circle of replies is as long as its conversation.
            .filter(distance < F.col("jump.size"))
            .withColumn(
                "jump",
                F.col("jump")
                .withField("origin", F.col("step.origin"))
                .withField("distance", distance),
            )
        )
        jumps = hops.filter(~F.col("on_path")).select("jump.*")
        found.append(hops.filter("on_path").select("jump.*"))
        climbing = hops.filter("on_path").select(F.inline(F.array("step", "jump")))
    return reduce(DataFrame.unionByName, found)


def _select_best_branches(messages: DataFrame, branches: int) -> DataFrame:
    """The nodes of each conversation's best paths, with their ``distance`` from the leaf and their ``branch``."""
    paths = _find_leaf_paths(materialize(_build_tree_nodes(messages)))
    # Decimals add up alike in any order, so that ties between branches are not left to rounding.
    mean_score = F.avg(F.col("score").try_cast("decimal(28, 9)")).cast("double")
    by_score = Window.partitionBy("origin.conv_id").orderBy(
        F.desc_nulls_last("score"), F.desc("n_turns"), "origin"
    )
    chosen = (
        paths.groupBy("origin")
        .agg(
            mean_score.alias("score"),
            F.count("*").alias("n_turns"),
            F.bool_or("is_root").alias("has_root"),
        )
        .filter("has_root")
        .withColumn("rank", F.row_number().over(by_score))
        .filter(F.col("rank") <= branches)
    )
    branch = F.struct(
        "origin.conv_id",
        "rank",
        F.col("origin.message_id").alias("leaf_id"),
        "score",
        "n_turns",
    )
    on_chosen = lookup_join(
        paths, chosen.select("origin", branch.alias("branch")), ["origin"]
    )
    return on_chosen.select("node", "distance", "branch")


def _join_turns_by_tree(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts on chosen paths. Each tree meets its paths in one task, which can go on to format them."""
    from_leaf = F.sort_array(F.collect_list(F.struct("distance", "node")))["node"]
    paths = (
        chosen.repartition("conv_id")
        .groupBy(*_PATH_KEYS, "branch")
        .agg(from_leaf.alias("path"))
    )
    distance = F.array_position("path", F.col("node")) - 1
    return (
        texts.repartition("conv_id")
        .join(paths, "conv_id")
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def _join_turns_by_node(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts on chosen paths, picked out by many tasks for each tree and then gathered by path."""
    return lookup_join(texts.drop("conv_id"), chosen, ["node"]).repartition(*_PATH_KEYS)


def _apply_chat_template(turns: DataFrame, trained_role: str) -> DataFrame:
    """One formatted row for each path of ``turns``. Of several rows for one message, the greatest counts."""
    header = F.concat(
        F.lit(TURN_START),
        _escape(null_to_empty("message.role"), _ROLE_ESCAPES),
        F.lit("\n"),
    )
    body = _escape(null_to_empty("message.text"), _TEXT_ESCAPES)
    turn = F.concat(header, body, F.lit(TURN_END))
    length = F.octet_length(body)
    turn_end = F.sum(F.octet_length("turn")).over(
        Window.partitionBy(*_PATH_KEYS).orderBy(F.desc("distance"))
    )
    span = F.struct(
        (F.col("turn_end") - len(TURN_END) - F.col("length"))
        .cast("int")
        .alias("start"),
        "length",
    )
    from_root = F.sort_array(F.collect_list(F.struct("distance", "turn")), asc=False)
    loss_spans = F.sort_array(
        F.collect_list(F.when(F.col("role") == trained_role, span))
    )
    return (
        turns.groupBy(*_PATH_KEYS, "distance")
        .agg(F.max("message").alias("message"), F.first("branch").alias("branch"))
        .select(
            *_PATH_KEYS,
            "branch",
            "distance",
            "message.role",
            turn.alias("turn"),
            length.alias("length"),
        )
        .withColumn("turn_end", turn_end)
        .groupBy(*_PATH_KEYS)
        .agg(
            F.first("branch").alias("branch"),
            from_root["turn"].alias("turns"),
            loss_spans.alias("loss_spans"),
        )
        .select("branch.*", F.concat_ws("", "turns").alias("formatted"), "loss_spans")
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A path has its
    ``conv_id``, ``rank``, ``leaf_id``, mean ``score`` and ``n_turns``, the ``formatted`` text, and ``loss_spans``:
    the ``start`` and ``length``, in UTF-8 bytes, of each text that ``trained_role`` wrote.

    A message whose parent is null or unknown is a root, and replies that run in a circle are on no path. Null
    scores are ignored; ties go to the longer path, then to the lesser leaf id. Null roles and texts are empty,
    and null is an id like any other. Of several rows for one message, the best scored counts.
    """
    message = F.struct(
        F.col("score").cast("double").alias("score"), "parent_id", "role", "text"
    )
    texts = messages.select(
        "conv_id", _node_key("message_id").alias("node"), message.alias("message")
    )
    chosen = settle(
        messages.sparkSession, lambda: _select_best_branches(messages, branches)
    )
    chosen = chosen.select("*", "branch.conv_id", "branch.rank")

    # A null id joins only as part of a node.
    by_node = F.isnull("conv_id")
    if (is_large := detect_hot_keys(messages, "conv_id")) is not None:
        by_node |= is_large
    ordinary = _join_turns_by_tree(texts.filter(~by_node), chosen.filter(~by_node))
    spread = _join_turns_by_node(texts.filter(by_node), chosen.filter(by_node))
    return _apply_chat_template(ordinary, trained_role).union(
        _apply_chat_template(spread, trained_role)
    )


def parse_turns(formatted: Column | str) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, as they were before formatting."""

    def read(turn: Column) -> Column:
        role, text = (
            F.split(F.substring_index(turn, TURN_END, 1), "\n", 2)[part]
            for part in (0, 1)
        )
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN_START}\E"), lambda turn: turn != ""),
        read,
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """The original text under each span of the loss mask."""

    def under_spans(data: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: F.substring(data, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    escaped = evaluate_once(null_to_empty(formatted).cast("binary"), under_spans)
    return F.transform(escaped, lambda text: _unescape(text, _TEXT_ESCAPES))
