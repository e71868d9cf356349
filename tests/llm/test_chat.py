"""Tests for reply tree formatting, using leaf-to-root traversal and template round trips. All messages are synthetic."""

import random
import re
from statistics import mean

import pytest

from barflow.llm import chat, queries
from barflow.session import SERIES_ROWS
from tests.helpers import rows, settings, table
from tests.llm.helpers import uses_python_udf, add_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def decode_formatted_chats(formatted_df):
    """Return the parsed turns and the texts covered by the loss mask, keyed by conversation ID and rank."""
    columns = (
        "conv_id",
        "rank",
        chat.parse_turns("formatted"),
        chat.extract_loss_texts("formatted", "loss_spans"),
    )
    parsed_rows = formatted_df.select(*columns).collect()
    return {
        (conv_id, rank): (list(map(tuple, turns)), loss_texts)
        for conv_id, rank, turns, loss_texts in parsed_rows
    }


@pytest.mark.parametrize(
    "largest_whole_tree", [100, 20], ids=["whole trees", "large trees spread"]
)
def test_top_branches_of_random_trees_match_reference_traversal(
    spark, largest_whole_tree
):
    rng, messages, expected = random.Random(1), [], {}
    for conv_id in range(20):
        size = rng.randint(1, 40)
        parents = [None] + [rng.randrange(max(0, n - 3), n) for n in range(1, size)]
        turns = [
            (rng.choice(["user", "assistant"]), f"message {n}") for n in range(size)
        ]
        scores = [rng.randint(0, 2) for _ in range(size)]
        messages += [
            (conv_id, n, parents[n], *turns[n], scores[n]) for n in range(size)
        ]

        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[n] for n in path), -len(path), path[-1])
        )
        for rank, path in enumerate(paths[:2], 1):
            path_turns = [turns[n] for n in path]
            expected[conv_id, rank] = path_turns, [
                text for role, text in path_turns if role == "assistant"
            ]

    with settings(spark, {SERIES_ROWS.key: largest_whole_tree}):
        formatted_df = chat.format_reply_trees(
            add_conflicting_columns(table(spark, MESSAGES_SCHEMA, messages), "rank"),
            branches=2,
        )
    assert decode_formatted_chats(formatted_df) == expected and not uses_python_udf(
        formatted_df
    )


def test_normal_sized_conversations_shuffle_text_once(
    spark, data_dir, as_if_huge, capsys
):
    queries.chat_transcripts(spark, data_dir).explain("formatted")
    normal_plan, _, large_tree_plan = capsys.readouterr().out.partition(
        "IsNull(conv_id)"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", normal_plan)
    assert (
        large_tree_plan
        and sum(
            "text#" in columns or "message#" in columns for columns in exchange_inputs
        )
        == 1
    )


def test_adversarial_texts_and_roles_round_trip_without_injecting_turns(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "é😀",
        "$1",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        c: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for c in range(300)
    }
    conversations[300] = [("assistant", "long " * 200_000)]
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [
            (c, n, *turn)
            for c in conversations
            for n, turn in enumerate(conversations[c])
        ],
    )
    assert decode_formatted_chats(
        chat.format_reply_trees(chat.turns_to_messages(turns_df))
    ) == {
        (c, 1): (
            conversations[c],
            [text for role, text in conversations[c] if role == "assistant"],
        )
        for c in conversations
    }


def test_null_and_duplicate_turns_are_kept_in_deterministic_order(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 0, None, None),
        *[(None, 5, "assistant", "é")] * 2,
    ]
    formatted_df = chat.format_reply_trees(
        chat.turns_to_messages(table(spark, TURNS_SCHEMA, turns))
    )
    assistant_turn = "<|im_start|>assistant\né<|im_end|>\n"
    expected_text = f"<|im_start|>\n<|im_end|>\n{assistant_turn}{assistant_turn}<|im_start|>user\nlast<|im_end|>\n"
    expected_spans = [{"start": 46, "length": 2}, {"start": 81, "length": 2}]
    assert rows(formatted_df, "conv_id", "n_turns", "formatted", "loss_spans") == [
        (None, 4, expected_text, expected_spans)
    ]


def test_treats_orphans_as_roots_drops_cycles_and_deduplicates_messages(spark):
    orphan_messages = [
        (1, 5, 99, "user", "a", None),
        (1, 6, 5, "user", "worse", 1),
        *[(1, 6, 5, "user", "b", 2)] * 2,
    ]
    cyclic_messages = [(2, 1, 2), (2, 2, 1), (2, 3, 2), (3, 1, 1)]
    formatted_df = chat.format_reply_trees(
        table(spark, MESSAGES_SCHEMA, orphan_messages + cyclic_messages), branches=5
    )
    assert decode_formatted_chats(formatted_df) == {
        (1, 1): ([("user", "a"), ("user", "b")], [])
    }


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_reply_trees(table(spark, MESSAGES_SCHEMA, [])).isEmpty()
