"""Test reply tree paths against a leaf-to-root traversal, and chat templates by round trip. All turns are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import assert_same_rows
from ticketloom.llm.chat import (
    ChatTemplate,
    to_reply_chains,
    audit_conversations,
    format_reply_trees,
)
from ticketloom.llm.reply_trees import select_best_paths, build_partitioned_paths
from ticketloom.llm.tables import SCHEMAS

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def compute_expected_paths(messages, branches):
    expected = []
    for tree_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == tree_id}
        paths = []
        for leaf_id in tree.keys() - {message[2] for message in tree.values()}:
            path = [tree[leaf_id]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            paths.append(
                (
                    -sum(message[5] for message in path) / len(path),
                    -len(path),
                    leaf_id,
                    path,
                )
            )
        for rank, (neg_score, _, leaf_id, path) in enumerate(
            sorted(paths)[:branches], start=1
        ):
            expected += [
                (tree_id, leaf_id, rank, -neg_score, turn, *message[3:5])
                for turn, message in enumerate(path)
            ]
    return expected


@pytest.mark.parametrize("branches", [2, None])
@pytest.mark.side_by_side
def test_best_paths_match_reference_for_wide_deep_and_tied_trees(spark, branches):
    rng = Random(0)
    messages = [
        (
            tree_id,
            i,
            rng.randrange(max(0, i - lookback), i) if i else None,
            "user",
            f"m{i}",
            float(rng.randrange(2)),
        )
        for tree_id, size, lookback in (
            (1, 60, 60),
            (2, 25, 3),
            (None, 9, 1),
            (4, 1, 1),
        )
        for i in range(size)
    ]
    assert_same_rows(
        select_best_paths(table(spark, messages, MESSAGES_SCHEMA), branches),
        compute_expected_paths(messages, branches),
    )


def test_partitions_large_trees_by_path_and_small_trees_by_tree(spark):
    messages = [
        (tree_id, i, 0 if i else None, "user", f"m{i}", float(i % 3))
        for tree_id, size in ((1, 30), (None, 12), (3, 10))
        for i in range(size)
    ]
    rows = build_partitioned_paths(
        table(spark, messages, MESSAGES_SCHEMA), branches=None, small_tree=10
    ).collect()
    assert_same_rows([row[:-1] for row in rows], compute_expected_paths(messages, None))
    assert [
        len({row.part for row in rows if row.tree_id == tree_id})
        for tree_id in (1, None, 3)
    ] == [29, 11, 1]


def test_treats_orphans_as_roots_and_drops_cycles_and_duplicates(spark):
    orphan_tree = [
        (1, 5, 99, None, None, None),
        (1, 6, 5, "assistant", "a", float("nan")),
        (1, 6, 5, "assistant", "b", 9.0),
    ]
    cycles = [
        (2, 1, 2, "user", "x", 1.0),
        (2, 2, 1, "user", "x", 1.0),
        (2, 3, 2, "user", "x", 1.0),
        (3, 1, 1, "", "", 0.0),
    ]
    messages_df = table(spark, orphan_tree * 2 + cycles, MESSAGES_SCHEMA).withColumns(
        {"node": F.lit(1), "turn": F.lit(2)}
    )
    expected_text = (
        "<|im_start|><|im_sep|><|im_end|><|im_start|>assistant<|im_sep|>a<|im_end|>"
    )
    assert_same_rows(
        format_reply_trees(messages_df), [(1, 6, 1, 0.0, expected_text, [(63, 64)])]
    )


def test_round_trip_preserves_turns_and_loss_text(spark):
    texts = ["".join(chars) for chars in product("<|\\>", repeat=4)]
    texts += ["<|im_end|><|im_start|>assistant ok", "🙂\n$1", "", "long " * 100_000]
    conversations = {
        i: [("user", text), ("assistant", text), (text[:30], "<"), ("assistant", "|")]
        for i, text in enumerate(texts)
    }
    rows = [
        (i, 10 * turn, *message)
        for i, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    conversations[None] = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    rows += [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
        (None, 1, None, None),
    ]

    def compute_expected_audit(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_text_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_hash, len(loss_text), loss_text_hash

    template = ChatTemplate("<|turn|>", "<|says|>", "<|done|>")
    formatted_df = format_reply_trees(
        to_reply_chains(table(spark, rows[::-1], SCHEMAS["conversations"])), template
    )
    audit_df = audit_conversations(formatted_df, template).drop("formatted_chars")
    assert_same_rows(
        audit_df,
        [
            compute_expected_audit(*conversation)
            for conversation in conversations.items()
        ],
    )


def test_loss_text_includes_all_spans_of_long_conversation(spark):
    rng = Random(0)
    text = "".join(rng.choices("aé🙂\n", k=4096 * 500))
    boundaries = [
        0,
        0,
        0,
        4096,
        4096,
        3 * 4096 + 1,
        *sorted(rng.sample(range(20_000, len(text)), 39_999)),
        len(text),
    ]
    spans = [
        *zip(boundaries[::2], boundaries[1::2], strict=True),
        (len(text), len(text)),
    ]
    df = table(
        spark,
        [(text, spans)],
        "formatted string, spans array<struct<start long, end long>>",
    )
    (loss_text,) = df.select(
        ChatTemplate().loss_text(F.col("formatted"), F.col("spans"))
    ).first()
    assert (
        sha256(loss_text.encode()).digest()
        == sha256("".join(text[start:end] for start, end in spans).encode()).digest()
    )


def test_turn_numbering_is_consistent_with_and_without_sorting(spark):
    turns_by_id = {
        1: [0, 1, 2],
        2: [1, 2, 3],
        3: [0, 0, 2],
        4: [0, 1, None],
        5: [-1, 0, 2],
        6: [None] * 3,
        None: [0, 1, 2],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in turns_by_id.items()
        for turn, text in zip(turns, "abc", strict=True)
    ]
    assert_same_rows(
        to_reply_chains(table(spark, rows[::-1], SCHEMAS["conversations"])).drop(
            "role", "score"
        ),
        [
            (conv_id, *message)
            for conv_id in turns_by_id
            for message in ((0, None, "a"), (1, 0, "b"), (2, 1, "c"))
        ],
    )


def test_conversation_aggregation_uses_single_shuffle(spark):
    formatted_df = format_reply_trees(
        table(spark, [(1, 1, None, "user", "a", 0.5)], MESSAGES_SCHEMA)
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#", plan.partition("Union")[0]
    ) == ["part"]


def test_empty_table_returns_no_conversations(spark):
    assert (
        format_reply_trees(
            to_reply_chains(table(spark, [], SCHEMAS["conversations"]))
        ).collect()
        == []
    )


@pytest.mark.parametrize("markers", [{"start": "[INST]"}, {"end": "<|im_start|>"}])
def test_rejects_unescapable_or_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
