"""Tests for quote linking and reply ordering. All chat turns are synthetic."""

import random

from tallyhouse.llm.quotes import format_chatml, link_quotes
from tallyhouse.llm.reply_trees import order_depth_first
from tallyhouse.runtime.session import create_small_df
from tests.llm.samples import (
    sort_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


def create_messages_df(spark, rows):
    return with_clashing_columns(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def test_links_and_strips_quotes_and_orders_replies(spark):
    texts = [
        "Which database should we use? It must scale.\nbudget is small",
        "Try the first one. It is cheap.",
        "On Monday, Ann wrote:\r\n> WHICH database\r\n> should we use?!\r\n\r\nNone at all.",
        "Spend more then.",
        "> Ann wrote:\n> > It must scale.\n> It is cheap.\nIs it?\n>Try the first one.\nI did.\n",
        ">> budget is small\n> Spend more then.\nWe cannot.",
        "> Said elsewhere.\nWho said that?",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 0, "user", "Said elsewhere.")
    ]

    linked_df = link_quotes(create_messages_df(spark, rows)).filter("conv_id = 1")

    assert collect_sorted(
        linked_df,
        "position",
        "turn",
        "text",
        "reply_to",
        "depth",
        "linked_by",
        "quote_levels",
    ) == [
        (0, 0, texts[0], None, 0, None, 0),
        (1, 1, texts[1], 0, 1, "nested_quote", 0),
        (2, 4, "Is it?\nI did.", 1, 2, "quote", 2),
        (3, 2, "None at all.", 0, 1, "quote", 1),
        (4, 3, texts[3], 0, 1, "nested_quote", 0),
        (5, 5, "We cannot.", 4, 2, "quote", 2),
        (6, 6, "Who said that?", 5, 3, "sequence", 1),
    ]


def test_link_quotes_orders_edge_case_rows_deterministically(spark):
    long_text = random_text(1, 40_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, 0, None, None),
        (1, 1, "assistant", "a > b"),
        (1, 2, "user", ">" * 5000 + long_text),
        (None, 0, "user", "> only a quote"),
        (None, 1, "user", ""),
    ]

    linked_df = link_quotes(create_messages_df(spark, rows))

    assert collect_sorted(linked_df, "conv_id", "position", "text", "reply_to") == [
        (1, 0, "", None),
        (1, 1, long_text, 0),
        (1, 2, "a > b", 1),
        (1, 3, "", 1),
        (1, 4, "last", 3),
        (None, 0, "", None),
        (None, 1, "", 0),
    ]
    assert (
        linked_df.filter("role IS NULL").select(format_chatml()).first()[0]
        == "<|im_start|>user\n<|im_end|>\n"
    )


def test_link_quotes_handles_empty_input(spark):
    assert link_quotes(create_messages_df(spark, [])).collect() == []


def test_reply_order_matches_depth_first_traversal(spark, many_partitions):
    rng = random.Random(0)
    tree_shapes = {
        "chain": lambda n: n - 1,
        "star": lambda n: 1,
        "random": lambda n: rng.randrange(1, n),
    }
    paths = {(thread, 1): (1,) for thread in tree_shapes}
    for thread, get_parent in tree_shapes.items():
        for message in range(2, 70):
            paths[thread, message] = (*paths[thread, get_parent(message)], message)
    rows = [
        (thread, message, path[-2] if message > 1 else None)
        for (thread, message), path in paths.items()
    ]
    expected = [
        (
            thread,
            message,
            sum(
                other_path < path
                for (other_thread, _), other_path in paths.items()
                if other_thread == thread
            ),
            len(path) - 1,
        )
        for (thread, message), path in paths.items()
    ]

    result_df = order_depth_first(
        create_small_df(spark, rows, "thread string, message long, parent long")
    )

    assert collect_sorted(
        result_df, "thread", "message", "position", "depth"
    ) == sort_rows(expected)
