"""Test reply trees against a recursive traversal, and template round trips, on synthetic chats."""

from itertools import product
from random import Random

from pyspark.sql import functions as F

from kerbside.llm import chat
from kerbside.llm.chat import (
    format_conversations,
    format_log,
    extract_loss_texts,
    parse_turns,
)
from kerbside.operators import skew
from tests.llm.support import get_physical_plan, table, with_conflicting_columns
from tests.support import collect_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_chats(chats_df):
    formatted = F.col("formatted")
    parsed_columns = parse_turns(formatted), extract_loss_texts(
        formatted, F.col("loss_spans")
    )
    return collect_rows(chats_df.select("conv_id", "branch_rank", *parsed_columns))


def find_leaf_paths(path, messages):
    replies = [
        message for message in messages if message[2] == (path[-1][1] if path else None)
    ]
    return [
        leaf_path
        for reply in replies
        for leaf_path in find_leaf_paths([*path, reply], messages)
    ] or [path]


def test_formats_top_ranked_branches_per_conversation(spark):
    rng, rows, expected = Random(0), [], []
    for conv_id, num_messages in enumerate([1, 2, 3, 4, 5, 8, 9, 17, 40, 70]):
        messages = []
        for message_id in range(num_messages):
            parent_index = message_id - rng.choice([1, 1, 1, 2, 3])
            parent_id = None if parent_index < 0 else parent_index
            role = rng.choice(["user", "assistant"])
            score = float(rng.randrange(3))
            messages.append(
                (conv_id, message_id, parent_id, role, f"é{message_id}", score)
            )
        paths = find_leaf_paths([], messages)
        paths.sort(
            key=lambda path: (
                -sum(m[5] for m in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        for rank, path in enumerate(paths[:3], 1):
            assistant_texts = [
                message[4] for message in path if message[3] == "assistant"
            ]
            expected.append(
                (conv_id, rank, [message[3:5] for message in path], assistant_texts)
            )
        rows += messages

    chats_df = format_conversations(
        table(spark, rng.sample(rows, len(rows)), MESSAGES_SCHEMA), branches=3
    )

    assert collect_chats(chats_df) == expected
    assert "Python" not in get_physical_plan(chats_df)


def test_escapes_template_markers_in_text(spark):
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "<\\turn>",
        "<",
        "\\",
        "turn>",
        "$1",
        "🚍",
        "",
    ]
    fragments.append("\ufeff")
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    conversations = [
        [(text, text), ("assistant", text), ("assistant", text)] for text in texts
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]

    chats_df = format_log(table(spark, rows, TURNS_SCHEMA))

    assert collect_chats(chats_df) == [
        (conv_id, 1, conversations[conv_id], [text] * 2)
        for conv_id, text in enumerate(texts)
    ]


def test_handles_duplicate_orphaned_cyclic_and_null_messages(spark):
    long_text = "ö" * 2_000_000
    rows = [
        *[(1, 1, None, "user", "a < b", None)] * 2,
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "<text>", 2.0),
        (2, 5, 99, None, None, 0.0),
        (2, 6, 5, "assistant", long_text, 0.0),
        *((3, *edge, "user", "circle", 9.0) for edge in [(1, 2), (2, 1), (3, 2)]),
        (None, 1, None, "user", "lost", 0.0),
        (4, None, None, "user", "lost", 0.0),
    ]

    chats_df = format_conversations(
        with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA)), branches=5
    )

    assert collect_rows(chats_df, "conv_id", "n_turns", "formatted", "loss_spans") == [
        (
            1,
            2,
            "<turn>user<text>a < b</turn>\n<turn>assistant<text><\\text></turn>\n",
            [(50, 7)],
        ),
        (
            2,
            2,
            f"<turn><text></turn>\n<turn>assistant<text>{long_text}</turn>\n",
            [(41, len(long_text))],
        ),
    ]
    assert format_conversations(table(spark, [], MESSAGES_SCHEMA)).isEmpty()


def test_format_log_keeps_duplicate_tied_and_unnumbered_turns(spark):
    rows = [(1, None, "user", "d"), (1, 5, "user", "c"), (1, 5, "user", "b")]
    rows += [(1, 0, None, "a")] * 2
    rows += [(1, 0, "user", None), (None, 0, "user", "lost")]

    [(_, _, turns, _)] = collect_chats(
        format_log(with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)))
    )

    assert turns == [
        ("user", ""),
        ("", "a"),
        ("", "a"),
        *(("user", text) for text in "bcd"),
    ]
    assert format_log(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_format_log_orders_long_and_short_conversations_with_one_shuffle(spark):
    long_conversation = [
        ("assistant" if turn % 2 else "user", str(turn)) for turn in range(33)
    ]
    rows = [(2, 10 * turn, *message) for turn, message in enumerate(long_conversation)]
    rows += [(1, 7, "user", "before"), (3, -1, "user", "after")]

    chats_df = format_log(table(spark, rows[::-1], TURNS_SCHEMA))

    actual = [turns for _, _, turns, _ in collect_chats(chats_df)]
    assert actual == [[("user", "before")], long_conversation, [("user", "after")]]
    assert get_physical_plan(chats_df).partition("Union")[0].count("Exchange") == 1


def test_format_log_splits_hot_conversation_across_tasks(spark, monkeypatch):
    rng, captured_inputs = Random(1), {}
    roles = ["user", "assistant", None]
    texts = ["🚍" * 300, "<turn>", "", None, "x\n" * 90]
    turn_keys = [(0, rng.choice([None, 3, turn])) for turn in range(60)]
    turn_keys += [(conv_id, turn) for conv_id in range(1, 41) for turn in range(3)]
    rows = [(*key, rng.choice(roles), rng.choice(texts)) for key in turn_keys]
    monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(chat, "PIECE_TURNS", 4)
    for step in (chat._chained, chat._put_together):
        monkeypatch.setattr(
            chat,
            step.__name__,
            lambda df, func=step: func(captured_inputs.setdefault(func, df)),
        )

    actual = collect_chats(format_log(table(spark, rows, TURNS_SCHEMA)))

    rows.sort(key=lambda row: [(value is None, value) for value in row])
    conversations = [
        [(row[2] or "", row[3] or "") for row in rows if row[0] == n] for n in range(41)
    ]
    assistant_texts = [
        [text for role, text in turns if role == "assistant"] for turns in conversations
    ]
    assert actual == [(n, 1, conversations[n], assistant_texts[n]) for n in range(41)]
    window_input_df, chunks_df = captured_inputs.values()
    turns_per_task = chunks_df.groupBy(F.input_file_name()).sum("n_turns").collect()
    assert (
        window_input_df.filter("conv_id = 0").isEmpty()
        and max(num_turns for _, num_turns in turns_per_task) < 30
    )
