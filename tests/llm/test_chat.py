"""Test chat formatting with event replay and round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from curbside.llm import chat
from curbside.llm.queries import chat_digests

LOG_SCHEMA = "conv_id long, turn long, seq long, event string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    *chat.ENTITIES.values(),
    *"<>|&[]\n😀\ufeff",
    "/s>",
    "amp;",
    "hi ",
]


def parse_conversations(parts) -> tuple[dict, dict]:
    """Return the parsed turns and the loss-span texts, each keyed by conversation ID."""
    turns = defaultdict(list)
    loss_texts = defaultdict(list)
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    columns = [
        "conv_id",
        chat.parse_turns(formatted),
        chat.extract_loss_texts(formatted, spans),
    ]
    for conv_id, part_turns, texts in parts.orderBy("part").select(*columns).collect():
        turns[conv_id] += map(tuple, part_turns)
        loss_texts[conv_id] += texts
    return turns, loss_texts


def test_merges_events_into_final_messages(spark):
    events = [
        (1, 0, 1, "message", "user", "Hi"),
        (1, 1, 2, "message", "assistant", "He"),
        (1, 1, 3, "delta", None, "llo"),
        (1, 0, 4, "edit", None, "Hi </s>"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 7, "delta", None, "day"),
        (1, 1, 6, "delta", None, "Good "),
        (1, 1, 6, "delta", None, "Good "),
        (1, 2, 8, "message", "user", "oops"),
        (1, 2, 9, "delete", None, None),
        (1, 1, 10, "thumbs_up", None, "!"),
    ]
    events_df = spark.createDataFrame(events, LOG_SCHEMA)
    formatted_df = chat.format_conversations(events_df)
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    text = "<|user|>\nHi &lt;/s></s>\n<|assistant|>\nGood day</s>\n"
    assert formatted_df.collect() == [(1, 0, text, [(38, 46)])]
    assert chat.format_conversations(
        events_df, loss_on_turn_end=True
    ).first().loss_spans == [(38, 50)]


def test_out_of_order_events_match_sequential_replay(spark):
    rng, events, state = random.Random(2), [], {}
    for seq in range(4000):
        key = (rng.choice([0, rng.randrange(40)]), rng.randrange(30))
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5)))
        if key not in state:
            random_role = "".join(rng.choices(TEXT_FRAGMENTS, k=2))
            role = rng.choice(["user", "assistant", "assistant", random_role])
            event, state[key] = "message", (role, text)
        else:
            event, role = rng.choice(["delta"] * 4 + ["edit", "regenerate"]), None
            state[key] = (state[key][0], state[key][1] * (event == "delta") + text)
        events += [(*key, seq, event, role, text)] * rng.choice([1, 1, 2])
    rng.shuffle(events)
    parts = chat.format_conversations(
        spark.createDataFrame(events, LOG_SCHEMA), turns_per_part=7
    )
    turns, loss_texts = parse_conversations(parts)
    assert parts.filter("conv_id = 0").count() == 5
    for conv_id in {conv_id for conv_id, _ in state}:
        expected = [state[key] for key in sorted(state) if key[0] == conv_id]
        assert turns[conv_id] == expected
        assert loss_texts[conv_id] == [
            text for role, text in expected if role == "assistant"
        ]


def test_digests_are_the_same_for_whole_and_split_conversations(spark):
    rng, rows, expected = random.Random(23), [], {}
    for conv_id, size in {1: 1, 2: 4, 3: 5, 4: 30, None: 9}.items():
        turns = [
            (("user", "assistant")[n % 2], rng.choice(TEXT_FRAGMENTS) * n)
            for n in range(size)
        ]
        rows += [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected[conv_id] = (size, turns_hash, len(loss_text), loss_hash)
    events_df = chat.turns_to_events(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA)
    ).withColumn("split_id", F.lit(1))
    assert {
        row.conv_id for row in chat.find_multipart_conversations(events_df, 4).collect()
    } == {3, 4, None}
    digests = chat_digests(events_df, turns_per_part=4).collect()
    assert (
        len(digests) == len(expected)
        and {row[0]: row[1:5] for row in digests} == expected
    )
    assert chat_digests(events_df.limit(0)).isEmpty()


def test_escaped_text_contains_no_control_strings(spark):
    rng = random.Random(3)
    texts = [("".join(rng.choices(TEXT_FRAGMENTS, k=6)),) for _ in range(2000)] + [
        ("a < b && [c]",)
    ]
    escaped = chat.escape(F.col("text"))
    df = spark.createDataFrame(texts, "text string")
    rows = df.select("text", escaped, chat.unescape(escaped)).collect()
    assert all(text == unescaped for text, _, unescaped in rows)
    assert not any(marker in row[1] for row in rows for marker in chat.CONTROL_STRINGS)
    assert rows[-1][1] == "a < b && [c]"


def test_handles_edge_case_turns_column_name_collisions_and_empty_input(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
    ]
    rows += [(1, -3, "tool", ""), (None, 2**62, "assistant", long_text)]
    colliding_cols = dict.fromkeys(
        ["part", "place", "step", "event", "seq", "formatted"], F.lit("x")
    )
    df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(colliding_cols)
    turns, loss_texts = parse_conversations(
        chat.format_conversations(chat.turns_to_events(df))
    )
    assert turns[1] == [
        ("", ""),
        ("tool", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
    ]
    assert loss_texts == {1: [], None: [long_text]}
    assert (
        chat.format_conversations(chat.turns_to_events(df.filter("turn = 9"))).collect()
        == []
    )
