"""Chat formatting: convert an event log into chat-templated text with a loss mask.

The log has the columns ``conv_id``, ``turn``, ``seq``, ``event``, ``role`` and ``text``. Events
within a turn are applied in ``seq`` order: ``message`` starts a message, ``delta`` appends to it,
``edit`` and ``regenerate`` replace its text, and ``delete`` removes it.

To limit data skew, conversations are split into parts with a fixed number of turns, so a very
large conversation is spread over many tasks. A typical conversation fits in a single part.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.expressions import (
    bind,
    extract_span_texts,
    null_to_empty,
    prefix_scan,
)

EVENT_TYPES = MESSAGE, DELTA, EDIT, REGENERATE, DELETE = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
ASSISTANT = "assistant"
TURNS_PER_PART = 256

# Turn template: <|role|>, a newline, the text, </s> and a newline.
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# Delimiters used by this and other common chat templates, escaped to prevent injection.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
# Escape sequences for the first character of a control string or of one of these entities.
ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "|": "&#124;"}


def escape(text: Column) -> Column:
    """Escape control strings and entities. Text that contains neither is unchanged."""
    for char, entity in ENTITIES.items():
        tokens = [
            token
            for token in (*CONTROL_STRINGS, *ENTITIES.values())
            if token[0] == char
        ]
        suffix_pattern = "|".join(re.escape(token[1:]) for token in tokens)
        text = F.regexp_replace(text, f"{re.escape(char)}(?={suffix_pattern})", entity)
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for char, entity in reversed(ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert a table of completed turns to an event log with one ``message`` event per row."""
    return turns.withColumns({"seq": F.lit(None).cast("long"), "event": F.lit(MESSAGE)})


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part)


def find_multipart_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation whose events span more than one part."""
    parts = events.select("conv_id", _part_index(turns_per_part)).distinct()
    return parts.groupBy("conv_id").count().filter(F.col("count") > 1).select("conv_id")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output has ``conv_id``, ``part``, ``turn``, ``place`` (position within the turn), ``role``
    and ``text``.

    Redelivered events are deduplicated by ``seq`` within each turn. Events with a null ``seq`` are
    all kept and sort first, by role and text, so a duplicate row in a table of turns produces an
    extra message. A null event type defaults to ``message``, and unknown types are ignored. Null
    text is treated as empty. A message takes the first non-null role among its events, or an empty
    string if there is none. A null turn or conversation ID is a regular key that sorts first.
    """
    valid_events = (
        events.select(
            "conv_id",
            _part_index(turns_per_part).alias("part"),
            "turn",
            "seq",
            F.coalesce("event", F.lit(MESSAGE)).alias("event"),
            "role",
            null_to_empty("text").alias("text"),
        )
        .filter(F.col("event").isin(*EVENT_TYPES))
        .repartition("conv_id", "part")
    )
    turn_keys = ["conv_id", "part", "turn"]
    event = F.col("event")
    turn_window = Window.partitionBy(*turn_keys).orderBy("seq", "role", "text", "event")
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new = F.coalesce(F.col("seq") != F.lag("seq").over(turn_window), F.lit(True))
    versioned_events = (
        valid_events.withColumn("is_new", is_new)
        .filter("is_new")
        .withColumns(
            {
                "step": F.count("*").over(running_window),
                "place": F.count_if(event == MESSAGE).over(running_window),
                "version": F.count_if(event != DELTA).over(running_window),
            }
        )
    )
    message_window = Window.partitionBy(*turn_keys, "place")
    first_role = F.min_by(
        "role", F.when(F.col("role").isNotNull(), F.col("step"))
    ).over(message_window)
    text_chunks = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    return (
        versioned_events.withColumns(
            {
                "role": null_to_empty(first_role),
                "last": F.max("version").over(message_window),
            }
        )
        .filter(F.col("version") == F.col("last"))
        .groupBy(*turn_keys, "place", "role")
        .agg(
            F.array_join(text_chunks, "").alias("text"),
            F.bool_or(event == DELETE).alias("is_gone"),
        )
        .filter(~F.col("is_gone"))
        .drop("is_gone")
    )


def render_messages(messages: DataFrame, loss_on_turn_end: bool = False) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` with its ``formatted`` text and ``loss_spans``.

    Spans are end-exclusive code point ranges that cover the assistant's messages. With
    ``loss_on_turn_end``, they also cover the end-of-turn marker. Concatenating a conversation's
    parts in order gives its full text.
    """
    header = F.concat(F.lit(ROLE_OPEN), escape(F.col("role")), F.lit(ROLE_CLOSE))
    rendered_turn = F.struct(
        "turn",
        "place",
        header.alias("head"),
        F.concat(escape(F.col("text")), F.lit(TURN_END)).alias("body"),
        (F.col("role") == ASSISTANT).alias("is_learned"),
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.collect_list(rendered_turn).alias("turns")
    )
    excluded_suffix_len = 1 if loss_on_turn_end else len(TURN_END)

    def assemble_part(turns: Column) -> Column:
        def build_loss_span(end: Column, index: Column) -> Column:
            start = end - F.length(turns[index]["body"])
            span = F.struct(
                start.alias("start"), (end - excluded_suffix_len).alias("end")
            )
            return F.when(turns[index]["is_learned"], span)

        texts = F.transform(turns, lambda turn: F.concat(turn["head"], turn["body"]))
        end_offsets = prefix_scan(F.transform(texts, lambda text: F.length(text)))
        return F.struct(
            F.array_join(texts, "").alias("formatted"),
            F.array_compact(F.transform(end_offsets, build_loss_span)).alias(
                "loss_spans"
            ),
        )

    return parts.select(
        "conv_id", "part", F.inline(F.array(bind(F.sort_array("turns"), assemble_part)))
    )


def format_conversations(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    loss_on_turn_end: bool = False,
) -> DataFrame:
    """Apply :func:`replay_events` and then :func:`render_messages`, using a single shuffle.

    Text is never truncated, extra columns are ignored, and an empty log returns no rows.
    """
    return render_messages(replay_events(events, turns_per_part), loss_on_turn_end)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``text`` of each turn."""
    pattern = f"(?s){re.escape(ROLE_OPEN)}(.*?){re.escape(ROLE_CLOSE)}(.*?){re.escape(TURN_END)}"
    return F.zip_with(
        F.regexp_extract_all(formatted, F.lit(pattern), 1),
        F.regexp_extract_all(formatted, F.lit(pattern), 2),
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(extract_span_texts(formatted, loss_spans), unescape)
