"""Chat formatting by perspective rotation: one training dialogue for each participant of a conversation.

The participant is rendered as the assistant and everyone else as a named user. The loss mask covers only
the participant's messages. The output format is ChatML::

    <|im_start|>user name=ada
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    crc32,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lakesmelt.llm.expressions import column, let, prefix_scan
from lakesmelt.operators.skew import lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    *,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    narrators: Sequence[str] = ("system", "tool"),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render every conversation once for each of its participants.

    Returns the conversation column, ``perspective`` (the participant), ``first_turn``, ``tie_slice``,
    ``n_turns``, ``text`` and ``loss_spans``: the end-exclusive code point range of each of the participant's
    messages, including its end marker. Speakers in ``narrators`` keep their own role and get no perspective.

    To bound task memory on long conversations, each row holds one block of ``turns_per_part`` turn
    numbers, and blocks that are oversized because of ties are split further. Concatenating a perspective's
    rows, ordered by ``first_turn`` (nulls last) and ``tie_slice``, gives the full dialogue.

    Null speakers become ``unknown``, null texts become empty, null turns sort last, and null conversation
    ids form one conversation. Duplicate rows count as one message. Ties on turn number are broken by the
    CRC-32 of speaker and text. Turn markers in names and texts are escaped with spaces so that they cannot
    start a turn. Conversations with only narrators produce no rows. Other columns are ignored.
    """
    messages_df = turns.select(
        struct(column(conversation_col).alias("id")).alias("conversation"),
        column(turn_col).cast("long").alias("turn"),
        coalesce(column(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce(column(text_col).cast("string"), lit("")).alias("text"),
    )
    speakers_df = messages_df.select(
        "conversation", col("speaker").alias("perspective")
    )
    participants_df = speakers_df.filter(
        ~col("perspective").isin(*narrators)
    ).distinct()
    assigned_df = _assign_parts(messages_df, turns_per_part)
    message = struct(
        isnull("turn").alias("unnumbered"), "turn", "tie", "speaker", "text"
    )
    sorted_messages = sort_array(collect_set(message)).alias("messages")
    parts_df = assigned_df.groupBy("part").agg(
        F.min("turn").alias("first_turn"), sorted_messages
    )
    # Join only the part keys on conversation. Message texts are shuffled once and stay partitioned by part.
    perspectives_df = parts_df.join(
        assigned_df.select("conversation", "part")
        .distinct()
        .join(participants_df, "conversation"),
        "part",
    )

    rendered_turns = transform(
        "messages", lambda message: _render_turn(message, col("perspective"), narrators)
    )
    return perspectives_df.withColumn("rendered", rendered_turns).select(
        col("conversation.id").alias(conversation_col),
        "perspective",
        "first_turn",
        "part.tie_slice",
        size("rendered").alias("n_turns"),
        array_join(col("rendered.text"), "").alias("text"),
        _loss_spans(col("rendered")).alias("loss_spans"),
    )


def _assign_parts(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each message's conversation ``part`` key, and ``tie``, a tiebreaker for messages with the same turn."""
    block = struct(
        "conversation", (col("turn") - pmod("turn", lit(turns_per_part))).alias("start")
    )
    keyed_df = messages_df.withColumns(
        {"block": block, "tie": crc32(concat("speaker", "text"))}
    )
    n_slices = ceil(
        count_distinct(xxhash64("turn", "speaker", "text")) / turns_per_part
    ).alias("slices")
    oversized_blocks_df = keyed_df.groupBy("block").agg(n_slices).filter("slices > 1")
    part = struct(
        "block",
        when(isnotnull("slices"), col("turn")).alias("turn"),
        coalesce(shiftright(col("tie") * col("slices"), 32), lit(0)).alias("tie_slice"),
    )
    return lookup_join(
        keyed_df, oversized_blocks_df, ["block"], "tie", "left"
    ).withColumn("part", part)


def _render_turn(
    message: Column, perspective: Column, narrators: Sequence[str]
) -> Column:
    """Return a turn's ChatML text and the start offset of its loss span, which is null for other speakers."""
    speaker = message["speaker"]
    name = regexp_replace(_escape_special_tokens(speaker), r"\s+", "_")
    role = (
        when(speaker == perspective, lit("assistant"))
        .when(speaker.isin(*narrators), speaker)
        .otherwise(concat(lit("user name="), name))
    )
    header = concat(lit(TURN_START), role, lit("\n"))
    return struct(
        concat(
            header, _escape_special_tokens(message["text"]), lit(f"{TURN_END}\n")
        ).alias("text"),
        when(speaker == perspective, length(header)).alias("loss_from"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _loss_spans(rendered_turns: Column) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        return struct(
            (end - length(turn["text"]) + turn["loss_from"]).alias("start"),
            (end - 1).alias("end"),
        )

    def build_spans(turns: Column) -> Column:
        ends = prefix_scan(
            transform(turns, lambda turn: length(turn["text"])), operator.add
        )
        return F.filter(
            zip_with(turns, ends, build_span), lambda span: span["start"].isNotNull()
        )

    return let(rendered_turns, build_spans)
