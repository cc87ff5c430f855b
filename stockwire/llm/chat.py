"""Rendering a dialogue once from the perspective of each participant, with built-in functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    isnull,
    lit,
    nullif,
    nvl,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from stockwire.llm.documents import sanitize_text
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.numbering import get_block_number
from stockwire.operators.running import SkewAwareWindow
from stockwire.operators.staging import stage

SYSTEM = "system"
ASSISTANT = "assistant"
USER = "user"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opening`, a header, a line break, its text, `closing` and a line break."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Text with a space put into each marker, so that nobody can forge another's turn."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 512,
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `speaker`, `text`) as one example per participant.

    Everybody but `system` is a participant. In the example of one, that `perspective`, their own
    turns are the assistant's and the others' are those of named users. A conversation of more than
    `segment_turns` turns continues in further rows, numbered by `segment` from 1. These are pieces
    of one example, not examples of their own: concatenate their texts, and add each one's `offset`
    in the whole text to its spans.

    Returns these with `n_turns`, the rendered `text`, and its `loss_mask`: the spans from `start`
    to `end` (code points from 0, exclusive) of the perspective's texts and closing markers.

    Turns are ordered by `turn` with nulls last, then by speaker and text. Rows that are equal in
    all four columns are one turn. A null text is empty, a blank speaker is `unknown`, and rows
    without `conv_id` form one conversation. One without participants has a null perspective and no
    spans. No rows give no rows.
    """
    name = nullif(regexp_replace(sanitize_text(speaker), r"^\s+$", ""), lit(""))
    said = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        nvl(name, lit(UNKNOWN)).alias("speaker"),
        template.defused(sanitize_text()).alias("text"),
    )
    turns = turns.select(struct("conv_id").alias("conversation"), said.alias("said"))
    sizes = turns.groupBy("conversation").count()
    long = broadcast_if_small(stage(sizes.where(col("count") > segment_turns)))
    views = _build_examples(
        _build_conversation_views(turns.join(long, "conversation", "anti")), template
    )
    views = views.withColumn("offset", lit(0).cast("long"))
    if not long.isEmpty():
        in_segments = _build_segment_views(
            turns.join(long, "conversation", "semi"), segment_turns
        )
        views = views.unionByName(
            _with_offsets(stage(_build_examples(in_segments, template)))
        )
    return views


def _build_examples(views: DataFrame, template: ChatTemplate) -> DataFrame:
    rendered = transform("turns", lambda turn: _render_turn(turn, template))
    return views.withColumn("turns", rendered).select(
        "conversation.conv_id",
        "perspective",
        "segment",
        F.size("turns").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        _build_loss_mask(col("turns")).alias("loss_mask"),
    )


def _with_offsets(segments: DataFrame) -> DataFrame:
    """Add the length of all earlier segments. Only lengths meet in one task, never texts."""
    segments = segments.withColumn("example", struct("conv_id", "perspective"))
    so_far = F.sum("length").over(Window.partitionBy("example").orderBy("segment"))
    lengths = segments.select("example", "segment", F.length("text").alias("length"))
    offsets = lengths.select(
        "example", "segment", (so_far - col("length")).alias("offset")
    )
    return segments.join(offsets, ["example", "segment"]).drop("example")


def _build_conversation_views(turns: DataFrame) -> DataFrame:
    """Each conversation's `turns` once per `perspective`, in one shuffle."""
    participants = array_except("turns.speaker", lit([SYSTEM]))
    return (
        turns.groupBy("conversation")
        .agg(sort_array(collect_set("said")).alias("turns"))
        .select(
            "*",
            lit(1).alias("segment"),
            explode_outer(participants).alias("perspective"),
        )
    )


def _build_segment_views(turns: DataFrame, size: int) -> DataFrame:
    """Like `_whole_views` for conversations of any length, which no task has to hold."""
    in_order = SkewAwareWindow(["conversation"], ["said"])
    turns = in_order.slice(turns.distinct())
    segments = (
        in_order.running(turns, place=(F.sum, lit(1)))
        .groupBy(
            "conversation", get_block_number("place", size).cast("int").alias("segment")
        )
        .agg(sort_array(collect_list("said")).alias("turns"))
    )
    speakers = turns.select(
        "conversation", col("said.speaker").alias("perspective")
    ).distinct()
    return segments.join(
        speakers.where(col("perspective") != SYSTEM), "conversation", "left"
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """A turn's `text` as it is shown, and how much before its last line break is `learned`."""
    is_own = turn["speaker"] == col("perspective")
    name = template.defused(regexp_replace(turn["speaker"], r"\s", "_"))
    header = (
        when(turn["speaker"] == SYSTEM, SYSTEM)
        .when(is_own, ASSISTANT)
        .otherwise(concat(lit(f"{USER} name="), name))
    )
    body = concat(turn["text"], lit(template.closing))
    text = concat(lit(template.opening), header, lit("\n"), body, lit("\n"))
    return struct(text.alias("text"), when(is_own, F.length(body)).alias("learned"))


def _build_loss_mask(rendered: Column) -> Column:
    def advance(so_far: Column, turn: Column) -> Column:
        length = so_far["length"] + F.length(turn["text"])
        spans = so_far["spans"]
        span = struct(
            (length - 1 - turn["learned"]).alias("start"), (length - 1).alias("end")
        )
        spans = when(turn["learned"].isNull(), spans).otherwise(
            array_append(spans, span)
        )
        return struct(length.alias("length"), spans.alias("spans"))

    nothing = array().cast("array<struct<start: int, end: int>>")
    start = struct(lit(0).alias("length"), nothing.alias("spans"))
    return aggregate(rendered, start, advance)["spans"]
