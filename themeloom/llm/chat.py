r"""Format conversations for training and parse them back, using only Spark expressions.

    <|turn|>user<|text|>Hello<|more|>Anyone there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Consecutive turns with the same role are merged into one block, separated by `<|more|>`. Control
tokens in roles and texts are escaped with a backslash after the first character: `</s>` becomes
`<\/s>`, which in turn becomes `<\\/s>`. This prevents control token injection, is reversible, and
leaves ordinary text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from themeloom.llm.frames import sanitize_text
from themeloom.operators.joins import lookup_join
from themeloom.operators.ranking import rank_within_groups
from themeloom.runtime import materialize

TURN = "<|turn|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>\n"
# Matches the first character of <|, <s>, </s>, [INST] or [/INST], at any level of escaping.
CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"

LAYOUT_SCHEMA = (
    "struct<role string, length int, pieces array<string>, "
    "loss_spans array<struct<start int, end int>>>"
)


def escape(text: Column) -> Column:
    """Escape all control tokens in `text`."""
    return regexp_replace(text, CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return regexp_replace(text, CONTROL_TOKEN_PATTERN + r"\\", "$1")


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = 512
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) as (conv_id, part, is_cut, formatted, loss_spans).

    `loss_spans` marks each text from `loss_role` as an end-exclusive code point range. Each
    conversation becomes one row with part 0. Those longer than `turns_per_part` are flagged
    `is_cut` and split into parts of that many consecutive turns, so no task collects one in full.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    sortable_turn = struct(
        isnull("turn").alias("is_last"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"), sortable_turn.alias("turn")
    )
    parts = (
        _with_parts(keyed_turns, turns_per_part)
        .groupBy("conversation.conv_id", "part", "is_cut")
        .agg(_render_turns(sort_array(collect_list("turn")), loss_role).alias("layout"))
    )
    formatted = concat(array_join("layout.pieces", ""), lit(END)).alias("formatted")
    return parts.select("conv_id", "part", "is_cut", formatted, "layout.loss_spans")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of (role, text) structs."""

    def parse_block(fields: Column) -> Column:
        role = unescape(substr(fields[0], lit(len(TURN) + 1))).alias("role")
        texts = split(fields[1], re.escape(MORE))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    blocks = array_remove(split(formatted, re.escape(END)), "")
    block_fields = transform(blocks, lambda block: split(block, re.escape(TEXT)))
    return flatten(transform(block_fields, parse_block))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `is_cut`. Counting reads only ids, and only long conversations are ranked."""
    unsplit_cols = {"part": lit(0).cast("long"), "is_cut": lit(False)}
    long_convs = materialize(
        turns.groupBy("conversation").count().where(col("count") > turns_per_part)
    )
    if long_convs.count() == 0:
        return turns.withColumns(unsplit_cols)
    with_counts = lookup_join(turns, long_convs, ["conversation"], "count")
    ranked = rank_within_groups(
        with_counts.dropna(subset="count"), ["conversation"], ["turn"], "place"
    )
    split_cols = {
        "part": floor((col("place") - 1) / turns_per_part),
        "is_cut": lit(True),
    }
    unsplit_turns = with_counts.where(isnull("count"))
    return unsplit_turns.withColumns(unsplit_cols).unionByName(
        ranked.withColumns(split_cols).drop("place")
    )


def _render_turns(turns: Column, loss_role: str) -> Column:
    """Render sorted turns as text pieces and loss spans, merging consecutive same-role turns."""

    def append_turn(acc: Column, turn: Column) -> Column:
        header = concat(lit(TURN), escape(turn["role"]), lit(TEXT))
        prefix = (
            when(acc["role"].isNull(), header)
            .when(acc["role"] == turn["role"], MORE)
            .otherwise(concat(lit(END), header))
        )
        start = acc["length"] + length(prefix)
        end = start + length(turn["text"])
        spans = acc["loss_spans"]
        extended_spans = concat(
            spans, array(struct(start.alias("start"), end.alias("end")))
        )
        pieces = concat(acc["pieces"], array(prefix, turn["text"]))
        spans = when(turn["role"] == loss_role, extended_spans).otherwise(spans)
        return struct(turn["role"], end, pieces, spans).cast(LAYOUT_SCHEMA)

    escaped = transform(
        turns, lambda turn: turn.withField("text", escape(turn["text"]))
    )
    initial = struct(lit(None), lit(0), array(), array()).cast(LAYOUT_SCHEMA)
    return aggregate(escaped, initial, append_turn)
