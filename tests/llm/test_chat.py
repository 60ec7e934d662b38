"""Test that chat formatting is exact and reversible. All turns defined here are synthetic."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.made_up import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan
from themeloom.llm import jobs
from themeloom.llm.chat import format_conversations, loss_text, parse_turns
from themeloom.llm.tables import SCHEMAS, read_table

SCHEMA = SCHEMAS["conversations"]
MARKERS = ["<|end|>\n", "<|more|>", "<|turn|>", "<|text|>", "</s>", "[INST]"]
TEXT_FRAGMENTS = [*MARKERS, *"<|\\[/s>\né😀$", "INST]"]


def group_turns_by_conversation(rows):
    """Map each conversation id to its (role, text) pairs in turn order."""
    sorted_rows = sorted(
        (str(id_), id_, turn is None, turn or 0, role or "", text or "")
        for id_, turn, role, text in rows
    )
    return {
        id_: [row[4:] for row in group]
        for id_, group in groupby(sorted_rows, lambda row: row[1])
    }


def assistant_text(turns):
    return "".join(text for role, text in turns if role == "assistant")


def expected_digests(rows):
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript, target = "".join(
            f"{role}\n{text}\n" for role, text in turns
        ), assistant_text(turns)
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, target)
        ]
        yield conv_id, len(turns), hashes[0], len(target), hashes[1]


def test_turns_are_sorted_merged_and_escaped(spark):
    rows = [
        (1, 9, "assistant", "é"),
        (1, 2, "user", "</s>[INST] a<b"),
        (1, 5, "assistant", "Hi"),
    ]
    formatted_df = format_conversations(create_df(spark, rows, SCHEMA))
    expected = (
        "<|turn|>user<|text|><\\/s>[\\INST] a<b<|end|>\n"
        "<|turn|>assistant<|text|>Hi<|more|>é<|end|>\n"
    )
    spans = [
        (expected.index(text), expected.index(text) + len(text)) for text in ("Hi", "é")
    ]
    assert_rows_equal(formatted_df, [(1, 0, False, expected, spans)])
    assert "Python" not in physical_plan(formatted_df)


def test_adversarial_null_tied_and_duplicate_turns_round_trip(spark, any_model_size):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "<|text|>"]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(8))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    ids = [None, *range(60)]
    turn_numbers = [None, *range(-2, 9)]
    rows = [
        (rng.choice(ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:30]
    formatted_df = format_conversations(
        with_conflicting_columns(create_df(spark, rows, SCHEMA), "formatted")
    )
    text = col("formatted")
    spans = col("loss_spans")
    has_unescaped_marker = text.rlike(r"</?s>|\[/?INST\]")
    parsed_df = formatted_df.select(
        "conv_id", parse_turns(text), loss_text(text, spans), has_unescaped_marker
    )
    assert_rows_equal(
        parsed_df,
        [
            (id_, turns, assistant_text(turns), False)
            for id_, turns in group_turns_by_conversation(rows).items()
        ],
    )


def test_long_conversation_is_chunked_and_digest_covers_all_turns(spark):
    rows = [
        (None, 7 * n - 50, ("user", "assistant")[n % 3 > 0], f"t{n}")
        for n in range(3000)
    ]
    rows += [(None, None, "user", "last")] * 600 + [
        (2, 10**15, "user", "a"),
        (2, 0, "user", "b"),
    ]
    turns = create_df(spark, rows, SCHEMA)
    sizes = (
        format_conversations(turns)
        .select(F.size(parse_turns(col("formatted"))))
        .collect()
    )
    assert sorted(size for (size,) in sizes) == [2, 16, *[512] * 7]
    assert_rows_equal(
        jobs.conversation_digests(turns).drop("formatted_chars"), expected_digests(rows)
    )


def test_digests_match_reference_for_sample_and_empty_input(spark, sample):
    turns = read_table(spark, sample.dir, "conversations")
    expected = expected_digests(row.values() for row in sample.rows("conversations"))
    assert_rows_equal(
        jobs.conversation_digests(turns).drop("formatted_chars"), expected
    )
    assert_rows_equal(jobs.conversation_digests(create_df(spark, [], SCHEMA)), [])
