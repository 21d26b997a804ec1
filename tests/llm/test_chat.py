"""Tests for building training examples from synthetic conversations and parsing the turns back."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from farehouse.llm.chat import (
    ESCAPE,
    ChatTemplate,
    explode_examples,
    expand_conversations,
    rebalance_by_length,
    extract_target_text,
    render_conversations,
)
from farehouse.llm.queries import compute_chat_digests, read_table
from farehouse.operators.frames import create_local_df
from farehouse.session import setting
from tests.building import values
from tests.comparing import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns
from tests.test_physical_plans import get_query_plan, collect_shuffle_sizes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIALOGUE = [
    ("system", "Be"),
    ("user", "Hi"),
    ("assistant", "Y😀"),
    ("assistant", "Z"),
    ("user", "Bye"),
]


def test_creates_one_example_per_reply_with_preceding_turns(spark):
    rows = [(1, n, *turn) for n, turn in enumerate(DIALOGUE)][::-1] + [
        (2, 0, "user", "Anyone?")
    ]
    turns = with_colliding_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    first_example = "<s>system\nBe</s><s>user\nHi</s><s>assistant\nY😀</s>"
    examples = expand_conversations(turns).withColumn("trained", extract_target_text())
    assert values(examples, "n_turns", "text", "loss_start", "trained") == [
        (3, first_example, first_example.index("Y"), "Y😀"),
        (
            4,
            f"{first_example}<s>assistant\nZ</s>",
            len(f"{first_example}<s>assistant\n"),
            "Z",
        ),
    ]
    full_conversations = expand_conversations(turns, keep_unanswered=True).filter(
        "is_last"
    )
    assert values(full_conversations, "conv_id", "n_turns", "loss_length") == [
        (1, 5, 0),
        (2, 1, 0),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>", ())]
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = Random(0)
    fragments = [
        template.start,
        template.end,
        "\n",
        *f"[INST] {ESCAPE} {ESCAPE}1; 0; < /s> a".split(),
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (n // 4, n, make_adversarial_text(), make_adversarial_text())
        for n in range(800)
    ]
    examples = expand_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA), template, keep_unanswered=True
    )
    examples = examples.withColumn("turns", template.read_turns(col("text")))
    parsed = values(examples, "conv_id", "turns", "text")
    assert [tuple(turn) for _, turns, _ in parsed for turn in turns] == [
        row[2:] for row in rows
    ]
    for *_, text in parsed:
        assert text.count(template.start) == text.count(template.end) == 4
        assert not any(token in text for token in template.reserved)


def test_digests_match_input_for_edge_case_turns(spark):
    ordered_turns = [
        (0, None, "a"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
    ]
    ordered_turns += [
        (n + 1, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    ordered_turns += [(None, "user", "z")]
    turns = create_local_df(
        spark, [(None, *turn) for turn in reversed(ordered_turns)], TURNS_SCHEMA
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    target_text = "".join(text or "" for text in EDGE_CASE_TEXTS)
    assert compute_chat_digests(turns).first()[:5] == (
        None,
        len(ordered_turns),
        sha256(transcript.encode()).hexdigest(),
        len(target_text),
        sha256(target_text.encode()).hexdigest(),
    )


def test_empty_input_produces_no_examples(spark):
    assert (
        compute_chat_digests(create_local_df(spark, [], TURNS_SCHEMA)).collect() == []
    )


def test_long_conversation_is_expanded_across_partitions(spark):
    rows = [
        (min(n, 300) // 300, n, ("user", "assistant")[n % 2], f"turn {n}")
        for n in range(304)
    ]
    turns = create_local_df(spark, rows, TURNS_SCHEMA)
    rendered = render_conversations(
        turns, ChatTemplate(), "assistant", keep_unanswered=False
    )
    short_df, long_df = (
        explode_examples(df, ChatTemplate())
        for df in rebalance_by_length(rendered, 10_000)
    )
    assert (short_df.count(), long_df.count()) == (2, 150)
    assert long_df.select(spark_partition_id()).distinct().count() > 1
    assert_tables_equal(short_df.union(long_df), expand_conversations(turns))


def test_formatting_uses_no_python_udfs_and_shuffles_each_turn_once(
    spark, sample_folder
):
    turns = read_table(spark, sample_folder, "conversations")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        digests = compute_chat_digests(turns)
        assert (
            sum(num_rows for _, num_rows in collect_shuffle_sizes(digests))
            == turns.count()
        )
    assert "Python" not in get_query_plan(digests)


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(end="##")
