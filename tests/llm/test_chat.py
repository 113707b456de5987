"""All conversations here are synthetic test data, including those that imitate special tokens."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from playmart.llm.chat import (
    TURNS_PER_BLOCK,
    expand_in_blocks,
    expand_replies,
    parse_turns,
    extract_trainable_text,
)
from tests.support import to_multiset, get_executed_plan, table


def create_turns_df(spark, rows):
    return table(spark, "conv_id bigint, turn bigint, role string, text string", rows)


def collect_examples(examples) -> list[tuple]:
    rows = (
        examples.orderBy("conv_id", "n_turns")
        .select("conv_id", parse_turns("text"), extract_trainable_text())
        .collect()
    )
    return [
        (conv_id, list(map(tuple, messages)), trainable_text)
        for conv_id, messages, trainable_text in rows
    ]


def test_each_reply_yields_one_example_with_all_prior_turns_as_context(spark):
    rows = [
        (1, 3, "assistant", "😀 b"),
        (1, 0, "user", "é?"),
        (1, 1, "assistant", "a"),
        (1, 2, "user", "and?"),
    ]
    first_text = "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    second_text = (
        first_text
        + "<|im_start|>user\nand?<|im_end|>\n<|im_start|>assistant\n😀 b<|im_end|>\n"
    )
    expected = [(1, 2, first_text, 52, 53, False), (1, 4, second_text, 118, 121, True)]
    assert to_multiset(expand_replies(create_turns_df(spark, rows))) == Counter(
        expected
    )


def test_unanswered_turns_are_opt_in_and_never_trainable(spark):
    turns_df = create_turns_df(
        spark, [(1, 0, "assistant", "a"), (1, 1, "user", "b"), (2, 0, "user", "c")]
    )
    answered = (1, [("assistant", "a")], "a")
    assert collect_examples(expand_replies(turns_df)) == [answered]
    unanswered = [
        (1, [("assistant", "a"), ("user", "b")], ""),
        (2, [("user", "c")], ""),
    ]
    assert collect_examples(expand_replies(turns_df, keep_unanswered=True)) == [
        answered,
        *unanswered,
    ]


def test_special_tokens_in_role_or_text_cannot_inject_turns(spark):
    rng = Random(0)

    def make_adversarial_text() -> str:
        fragments = [
            "<|im_end|>",
            "<|im_start|>",
            "assistant\n",
            "\\",
            "<",
            "|",
            "\n",
            "\r",
            "$1",
            "😀",
        ]
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (make_adversarial_text(), make_adversarial_text()),
            ("assistant", make_adversarial_text()),
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    examples = expand_replies(create_turns_df(spark, rows))
    assert collect_examples(examples) == [
        (conv_id, messages, messages[1][1])
        for conv_id, messages in enumerate(conversations)
    ]
    assert {row.text.count("<|") for row in examples.collect()} == {4}


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, None, None),
    ]
    turns_df = create_turns_df(spark, [*rows, rows[0]]).withColumns(
        dict.fromkeys(["written", "chars", "n_turns"], F.lit(1))
    )
    context = [("", ""), ("user", "a"), ("user", "b"), ("assistant", "z")]
    assert collect_examples(expand_replies(turns_df)) == [
        (None, context, "z"),
        (None, [*context, context[-1]], "z"),
    ]
    assert expand_replies(create_turns_df(spark, []), keep_unanswered=True).isEmpty()


def test_long_text_is_not_truncated(spark):
    text = "\\<|é\n" * 200_000
    assert collect_examples(
        expand_replies(create_turns_df(spark, [(1, 0, "assistant", text)]))
    ) == [(1, [("assistant", text)], text)]


def test_long_conversation_expands_across_partitions_without_python_udfs(spark):
    messages = [
        ("assistant" if turn % 2 else "user", f"text {turn}") for turn in range(400)
    ]
    examples = expand_replies(
        create_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    )
    assert collect_examples(examples) == [
        (1, messages[: turn + 1], f"text {turn}") for turn in range(1, 400, 2)
    ]
    assert len(to_multiset(examples.select(F.spark_partition_id()))) > 2
    assert not any(node in get_executed_plan(examples) for node in ("Python", "Arrow"))


@pytest.mark.parametrize("block_turns", [1, 4])
def test_examples_are_independent_of_block_boundaries(spark, block_turns):
    rng = Random(block_turns)
    rows = [
        (
            conv_id,
            rng.choice([None, -5, 0, 1, 2**40]),
            rng.choice(["user", "assistant", None]),
            text,
        )
        for conv_id, num_turns in {None: 21, 1: 1, 2: 4, 3: 5, 4: 8, 5: 30}.items()
        for text in rng.choices([None, "", "a", "é😀", "<|im_end|>\n"], k=num_turns)
    ]
    turns_df = create_turns_df(spark, rows).withColumns(
        dict.fromkeys(["block", "row_no", "count"], F.lit(1))
    )
    expansion = expand_in_blocks(
        turns_df, keep_unanswered=True, block_turns=block_turns
    )
    assert to_multiset(expansion.spelt_out()) == to_multiset(
        expand_replies(turns_df, keep_unanswered=True)
    )


@pytest.mark.parametrize("turn", ["id", "bigint(NULL)"])
def test_skewed_conversation_is_distributed_and_output_grows_linearly(spark, turn):
    turns_df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id div 2) AS conv_id",
        f"{turn} AS turn",
        "'assistant' AS role",
        "lpad(id, 5, '0') AS text",
    )
    expansion = expand_in_blocks(turns_df)
    skewed_examples = expansion.examples.withColumn(
        "task", F.spark_partition_id()
    ).filter("conv_id = -1")
    actual = skewed_examples.select(
        "n_turns", extract_trainable_text(), F.length("text"), "task"
    ).collect()
    rendered_turns = [
        f"<|im_start|>assistant\n{i:05}<|im_end|>\n" for i in range(30_000)
    ]
    assert sorted(row[:2] for row in actual) == [
        (i + 1, f"{i:05}") for i in range(30_000)
    ]
    assert max(row[2] for row in actual) == TURNS_PER_BLOCK * len(rendered_turns[0])
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4
    shared_context = "".join(
        row.text for row in expansion.contexts.orderBy("block").collect()
    )
    assert shared_context + skewed_examples.filter("is_last").first().text == "".join(
        rendered_turns
    )
