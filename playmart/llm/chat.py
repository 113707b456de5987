"""Chat examples by prefix-target expansion, in SQL.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts a backslash is doubled and
``<|`` becomes ``<\\|``, so nothing that a speaker says can pass for a marker, and the original can be restored.

Each reply is the target of one example, whose prefix is every turn before it. So the examples of a conversation
grow with the square of its length. To spread that work, a long one is cut into blocks of turns. Each is expanded
by its own task, which then puts the earlier blocks in front of every example.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import repartition_for_join, null_safe_join, union_all
from playmart.operators.ranking import add_row_numbers
from playmart.runtime import materialize_with_metric

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_BLOCK = 64

_TURN_PATTERN = r"(?s)<\|im_start\|>((?:[^\\\n]++|\\.)*+)\n(.*?)<\|im_end\|>\n"


@dataclass(frozen=True)
class ExpandedExamples:
    """Examples, and the context that those of long conversations share.

    ``examples`` are (conv_id, n_turns, text, loss_start, loss_end, is_last, shared_blocks), and ``contexts`` are
    (conv_id, block, text). An example reads as the first ``shared_blocks`` blocks of its conversation, followed by
    its own text. It has none of them in a conversation that fits in one block.
    """

    examples: DataFrame
    contexts: DataFrame

    def spelt_out(
        self, consume: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """The examples with all their context in ``text`` and the loss span moved along. Each must fit in a row.

        With ``consume``, its result for those examples is returned. It gets them in two portions, with their
        ``shared_blocks``, and can group them by that and conv_id without a shuffle.
        """
        keys = ["conv_id", "shared_blocks"]
        example = F.struct(*self.examples.drop(*keys).columns).alias("example")
        sharing = self.examples.filter("shared_blocks > 0").select(*keys, example)
        wanted = (
            sharing.select(*keys)
            .distinct()
            .withColumn("block", F.expr("explode(sequence(0, shared_blocks - 1))"))
        )
        earlier = null_safe_join(wanted, self.contexts, ["conv_id", "block"], "inner")
        by_block = repartition_for_join(
            sharing.unionByName(earlier, allowMissingColumns=True), keys
        ).groupBy(*keys)
        gathered = by_block.agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(block, text))).text, '') AS context"
            ),
            F.collect_list("example").alias("examples"),
        )
        whole = gathered.select(*keys, "context", F.inline("examples")).selectExpr(
            "conv_id",
            "n_turns",
            "concat(context, text) AS text",
            "length(context) + loss_start AS loss_start",
            "length(context) + loss_end AS loss_end",
            "is_last",
            "shared_blocks",
        )
        portions = self.examples.filter("shared_blocks = 0"), whole
        return (
            union_all(map(consume, portions))
            if consume
            else union_all(portions).drop("shared_blocks")
        )


def expand_replies(
    turns: DataFrame,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
    consume: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row for each reply, whose ``text`` holds every turn up to it, however long the conversation is.

    The rules are those of :func:`expand_in_blocks`, and ``consume`` is as for :meth:`Expansion.spelt_out`.
    """
    return expand_in_blocks(turns, trainable_role, keep_unanswered).spelt_out(consume)


def expand_in_blocks(
    turns: DataFrame,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
    block_turns: int = TURNS_PER_BLOCK,
) -> ExpandedExamples:
    """One example for each reply among the (conv_id, turn, role, text) rows, with all turns before it as context.

    Only the reply's own text, from code point ``loss_start`` up to ``loss_end``, is trainable. ``is_last`` marks
    the example that holds the whole conversation. If that doesn't end with a reply it is left out, or with
    ``keep_unanswered`` given an empty span.

    Turns go by ``turn`` with nulls last, then by role and text, and repeated rows are repeated turns. Null roles
    and texts are empty, and long texts stay whole. Rows without a conv_id form one conversation. Other columns are
    left out, and no rows give no examples.
    """
    if block_turns < 1:
        raise ValueError("a block must hold a turn")
    spoken = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    header = F.concat(
        F.lit(TURN_START),
        F.replace(escape("role"), F.lit("\n"), F.lit("\\\n")),
        F.lit("\n"),
    )
    written = F.concat(header, escape("text"), F.lit(TURN_END))

    block = ["conv_id", "block", "is_last_block"]
    in_order = Window.partitionBy(*block).orderBy(*_turn_order())
    placed = _assign_blocks(spoken, block_turns).select(
        *block,
        written.alias("written"),
        F.when(F.col("role") == trainable_role, F.length(escape("text"))).alias(
            "reply_chars"
        ),
        (F.col("block") * block_turns + F.row_number().over(in_order)).alias("n_turns"),
        F.sum(F.length(written))
        .over(in_order.rowsBetween(Window.unboundedPreceding, 0))
        .alias("chars"),
        (F.col("is_last_block") & F.lead(F.lit(False), 1, True).over(in_order)).alias(
            "is_last"
        ),
    )
    is_target = F.col("reply_chars").isNotNull() | (
        F.col("is_last") & F.lit(keep_unanswered)
    )
    target = F.when(is_target, F.struct("n_turns", "chars", "reply_chars", "is_last"))
    blocks = placed.groupBy(*block).agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(n_turns, written))).written, '') AS text"
        ),
        F.collect_list(target).alias("targets"),
    )
    examples = blocks.select(
        "conv_id", "block", "text", F.inline("targets")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "left(text, chars) AS text",
        f"chars - {len(TURN_END)} - coalesce(reply_chars, 0) AS loss_start",
        f"chars - {len(TURN_END)} AS loss_end",
        "is_last",
        "block AS shared_blocks",
    )
    return ExpandedExamples(
        examples, blocks.filter("NOT is_last_block").select("conv_id", "block", "text")
    )


def escape(text: Column | str) -> Column:
    """A text in which no control string is left."""
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column | str) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column | str) -> Column:
    """The array of original (role, text) that the text of an example was made from."""
    return F.zip_with(
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), 1),
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), 2),
        lambda role, said: F.struct(
            unescape(role).alias("role"), unescape(said).alias("text")
        ),
    )


def extract_trainable_text() -> Column:
    """The original text under the loss span of an example."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _assign_blocks(spoken: DataFrame, block_turns: int) -> DataFrame:
    """Add each turn's ``block`` and ``is_last_block``.

    ``turn`` may have gaps and ties, so the turns of long conversations are counted off after a sort by range.
    """
    sizes = spoken.groupBy("conv_id").count().filter(f"count > {block_turns}")
    long_ones, found = materialize_with_metric(sizes.select("conv_id"), "count(*)")
    one_block = ["*", "0L AS block", "true AS is_last_block"]
    if not found:
        return spoken.selectExpr(*one_block)
    short, long = (
        null_safe_join(spoken, long_ones, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    numbered = add_row_numbers(long.orderBy("conv_id", *_turn_order()), "row_no")
    ends = numbered.groupBy("conv_id").agg(
        F.min("row_no").alias("first_no"), F.max("row_no").alias("last_no")
    )
    cut = null_safe_join(numbered, ends, ["conv_id"], "inner").selectExpr(
        *spoken.columns,
        f"(row_no - first_no) div {block_turns} AS block",
        f"(row_no - first_no) div {block_turns} = (last_no - first_no) div {block_turns} AS is_last_block",
    )
    return repartition_for_join(
        short.selectExpr(*one_block).unionByName(cut), ["conv_id", "block"]
    )
