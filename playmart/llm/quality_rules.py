"""Document quality rules, with failures recorded as a bitmask.

Text is scanned once, by :func:`evaluate_rules`. A policy is a mask over the failure bits, so applying a different
policy or running a per-rule ablation reads only the stored rule results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import restore_columns, stash_columns
from playmart.llm.measures import MEASURES, with_measures

# Failure condition for each rule. Append only: a rule's position determines its bit, and stored results depend on it.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * (word_chars - n_non_letters)",
    "broken_encoding": "100 * n_lost_chars > word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 20 * n_lines",
    "no_stop_words": "n_stop_words < 2",
    "too_long": "n_words > 100000",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned subset of :data:`RULES`. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown_rules := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown_rules)}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for rows passing every rule in the policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


MINIMAL = Policy("1", ("too_short", "repeated_phrases"))
STANDARD = Policy(
    "2",
    (
        *MINIMAL.rules,
        "odd_word_length",
        "many_symbols",
        "mostly_repeated_lines",
        "few_letters",
        "shouting",
        "broken_encoding",
        "bullet_list",
        "teasers",
    ),
)
# Also drops full-length books, prose with recurring lines, and languages missing from the stop word list.
STRICT = Policy(
    "3", (*STANDARD.rules, "some_repeated_lines", "no_stop_words", "too_long")
)
POLICIES = (MINIMAL, STANDARD, STRICT)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add full-text metrics and ``failure_bits``, which has one bit set per failed rule.

    Rows are evaluated independently, including duplicates. Null text is treated as empty: its metrics are zero and
    it fails ``too_short``. Other columns pass through, including nulls, unless a new column has the same name.
    """
    bitmask_sql = " | ".join(
        f"if({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    rule_results = with_measures(stash_columns(docs)).withColumn(
        "failure_bits", F.expr(bitmask_sql)
    )
    return restore_columns(rule_results, docs, [*MEASURES, "failure_bits"])


def apply_policy(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``policy_version``, the ``kept`` flag, and the policy's comma-separated ``failed_rules``."""
    failures = (
        F.when(F.col("failure_bits").bitwiseAND(RULE_BITS[rule]) != 0, rule)
        for rule in policy.rules
    )
    return rule_results.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": F.concat_ws(",", *failures),
        }
    )


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents rejected and those recovered by disabling the rule.

    ``documents_regained`` and ``words_regained`` cover documents that fail no other rule in the policy.
    ``always_with_bits`` and ``ever_with_bits`` are bitmasks of the other rules failed by all and by any of the
    documents failing this rule; both are null if no document fails it. Empty input returns no rows.
    """
    totals = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(RULE_BITS[rule]).alias("bit"),
            F.col("failure_bits").bitwiseAND(policy.mask).alias("failed"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    agg_exprs = (
        "sum(if(failed = 0, documents, 0)) AS documents_kept",
        "sum(if(failed & bit <> 0, documents, 0)) AS documents_failing",
        "sum(if(failed = bit, documents, 0)) AS documents_regained",
        "sum(if(failed = bit, words, 0)) AS words_regained",
        "bit_and(failed ^ bit) FILTER (WHERE failed & bit <> 0) AS always_with_bits",
        "bit_or(failed ^ bit) FILTER (WHERE failed & bit <> 0) AS ever_with_bits",
    )
    exploded = totals.select("documents", "words", F.inline(F.array(*rule_structs)))
    return exploded.groupBy("policy_version", "rule").agg(*map(F.expr, agg_exprs))
