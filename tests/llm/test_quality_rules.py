from random import Random

import pytest

from playmart.llm import jobs, sql
from playmart.llm.quality_rules import (
    RULE_BITS,
    MINIMAL,
    POLICIES,
    STANDARD,
    STRICT,
    Policy,
    compute_ablations,
    apply_policy,
    evaluate_rules,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    documents,
    create_numbered_documents,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_matches_sql, to_multiset, get_executed_plan, table


def test_metrics_match_sql(spark, corpus):
    verdicts_df = jobs.quality_verdicts(spark, corpus)
    assert_matches_sql(
        verdicts_df.select(*verdicts_df.columns[:7]), corpus, sql.TEXT_MEASURES
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_overlapping_repeated_ngrams_match_sql(spark, tmp_path):
    rng = Random(0)
    data_dir = write_documents(
        tmp_path,
        [" ".join(rng.choices("abc", k=rng.randrange(16))) for _ in range(300)],
    )
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.select(*verdicts_df.columns[:7]), data_dir, sql.TEXT_MEASURES
    )


def test_length_and_repetition_thresholds_are_inclusive(spark):
    def make_text(n_words: int, n_repeated: int) -> str:
        return " ".join(
            ["x"] * n_repeated + [f"w{i}" for i in range(n_words - n_repeated)]
        )

    evaluated_df = evaluate_rules(
        create_numbered_documents(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(50, 25), make_text(50, 26)],
        )
    )
    assert collect_ordered_by_id(apply_policy(evaluated_df, MINIMAL), "kept") == [
        False,
        True,
        True,
        False,
    ]


def test_each_rule_flags_its_violation_and_passes_clean_text(spark):
    clean_text = generate_prose(0)
    failing_texts = {
        "too_short": generate_prose(0, 40),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "odd_word_length": clean_text.replace("a", "a" * 20),
        "many_symbols": clean_text.replace(" ", " # ", 30),
        "mostly_repeated_lines": clean_text + "\nagain" * 9,
        "few_letters": clean_text + " 1234567890" * 120,
        "shouting": clean_text.upper(),
        "broken_encoding": clean_text.replace("a", "\ufffd"),
        "bullet_list": "- " + clean_text.replace("\n", "\n • "),
        "teasers": clean_text.replace("\n", "..\n"),
        "some_repeated_lines": clean_text + "\nagain" * 3,
        "no_stop_words": clean_text.replace(" ", "x "),
        "too_long": generate_prose(0, 100_010),
    }
    assert failing_texts.keys() == RULE_BITS.keys()
    clean_bits, *failure_bits = collect_ordered_by_id(
        evaluate_rules(
            create_numbered_documents(spark, [clean_text, *failing_texts.values()])
        ),
        "failure_bits",
    )
    assert clean_bits == 0
    assert [
        rule
        for rule, bits in zip(failing_texts, failure_bits)
        if not bits & RULE_BITS[rule]
    ] == []


def test_policies_require_only_stored_failure_bits(spark):
    evaluated_df = table(
        spark,
        "doc_id bigint, failure_bits bigint",
        enumerate([0, RULE_BITS["too_long"], RULE_BITS["shouting"]]),
    )
    assert [
        sum(collect_ordered_by_id(apply_policy(evaluated_df, policy), "kept"))
        for policy in POLICIES
    ] == [3, 2, 1]
    assert collect_ordered_by_id(
        apply_policy(evaluated_df, STRICT), "failed_rules"
    ) == ["", "too_long", "shouting"]
    with pytest.raises(ValueError, match="unknown"):
        Policy("9", ("no_such_rule",))


def test_ablations_count_rows_removed_by_only_one_rule(spark):
    too_short_bit = RULE_BITS["too_short"]
    shouting_bit = RULE_BITS["shouting"]
    too_long_bit = RULE_BITS["too_long"]
    rows = [
        (0, 100),
        (too_short_bit, 10),
        (too_short_bit, 20),
        (too_short_bit | shouting_bit, 5),
        (shouting_bit | too_long_bit, 7),
    ]
    ablations_df = compute_ablations(
        table(spark, "failure_bits bigint, n_words bigint", rows), [STANDARD]
    )
    stats_by_rule = {row.rule: tuple(row[2:]) for row in ablations_df.collect()}
    assert stats_by_rule["too_short"] == (1, 3, 2, 30, 0, shouting_bit)
    assert stats_by_rule["shouting"] == (1, 2, 1, 7, 0, too_short_bit)
    assert stats_by_rule["teasers"] == (1, 0, 0, 0, None, None)


def test_ablation_kept_count_matches_verdicts(spark, corpus):
    kept_count = jobs.quality_verdicts(spark, corpus).filter("kept").count()
    ablations_df = jobs.quality_rule_ablations(spark, corpus).filter(
        f"policy_version = '{STANDARD.version}'"
    )
    assert set(to_multiset(ablations_df, "documents_kept")) <= {(kept_count,)}


def test_rule_evaluation_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    evaluated_df = evaluate_rules(with_conflicting_columns(docs))
    columns = ("doc_id", "text", "n_words", "failure_bits")
    assert to_multiset(evaluated_df, *columns) == to_multiset(
        evaluate_rules(docs), *columns
    )
    assert to_multiset(evaluated_df, "doc_id", "text") == to_multiset(docs)
    assert set(to_multiset(evaluated_df, "words", "`a.b`")) == {("words", "a.b")}


def test_policy_filter_tokenizes_once_without_python_udf_or_shuffle(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_executed_plan(evaluate_rules(docs).filter(STANDARD.keeps()))
    assert plan.count(r"\S+") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
