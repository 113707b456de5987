import statistics

import pytest
from pyspark.sql import functions as F

from playmart.llm.minhash import MinHash, fingerprint_to_hex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    documents,
    create_numbered_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


def jaccard(*texts: str) -> float:
    left, right = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    )
    return len(left & right) / len(left | right)


def estimate_similarities(
    spark, minhash: MinHash, pairs: list[tuple[str, str]]
) -> list[float]:
    left_df, right_df = (
        minhash.fingerprint(create_numbered_documents(spark, texts), name)
        for name, texts in zip("ab", zip(*pairs))
    )
    return collect_ordered_by_id(
        left_df.join(right_df, "doc_id").withColumn(
            "estimate", minhash.similarity("a", "b")
        ),
        "estimate",
    )


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=256, bits=1), MinHash(bins=64, bits=16)]
)
@pytest.mark.parametrize("words", [8, 40, 1000])
def test_estimates_are_unbiased_regardless_of_empty_bin_count(spark, minhash, words):
    def make_text(pair_id: int, side: str) -> str:
        return " ".join(
            f"{pair_id}-{i}{side if 4 * i >= 3 * words else ''}" for i in range(words)
        )

    pairs = [
        (make_text(pair_id, "a"), make_text(pair_id, "b")) for pair_id in range(100)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, minhash, pairs), pairs)
    ]
    assert abs(statistics.mean(errors)) < 0.025
    assert statistics.pstdev(errors) < 0.09


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        max(
            estimate_similarities(
                spark, MinHash(), [(f"a{i}", f"b{i}") for i in range(200)]
            )
        )
        < 0.12
    )


def test_long_texts_are_not_truncated(spark):
    prefix = generate_prose(0, 30_000)
    (estimate,) = estimate_similarities(
        spark,
        MinHash(),
        [(prefix + generate_prose(1, 30_000), prefix + generate_prose(2, 30_000))],
    )
    assert estimate == pytest.approx(1 / 3, abs=0.15)


def test_normalizes_case_whitespace_and_null_text(spark):
    assert estimate_similarities(
        spark, MinHash(), [("One  two\nÉ", "one two é"), (None, " \n")]
    ) == [1.0, 1.0]
    null_similarity = MinHash().similarity(
        "fingerprint", F.lit(None).cast("array<bigint>")
    )
    assert (
        MinHash()
        .fingerprint(create_numbered_documents(spark, ["a"]))
        .select(null_similarity)
        .first()[0]
        is None
    )


def test_every_row_gets_64_byte_fingerprint_without_python_udf_or_shuffle(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    baseline_df, conflicting_df = (
        MinHash().fingerprint(df) for df in (docs, with_conflicting_columns(docs))
    )
    hex_rows = to_multiset(
        conflicting_df, "doc_id", "text", fingerprint_to_hex("fingerprint")
    )
    assert hex_rows == to_multiset(
        baseline_df, "doc_id", "text", fingerprint_to_hex("fingerprint")
    )
    assert hex_rows.total() == len(EDGE_CASE_ROWS) and {
        len(digits) for *_, digits in hex_rows
    } == {128}
    assert not any(
        node in get_executed_plan(baseline_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    assert MinHash().fingerprint(create_numbered_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("bins", "bits"), [(100, 4), (128, 3), (8, 4)])
def test_rejects_sizes_that_cannot_be_bit_packed(bins, bits):
    with pytest.raises(ValueError):
        MinHash(bins, bits)
