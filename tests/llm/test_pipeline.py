"""The low-quality text and PII in this module are synthetic test data."""

import struct

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm.jobs import TOKENIZER_FILE, read_documents
from playmart.llm.vocabulary import resolve_tokenizer_path
from playmart.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import to_multiset

CLEAN_TEXTS = [generate_prose(seed) for seed in range(60)]
LOW_QUALITY_TEXTS = [
    generate_prose(seed).upper().replace(" ", "!! ") for seed in range(100, 120)
]
# Passes every quality rule but resembles the low-quality texts.
BORDERLINE_TEXT = generate_prose(200, 90).upper().replace(" ", "!! ") + generate_prose(
    201, 110
).replace(" ", "!! ")
LONG_TEXT = generate_prose(300, 5000)
PII_TEXT = generate_prose(400) + " Write to Dr. Vantrop at qv@mail.example.com"


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    texts = [
        *CLEAN_TEXTS,
        LONG_TEXT,
        PII_TEXT,
        LONG_TEXT + " edited",
        CLEAN_TEXTS[0],
        BORDERLINE_TEXT,
        *LOW_QUALITY_TEXTS,
        "too short",
        None,
    ]
    return write_documents(tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_filters_or_modifies_only_targeted_rows(spark, dataset):
    docs = raw_df = read_documents(spark, dataset)
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, [65, 64, 62, 62]):
        docs = materialize(stage(spark, docs, dataset))
        assert docs.dtypes == raw_df.dtypes
        assert collect_ordered_by_id(docs, "doc_id") == list(range(expected_count))
    assert collect_ordered_by_id(docs, "text") == [
        *CLEAN_TEXTS,
        LONG_TEXT,
        generate_prose(400) + " Write to Dr. [PERSON] at [EMAIL]",
    ]
    assert docs.filter("n_chars <> length(text)").isEmpty()


def test_sequences_decode_to_cleaned_texts(spark, dataset):
    pieces = corpus_pipeline.run(spark, dataset).orderBy("doc_id", "start").collect()
    token_ids = [
        token
        for piece in pieces
        for token in struct.unpack(f"<{piece.length}I", piece.token_ids)
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    expected_texts = [
        *CLEAN_TEXTS,
        LONG_TEXT,
        generate_prose(400) + " Write to Dr. [PERSON] at [EMAIL]",
    ]
    assert tokenizer.decode(token_ids) == "".join(
        text + tokenizer.decode([0]) for text in expected_texts
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, dataset, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, EDGE_CASE_ROWS)
    baseline_df = stage(spark, docs, dataset)
    conflicting_df = stage(spark, with_conflicting_columns(docs), dataset)
    assert to_multiset(conflicting_df) == to_multiset(
        baseline_df if name == "packing" else with_conflicting_columns(baseline_df)
    )
    assert baseline_df.filter("doc_id IS NULL").count() > 0
    if name != "packing":
        assert to_multiset(baseline_df) <= to_multiset(docs)
        assert to_multiset(baseline_df)[100, generate_prose(2)] == (
            1 if name == "simhash_near_dedup" else 2
        )
    assert stage(spark, documents(spark, []), dataset).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
