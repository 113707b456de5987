"""The license notices in this module are test data and do not grant any license."""

from collections import defaultdict
from random import Random

import pytest

from playmart.llm import jobs, sql
from playmart.llm.license_templates import TEMPLATES, LicenseTemplate
from playmart.llm.licenses import LicenseIndex, compute_idf, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    documents,
    create_numbered_documents,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_matches_sql, to_multiset


def test_mentions_match_sql(spark, corpus):
    assert_matches_sql(
        jobs.license_labels(spark, corpus).drop("labels", "score"),
        corpus,
        sql.LICENSE_MENTIONS,
    )


def test_mentions_match_sql_on_random_keyword_sequences(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "MIT ",
        "apache-",
        "License\n",
        "license",
        "general_",
        "PUBLIC, ",
        "é",
        "K",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    data_dir = write_documents(tmp_path, [*texts, "mit license " * 20_000])
    assert_matches_sql(
        jobs.license_labels(spark, data_dir).drop("labels", "score"),
        data_dir,
        sql.LICENSE_MENTIONS,
    )


@pytest.mark.parametrize("seed", range(5))
def test_every_template_matches_own_text_regardless_of_idf_weights(seed):
    index = LicenseIndex(TEMPLATES, defaultdict(Random(seed).random))
    for template in TEMPLATES:
        matches = index.scan(
            f"{generate_prose(0, 20)} {template.text} {generate_prose(1, 20)}".encode()
        )["matches"]
        assert [
            match["score"] for match in matches if match["template"] == template.name
        ] == [1.0]


def test_key_phrases_distinguish_versions_and_conditions(spark, tmp_path):
    expected_labels = {
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "Licensed under the Apache License, Version 1.1.": "apache",
        "the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
        "Licensed under CC BY-NC 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc-4.0",
        "Redistribution and use in source and binary forms, modified or not, are permitted": "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are forbidden": "",
        f"Mozilla Public License {generate_prose(0, 30)} 2.0": "",
        "reserved rights all": "",
    }
    labels_df = jobs.license_labels(spark, write_documents(tmp_path, expected_labels))
    assert collect_ordered_by_id(labels_df, "labels") == list(expected_labels.values())
    exact_score, *_, reworded_score, unmatched_score, _, _ = collect_ordered_by_id(
        labels_df, "score"
    )
    assert 0 == unmatched_score < reworded_score < exact_score == 1


def test_idf_weights_words_by_document_frequency(spark):
    templates = [LicenseTemplate("own", "own", "{common rare unseen}")]
    idf = compute_idf(
        create_numbered_documents(spark, ["common", "Common rare rare rare", None]),
        templates,
    )
    assert idf == pytest.approx(
        {b"common": 1.2877, b"rare": 1.6931, b"unseen": 2.3863}, abs=1e-4
    )


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseIndex([LicenseTemplate("own", "own", "no braces")], defaultdict(float))


def test_scans_full_text_with_edge_case_rows_and_conflicting_columns(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, generate_prose(5, 50_000) + " MIT License")]
    )
    scanned_df = scan_licenses(with_conflicting_columns(docs))
    assert to_multiset(scanned_df, "doc_id", "text") == to_multiset(docs)
    assert list(to_multiset(scanned_df.selectExpr("inline(matches)"))) == [
        ("mit-mention", "mit", 50_000, 1.0)
    ]
