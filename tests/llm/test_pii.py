"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import jobs
from playmart.llm.pii.crf import Crf, Graph
from playmart.llm.pii.detection import (
    bootstrap_tagger,
    find_personal_data,
    find_spans,
    fit_tagger,
    mask,
)
from playmart.llm.pii.examples import generate_synthetic_examples
from playmart.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    documents,
    create_numbered_documents,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        create_numbered_documents(
            spark, [generate_prose(seed, 80) for seed in range(100)]
        )
    )


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn_checksum(match: str) -> int:
        return (
            sum(
                int(char)
                for i, digit in enumerate(extract_digits(match)[::-1])
                for char in str(digit << i % 2)
            )
            % 10
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and not luhn_checksum(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def masked(text: str, tagger: Crf) -> str:
    return mask(text, find_spans([text], tagger)[0])


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é٣1",
                "@b.c",
                "0255.",
                "256",
                "1.2.",
                "4111 1111",
                "11111111",
                "+49",
            ]
        )
    )
)
def test_pattern_spans_match_backtracking_reference(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_patterns_run_in_linear_time_on_long_repetitive_input():
    text = " ".join(
        [
            "a" * 10**6 + "@",
            "1" * 10**6,
            "1-" * 10**5,
            "+1" + "." * 10**6,
            "0" * 5000 + ".1.1.1",
        ]
    )
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def test_job_reports_every_pattern_span(spark, data_root):
    texts = read_texts(data_root / "sf0.01")
    rows = jobs.personal_data_spans(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            expected_spans.count(kind) for kind in PATTERN_KINDS
        ]
        assert row.spans.startswith(expected_spans)
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [
        ([(0, 1), (0, 2), (2, 3), (2, 4)], 1e-3),
        ([(node, (node + 1) % 6) for node in range(6)], 5e-3),
    ],
    ids=["tree", "loop"],
)
def test_message_passing_matches_brute_force_marginals(edges, tolerance):
    weights = np.random.default_rng(0).normal(size=(3, 6)).astype(np.float32)
    edge_kinds = np.zeros(len(edges), int)
    graph = Graph(
        np.arange(6)[None],
        np.ones((1, 6)),
        np.array(edges).T,
        edge_kinds,
        np.ones(len(edges)),
    )
    node_totals = np.zeros((3, 6))
    edge_totals = np.zeros(len(edges))
    for labels in itertools.product(range(3), repeat=6):
        same_label = np.array([labels[src] == labels[dst] for src, dst in edges])
        weight = np.exp(weights[labels, range(6)].sum() + same_label.sum())
        node_totals[labels, range(6)] += weight
        edge_totals += weight * same_label
    node_marginals, edge_marginals = Crf(np.arange(6), weights, np.ones(1)).marginals(
        graph
    )
    assert node_marginals == pytest.approx(
        node_totals / node_totals[:, 0].sum(), abs=tolerance
    )
    assert edge_marginals == pytest.approx(
        edge_totals / node_totals[:, 0].sum(), abs=tolerance
    )


def test_held_out_entities_are_detected_and_skip_edges_improve_recall(tagger):
    texts, annotations = zip(
        *generate_synthetic_examples(
            [generate_prose(seed) for seed in range(200, 300)], 100, seed=1
        )
    )
    expected = {
        (doc_index, span)
        for doc_index, spans in enumerate(annotations)
        for span in spans
    }

    def predict_spans(model: Crf) -> set:
        return {
            (doc_index, span)
            for doc_index, spans in enumerate(find_spans(texts, model))
            for span in spans
        }

    predicted = predict_spans(tagger)
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))
    chain_only_tagger = replace(
        tagger, couplings=tagger.couplings * np.float32([1, 1, 0, 0])
    )
    assert len(predict_spans(chain_only_tagger) & expected) < 0.7 * len(expected)


def test_label_propagates_from_one_context_cue_to_distant_exact_and_fuzzy_mentions(
    tagger,
):
    filler = generate_prose(7, 2000)
    text = (
        f"We met Dr. Zorblé today.\n{filler} Then Zorblé left, and ZORBLE's dog too."
        + " Ask Zorblé." * 200
    )
    expected = f"We met Dr. [PERSON] today.\n{filler} Then [PERSON] left, and [PERSON]'s dog too."
    assert masked(text, tagger) == expected + " Ask [PERSON]." * 200


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Dear Quilla Vantrop, your parcel for Vantrop",
            "Dear [PERSON], your parcel for [PERSON]",
        ),
        ("it was Maria's or Laura Pexton's", "it was Maria's or [PERSON]'s"),
        (
            "set password=x9Kq22Lm, then type x9Kq22Lm",
            "set password=[SECRET], then type [SECRET]",
        ),
        (
            "passport number X12345678 since 2019",
            "passport number [IDENTIFIER] since 2019",
        ),
        ("😀 write to Laura.Pexton@mail.example.com", "😀 write to [EMAIL]"),
        ("The Zorble Bridge opened in 1931. Zorble is a town.", None),
        ("see commit 3f9a1c0b7d2e4f6a8b0c1d2e3f4a5b6c7d8e9f01", None),
        ("Buy " * 500, None),
        ("He said no. She replied at once. They asked why. It says so.", None),
        ("The Zorble Court said so, and the Gazette wrote about it.", None),
        ("we chose plan B. Zorble lies east of Rio de Pexton", None),
        ("ask Dr. He first. He knows", "ask Dr. [PERSON] first. He knows"),
        (
            "we met Dr. Q. R. Vantrop, and Vantrop left",
            "we met Dr. [PERSON], and [PERSON] left",
        ),
        ("we met Laura A. Pexton there", "we met [PERSON] there"),
        (
            "we met Dr. Quilla van Pexton, and Pexton left",
            "we met Dr. [PERSON], and [PERSON] left",
        ),
        (
            "bei Frau Vantrop, in Vantrops altem Haus",
            "bei Frau [PERSON], in [PERSON] altem Haus",
        ),
    ],
)
def test_masking_depends_on_context(tagger, text, expected):
    assert masked(text, tagger) == (expected or text)


@pytest.mark.parametrize("style", [str.title, str.upper])
def test_long_run_of_capitalized_words_is_not_masked(tagger, style):
    heading = style(generate_prose(9, 300).replace(".", ""))
    assert masked(heading, tagger) == heading


def test_batched_documents_are_tagged_independently(tagger):
    texts = ["Ask Dr.", "Zorble is a town", "", "Dr. Zorble", "Zorble", "said nobody"]
    assert find_spans(texts, tagger) == [
        find_spans([text], tagger)[0] for text in texts
    ]


def test_overlapping_spans_merge_into_one_placeholder():
    spans = [Span("ip", 3, 9), Span("phone", 2, 6), Span("card", 9, 10)]
    assert mask("0123456789x", spans) == "01[PHONE][CARD]x"


def test_tagger_learns_from_annotated_rows(spark):
    rows = [
        (f"ask Prof {name} about Rome", [("person", 9, 9 + len(name))])
        for name in ("Abel", "Borak", "Cinta")
    ]
    schema = "text string, spans array<struct<kind string, start bigint, end bigint>>"
    fitted_tagger = fit_tagger(spark.createDataFrame([*rows, (None, None)], schema))
    assert (
        masked("in Oslo with Prof Dunya", fitted_tagger) == "in Oslo with Prof [PERSON]"
    )


def test_detection_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, generate_prose(5, 30_000) + " 10.0.0.1")]
    )
    pii_df = find_personal_data(with_conflicting_columns(docs), tagger)
    assert to_multiset(pii_df, "doc_id", "text") == to_multiset(docs)
    assert collect_ordered_by_id(
        pii_df.filter("masked_text <> coalesce(text, '')"), "masked_text"
    ) == [generate_prose(5, 30_000) + " [IP]"]


def test_tagger_bootstraps_from_empty_corpus(spark):
    bootstrapped_tagger = bootstrap_tagger(create_numbered_documents(spark, []))
    assert find_personal_data(
        create_numbered_documents(spark, []), bootstrapped_tagger
    ).isEmpty()
    assert (
        masked("The letter from Mrs. Vantrop", bootstrapped_tagger)
        == "The letter from Mrs. [PERSON]"
    )
