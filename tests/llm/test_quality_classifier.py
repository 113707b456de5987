import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import jobs
from playmart.llm.frames import sample_texts
from playmart.llm.label_model import fit_label_model
from playmart.llm.quality_classifier import fit_classifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_ordered_by_id,
    documents,
    create_numbered_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.6, 0.85])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.55, 0.75])
    is_good = rng.random((40_000, 1)) < 0.8
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_predictions_match_manual_labels_on_held_out_documents(spark, data_root):
    docs = jobs.read_documents(spark, data_root / "sf0.1")
    labels_df = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    classifier = fit_classifier(docs.join(labels_df, "doc_id", "left_anti"))
    confusion_matrix = to_multiset(
        classifier.classify(docs.join(labels_df, "doc_id")), "quality", "kept"
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = create_numbered_documents(
        spark, [generate_prose(seed, 10 + 10 * seed) for seed in range(60)]
    )
    assert all(collect_ordered_by_id(fit_classifier(docs).classify(docs), "kept"))


def test_classifier_learns_words_not_covered_by_labeling_functions(spark):
    spam = "casino jackpot bonus poker"
    texts = [generate_prose(seed, 60) for seed in range(150)] + [
        f"{spam} $$$ " * 9 + generate_prose(seed, 10) for seed in range(50)
    ]
    classifier = fit_classifier(create_numbered_documents(spark, texts))
    scored_df = classifier.classify(
        create_numbered_documents(spark, [spam, "garden window river stone"])
    )
    (spam_label, clean_label), (spam_score, clean_score) = collect_ordered_by_id(
        scored_df, "weak_label"
    ), collect_ordered_by_id(scored_df, "quality_score")
    assert spam_label == clean_label
    assert spam_score < clean_score


def test_training_sample_is_bounded_and_ignores_duplicates_and_order(spark):
    texts = [f"text {i}" for i in range(500)]
    sample = to_multiset(sample_texts(create_numbered_documents(spark, texts), 10))
    assert sample.total() == 10
    assert (
        to_multiset(
            sample_texts(
                create_numbered_documents(spark, texts[::-1] * 3).repartition(5), 10
            )
        )
        == sample
    )


def test_classifier_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_df = fit_classifier(with_conflicting_columns(docs)).classify(
        with_conflicting_columns(docs)
    )
    assert to_multiset(scored_df, "doc_id", "text") == to_multiset(docs)
    assert to_multiset(scored_df, "doc_id", "quality_score") == to_multiset(
        fit_classifier(docs).classify(docs), "doc_id", "quality_score"
    )
    assert set(
        to_multiset(
            scored_df.filter(r"NOT coalesce(text, '') RLIKE r'\S'"),
            "quality_score",
            "kept",
        )
    ) == {(0.0, False)}
    assert scored_df.filter(
        "quality_score BETWEEN 0 AND 1 AND weak_label BETWEEN 0 AND 1"
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_training_set_produces_neutral_scores(spark):
    classifier = fit_classifier(create_numbered_documents(spark, []))
    assert classifier.classify(create_numbered_documents(spark, [])).isEmpty()
    assert collect_ordered_by_id(
        classifier.classify(create_numbered_documents(spark, [generate_prose(0)])),
        "quality_score",
    ) == [0.5]
